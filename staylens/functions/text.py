"""Russian text analysis as Spark column expressions: words, stop words and Snowball stems.

The chain is: split into words at Unicode word boundaries, lower-case, fold «ё» to «е», drop Snowball
Russian stop words, reduce each word to its Snowball Russian stem.  Everything is built from
``regexp_extract_all``, ``regexp_replace`` and friends, so it runs inside the JVM with no Python per row.

Stemming follows the published Snowball Russian algorithm (M. Porter, "Snowball: a language for
stemming algorithms", 2001).  The word is split after its first vowel: endings are only removed from the
part after it (RV).  The last letters of RV are looked up among the endings of that length, longest first,
as the algorithm requires; this costs far less than a regular expression for every word.  Endings that must
follow «а» or «я» are looked up together with that letter, which must lie in RV as well.
Each step is a separate projection, so the expression tree stays small and shared steps are computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word pattern: runs of letters, marks, digits and underscore; a full stop, colon or apostrophe between two
# letters, and a full stop, comma or apostrophe between two digits, stay inside the word.
WORD_PATTERN = (
    r"[\p{L}\p{M}\p{N}_]+"
    r"(?:(?:(?<=\p{L})[.:'’](?=\p{L})|(?<=\p{N})[.,'’](?=\p{N}))[\p{L}\p{M}\p{N}_]+)*"
)

# Snowball Russian stop-word list (159 words), in the list's own order.
RUSSIAN_STOP_WORDS = (
    "и", "в", "во", "не", "что", "он", "на", "я", "с", "со", "как", "а", "то", "все", "она", "так", "его",
    "но", "да", "ты", "к", "у", "же", "вы", "за", "бы", "по", "только", "ее", "мне", "было", "вот", "от",
    "меня", "еще", "нет", "о", "из", "ему", "теперь", "когда", "даже", "ну", "вдруг", "ли", "если", "уже",
    "или", "ни", "быть", "был", "него", "до", "вас", "нибудь", "опять", "уж", "вам", "сказал", "ведь",
    "там", "потом", "себя", "ничего", "ей", "может", "они", "тут", "где", "есть", "надо", "ней", "для",
    "мы", "тебя", "их", "чем", "была", "сам", "чтоб", "без", "будто", "человек", "чего", "раз", "тоже",
    "себе", "под", "жизнь", "будет", "ж", "тогда", "кто", "этот", "говорил", "того", "потому", "этого",
    "какой", "совсем", "ним", "здесь", "этом", "один", "почти", "мой", "тем", "чтобы", "нее", "кажется",
    "сейчас", "были", "куда", "зачем", "сказать", "всех", "никогда", "сегодня", "можно", "при",
    "наконец", "два", "об", "другой", "хоть", "после", "над", "больше", "тот", "через", "эти", "нас",
    "про", "всего", "них", "какая", "много", "разве", "сказала", "три", "эту", "моя", "впрочем",
    "хорошо", "свою", "этой", "перед", "иногда", "лучше", "чуть", "том", "нельзя", "такой", "им",
    "более", "всегда", "конечно", "всю", "между",
)

# Snowball Russian vowels and ending groups.
VOWELS = "аеиоуыэюя"
PERFECTIVE_GERUND_1 = ("в", "вши", "вшись")  # after «а» or «я»
PERFECTIVE_GERUND_2 = ("ив", "ивши", "ившись", "ыв", "ывши", "ывшись")
ADJECTIVE = (
    "ее", "ие", "ые", "ое", "ими", "ыми", "ей", "ий", "ый", "ой", "ем", "им", "ым", "ом", "его", "ого",
    "ему", "ому", "их", "ых", "ую", "юю", "ая", "яя", "ою", "ею",
)
PARTICIPLE_1 = ("ем", "нн", "вш", "ющ", "щ")  # after «а» or «я»
PARTICIPLE_2 = ("ивш", "ывш", "ующ")
REFLEXIVE = ("ся", "сь")
VERB_1 = ("ла", "на", "ете", "йте", "ли", "й", "л", "ем", "н", "ло", "но", "ет", "ют", "ны", "ть", "ешь", "нно")
VERB_2 = (
    "ила", "ыла", "ена", "ейте", "уйте", "ите", "или", "ыли", "ей", "уй", "ил", "ыл", "им", "ым", "ен",
    "ило", "ыло", "ено", "ят", "ует", "уют", "ит", "ыт", "ены", "ить", "ыть", "ишь", "ую", "ю",
)
NOUN = (
    "а", "ев", "ов", "ие", "ье", "е", "иями", "ями", "ами", "еи", "ии", "и", "ией", "ей", "ой", "ий", "й",
    "иям", "ям", "ием", "ем", "ам", "ом", "о", "у", "ах", "иях", "ях", "ы", "ь", "ию", "ью", "ю", "ия",
    "ья", "я",
)
SUPERLATIVE = ("ейш", "ейше")
DERIVATIONAL = ("ост", "ость")


_V, _NV = f"[{VOWELS}]", f"[^{VOWELS}]"
_RE_R2_PREFIX = f"^({_NV}*{_V}{_V}*{_NV}{_NV}*{_V}{_V}*{_NV})"


def words(text: str | Column) -> Column:
    """Lower-cased words of a text, in order with repeats (null text gives null)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(col), F.lit(WORD_PATTERN), 0)


def fold_yo(col: Column) -> Column:
    """«ё» to «е»."""
    return F.translate(col, "ё", "е")


def is_stop_word(word: Column, stop_words: tuple[str, ...] | list[str] = RUSSIAN_STOP_WORDS, fold: bool = True) -> Column:
    """True when the word is on the stop list; with ``fold``, «ё» counts as «е»."""
    return (fold_yo(word) if fold else word).isin(list(stop_words))


def _ending_length(text: Column, endings: tuple[str, ...], after_a: tuple[str, ...] = ()) -> Column:
    """Length of the longest of ``endings`` that ``text`` ends in, or of those ``after_a`` that follow «а» or «я»; 0 if none."""
    found = F
    for n in sorted({len(x) for x in endings + after_a}, reverse=True):
        plain, guarded = [x for x in endings if len(x) == n], [v + x for x in after_a if len(x) == n for v in "ая"]
        ends = [F.substring(text, -len(x[0]), len(x[0])).isin(x) for x in (plain, guarded) if x]
        found = found.when(ends[0] | ends[1] if len(ends) > 1 else ends[0], F.lit(n))
    return found.otherwise(F.lit(0))


def _cut(text: Column, length: Column) -> Column:
    """``text`` without its last ``length`` characters."""
    return F.substring(text, F.lit(1), F.length(text) - length)


def add_russian_stem(df: DataFrame, word: str, out: str) -> DataFrame:
    """Add column ``out``: the Snowball Russian stem of column ``word`` (folded to «е»; null gives "")."""
    names = ("w", "first", "rv", "g", "r", "a", "ra", "v", "s1", "s2", "d", "s3", "sup", "ss")
    t = {k: f"_stem_{k}" for k in names}
    c = {k: F.col(v) for k, v in t.items()}
    # Every stage is non-nullable (a null word is taken as ""), so a join or filter on the stem never makes
    # the optimizer infer and push down a null check that would inline all stages into one expression.
    staged = df.withColumn(t["w"], F.coalesce(fold_yo(F.col(word)), F.lit("")))
    # Without a vowel, RV is empty and the word stays whole.
    staged = staged.withColumn(t["first"], F.instr(F.translate(c["w"], VOWELS, VOWELS[0] * len(VOWELS)), VOWELS[0]))
    staged = staged.withColumn(t["first"], F.when(c["first"] > 0, c["first"]).otherwise(F.length(c["w"])))
    staged = staged.withColumn(t["rv"], F.substring(c["w"], c["first"] + 1, F.length(c["w"])))
    # Step 1: perfective gerund, else reflexive then adjectival, verb or noun.
    staged = (
        staged.withColumn(t["g"], _ending_length(c["rv"], PERFECTIVE_GERUND_2, PERFECTIVE_GERUND_1))
        .withColumn(t["r"], _cut(c["rv"], _ending_length(c["rv"], REFLEXIVE)))
        .withColumn(t["a"], _ending_length(c["r"], ADJECTIVE)).withColumn(t["ra"], _cut(c["r"], c["a"]))
        .withColumn(t["v"], _ending_length(c["r"], VERB_2, VERB_1))
    )
    staged = staged.withColumn(
        t["s1"],
        F.when(c["g"] > 0, _cut(c["rv"], c["g"]))
        .when(c["a"] > 0, _cut(c["ra"], _ending_length(c["ra"], PARTICIPLE_2, PARTICIPLE_1)))
        .when(c["v"] > 0, _cut(c["r"], c["v"]))
        .otherwise(_cut(c["r"], _ending_length(c["r"], NOUN))),
    )
    # Step 2: a final «и».  Step 3: derivational ending lying wholly in R2, which is looked for only then.
    staged = staged.withColumn(t["s2"], _cut(c["s1"], _ending_length(c["s1"], ("и",)))).withColumn(
        t["d"], _ending_length(c["s2"], DERIVATIONAL)
    )
    before_r2 = F.length(F.regexp_extract(c["w"], _RE_R2_PREFIX, 1))
    in_r2 = (before_r2 > 0) & (c["first"] + F.length(c["s2"]) - c["d"] >= before_r2)
    staged = staged.withColumn(t["s3"], F.when((c["d"] > 0) & in_r2, _cut(c["s2"], c["d"])).otherwise(c["s2"]))
    # Step 4: superlative then undouble «н», or undouble «н», or a final soft sign.
    staged = staged.withColumn(t["sup"], _ending_length(c["s3"], SUPERLATIVE)).withColumn(t["ss"], _cut(c["s3"], c["sup"]))
    double = F.substring(c["ss"], -2, 2) == "нн"
    soft = (c["sup"] == 0) & (F.substring(c["ss"], -1, 1) == "ь")
    tidy = _cut(c["ss"], F.when(double | soft, F.lit(1)).otherwise(F.lit(0)))
    staged = staged.withColumn(out, F.concat(F.substring(c["w"], F.lit(1), c["first"]), tidy))
    return staged.drop(*t.values())
