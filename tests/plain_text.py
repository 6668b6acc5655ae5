"""Plain Python word splitting and Snowball Russian stemming, written as loops, to check the Spark expressions."""

import unicodedata

VOWELS = set("аеиоуыэюя")


def _word_char(ch):
    cat = unicodedata.category(ch)
    return cat[0] in ("L", "M", "N") or ch == "_"


def _letter(ch):
    return unicodedata.category(ch)[0] == "L"


def _digit(ch):
    return unicodedata.category(ch)[0] == "N"


def split_words(text):
    text = text.lower()
    out, cur, i, n = [], [], 0, len(text)
    while i < n:
        ch = text[i]
        if _word_char(ch):
            cur.append(ch)
        elif cur and i + 1 < n and _word_char(text[i + 1]) and (
            (ch in ".:'’" and _letter(text[i - 1]) and _letter(text[i + 1]))
            or (ch in ".,'’" and _digit(text[i - 1]) and _digit(text[i + 1]))
        ):
            cur.append(ch)
        else:
            if cur:
                out.append("".join(cur))
                cur = []
        i += 1
    if cur:
        out.append("".join(cur))
    return out


def _longest(word, endings, limit):
    """Longest ending of ``word`` from ``endings`` that starts at or after ``limit``."""
    best = None
    for e in endings:
        if word.endswith(e) and len(word) - len(e) >= limit and (best is None or len(e) > len(best)):
            best = e
    return best


def _guarded(word, group1, group2, limit):
    """Snowball 'among': the longest ending wins; a group-1 ending also needs а or я before it.

    Returns the shortened word, None when no ending matches, False when the longest one fails its check.
    """
    e = _longest(word, list(group1) + list(group2), limit)
    if e is None:
        return None
    start = len(word) - len(e)
    if e in group2:
        return word[:start]
    if start - 1 >= limit and word[start - 1] in "ая":
        return word[:start]
    return False


def stem(word):
    word = word.replace("ё", "е")
    n = len(word)
    pv = n
    for i, ch in enumerate(word):
        if ch in VOWELS:
            pv = i + 1
            break
    p2 = n
    i = 0
    state = 0
    while i < n:
        v = word[i] in VOWELS
        if state in (0, 2) and v:
            state += 1
        elif state in (1, 3) and not v:
            state += 1
            if state == 4:
                p2 = i + 1
                break
        i += 1
    w = word
    pg1 = ("в", "вши", "вшись")
    pg2 = ("ив", "ивши", "ившись", "ыв", "ывши", "ывшись")
    r = _guarded(w, pg1, pg2, pv)
    if isinstance(r, str):
        w = r
    else:
        e = _longest(w, ("ся", "сь"), pv)
        if e:
            w = w[: len(w) - len(e)]
        adj = ("ее", "ие", "ые", "ое", "ими", "ыми", "ей", "ий", "ый", "ой", "ем", "им", "ым", "ом", "его", "ого",
               "ему", "ому", "их", "ых", "ую", "юю", "ая", "яя", "ою", "ею")
        e = _longest(w, adj, pv)
        if e:
            w = w[: len(w) - len(e)]
            r = _guarded(w, ("ем", "нн", "вш", "ющ", "щ"), ("ивш", "ывш", "ующ"), pv)
            if isinstance(r, str):
                w = r
        else:
            v1 = ("ла", "на", "ете", "йте", "ли", "й", "л", "ем", "н", "ло", "но", "ет", "ют", "ны", "ть", "ешь", "нно")
            v2 = ("ила", "ыла", "ена", "ейте", "уйте", "ите", "или", "ыли", "ей", "уй", "ил", "ыл", "им", "ым", "ен",
                  "ило", "ыло", "ено", "ят", "ует", "уют", "ит", "ыт", "ены", "ить", "ыть", "ишь", "ую", "ю")
            r = _guarded(w, v1, v2, pv)
            if isinstance(r, str):
                w = r
            else:
                nouns = ("а", "ев", "ов", "ие", "ье", "е", "иями", "ями", "ами", "еи", "ии", "и", "ией", "ей", "ой",
                         "ий", "й", "иям", "ям", "ием", "ем", "ам", "ом", "о", "у", "ах", "иях", "ях", "ы", "ь",
                         "ию", "ью", "ю", "ия", "ья", "я")
                e = _longest(w, nouns, pv)
                if e:
                    w = w[: len(w) - len(e)]
    if w.endswith("и") and len(w) - 1 >= pv:
        w = w[:-1]
    e = _longest(w, ("ост", "ость"), pv)
    if e and len(w) - len(e) >= p2:
        w = w[: len(w) - len(e)]
    e = _longest(w, ("ейш", "ейше"), pv)
    if e:
        w = w[: len(w) - len(e)]
        if w.endswith("нн") and len(w) - 2 >= pv:
            w = w[:-1]
    elif w.endswith("нн") and len(w) - 2 >= pv:
        w = w[:-1]
    elif w.endswith("ь") and len(w) - 1 >= pv:
        w = w[:-1]
    return w
