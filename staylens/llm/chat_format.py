"""Chat formatting: conversations of any known layout become turns, and turns become one training text.

A record's layout is the set of its nested field paths, whatever the values.  Its hash, the fingerprint, selects a
declarative mapping that says where turns, roles and texts are.  The template marks the turns; control strings that
occur inside a text get a backslash, which reading takes away again, so no text can end a turn or begin one.
All work is done by Spark's own functions on variant values.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources.tables import read_table


class Mapping(NamedTuple):
    """Where a layout keeps its turns.

    ``fields``: its nested field paths as a type without leaf types, fields in alphabetical order.  ``turns``: path
    of the list of turns with ``role`` and ``text`` in each, or None if ``texts`` pairs roles with paths.
    """

    fields: str
    turns: str | None = None
    role: str = "$.role"
    text: str = "$.content"
    texts: tuple[tuple[str, str], ...] = ()


LAYOUTS = [
    Mapping("{messages:[{content,role}]}", "$.messages"),
    Mapping("{messages:[{role,text}]}", "$.messages", text="$.text"),
    Mapping("{conversations:[{from,value}]}", "$.conversations", "$.from", "$.value"),
    Mapping("{completion,prompt}", texts=(("user", "$.prompt"), ("assistant", "$.completion"))),
    Mapping("{prompt,response}", texts=(("user", "$.prompt"), ("assistant", "$.response"))),
    Mapping("{instruction,output}", texts=(("user", "$.instruction"), ("assistant", "$.output"))),
    Mapping("{input,instruction,output}", texts=(("system", "$.instruction"), ("user", "$.input"), ("assistant", "$.output"))),
]
#: Other names of roles.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
BEGIN, NAMED, END = "<|turn|>", "<|text|>", "<|end|>"
#: The template's marks, and those of other common templates: a first character and what follows it.
CONTROL = r"(?=\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>>)"


def fields_of(record: Column) -> Column:
    """Nested field paths of a variant, as in Mapping."""
    kind = F.schema_of_variant(record)
    for pattern, to in ((r"OBJECT<", "{"), (r"ARRAY<", "["), (r": (?![{\[])[A-Z]+(\([0-9, ]+\))?", ""), (r"(?<=\[)[A-Z]+(\([0-9, ]+\))?", ""), (r"[:,] ", ","), (r",(?=[{\[])", ":")):
        kind = F.regexp_replace(kind, pattern, to)
    return kind


def fingerprint(fields: Column) -> Column:
    """Hash of a layout: its field paths, with closing brackets of either kind alike."""
    return F.xxhash64(F.regexp_replace(fields, r"[>\]}]", ")"))


def canonical_turns(record: Column, layouts: list[Mapping] = LAYOUTS) -> Column:
    """Turns (role, text) of a variant record by the mapping of its fingerprint; null for an unknown layout."""
    turn = "array<struct<role:string,text:string>>"

    def text_at(value: Column, path: str) -> Column:
        return F.coalesce(F.try_variant_get(value, path, "string"), F.lit(""))

    def role(name: Column) -> Column:
        other = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
        return F.coalesce(other[name], name)

    def turns_of(layout: Mapping) -> Column:
        if layout.turns is None:
            return F.array(*(F.struct(F.lit(name).alias("role"), text_at(record, path).alias("text")) for name, path in layout.texts))
        return F.transform(F.try_variant_get(record, layout.turns, "array<variant>"), lambda x: F.struct(
            role(text_at(x, layout.role)).alias("role"), text_at(x, layout.text).alias("text")))

    return F.coalesce(*(
        F.when(F.col("fingerprint") == fingerprint(F.lit(layout.fields)), turns_of(layout).cast(turn)) for layout in layouts))


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1$2\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + CONTROL, "$1$2")


def format_records(records: DataFrame, record_col: str = "record", layouts: list[Mapping] = LAYOUTS) -> DataFrame:
    """``records`` with ``fingerprint``, ``formatted`` and ``loss_spans`` in place of the variant ``record_col``.

    ``loss_spans`` has ``start`` (from 1) and ``length`` in code points of every assistant text in ``formatted``: what
    a model learns to write.  Null texts and roles count as empty.  A null record, and one of an unknown layout
    or without turns, gives null.
    """
    known = records.withColumn("fingerprint", fingerprint(fields_of(F.col(record_col))))
    turns = F.transform(canonical_turns(F.col(record_col), layouts), lambda t: F.struct(
        (t["role"] == "assistant").alias("learned"),
        F.concat(F.lit(BEGIN), escape(t["role"]), F.lit(NAMED)).alias("head"), escape(t["text"]).alias("body")))
    known = known.withColumn("_turns", turns)
    text = F.array_join(F.transform("_turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    first = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(now: Column, t: Column) -> Column:
        start, size = now["at"] + F.char_length(t["head"]), F.char_length(t["body"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct((start + size + len(END)).alias("at"), F.when(t["learned"], F.concat(now["spans"], span)).otherwise(now["spans"]).alias("spans"))

    spans = F.aggregate("_turns", first, add, lambda end: end["spans"])
    return known.withColumn("formatted", text).withColumn("loss_spans", spans).drop("_turns", record_col)


def read_turns(formatted: Column) -> Column:
    """Turns (role, text) of a formatted text."""
    parts = F.filter(F.split(formatted, r"<\|turn\|>"), lambda x: x != "")
    return F.transform(parts, lambda x: F.struct(
        unescape(F.substring_index(x, NAMED, 1)).alias("role"),
        unescape(F.regexp_replace(F.regexp_replace(x, r"(?s)\A.*?<\|text\|>", ""), r"<\|end\|>\z", "")).alias("text")))


def conversation_records(rows: DataFrame) -> DataFrame:
    """One record for each ``conv_id`` from rows with ``turn``, ``role`` and ``text``."""
    one = F.struct("turn", "role", "text")
    turns = F.transform(F.array_sort(F.collect_list(one)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(F.to_variant_object(F.struct(turns.alias("messages"))).alias("record"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and read turns and learned text back from the result, as counts and checksums.

    Turns with the same number are ordered by role and text.
    """
    done = format_records(conversation_records(rows)).withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"], s["length"]))), "")
    return done.withColumn("learned", learned).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def run_formatted_chats(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all stored conversations."""
    return conversation_digests(read_table(spark, root, "conversations"))
