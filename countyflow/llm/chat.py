"""Chat formatting: records of many layouts become one canonical list of turns, then one training text.

A layout is recognised by its fingerprint, a hash of those nested field paths
of a record that some layout reads; other fields don't matter.  The
fingerprint selects a declarative mapping to turns.  The
template marks where turns begin and end; the same marks inside a text are
escaped, so the turns can be read back exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

TURNS = "array<struct<role: string, text: string>>"
TURN_END = "</turn>\n"
ESCAPED_END = "<\\/turn>\n"
LEARNED_ROLE = "assistant"


def _listed(field: str, role: str, text: str) -> Callable[[Column], Column]:
    """Turns from a list of messages that name their role and text in their own way."""
    names = {"human": "user", "gpt": "assistant"}

    def turns(record: Column) -> Column:
        return F.transform(
            record[field],
            lambda m: F.struct(F.coalesce(*[F.when(m[role] == k, v) for k, v in names.items()], m[role]).alias("role"), m[text].alias("text")),
        )

    return turns


def _pair(answer: str, *question: str) -> Callable[[Column], Column]:
    """A user turn from one or more fields, empty ones left out, and an assistant turn from another."""

    def turns(record: Column) -> Column:
        asked = F.concat_ws("\n\n", *[F.when(record[q] != "", record[q]) for q in question])
        return F.array(
            F.struct(F.lit("user").alias("role"), asked.alias("text")), F.struct(F.lit("assistant").alias("role"), record[answer].alias("text"))
        )

    return turns


# The fields of each known layout, and how its turns are found.
LAYOUTS = {
    "messages array<struct<role string, content string>>": _listed("messages", "role", "content"),
    "messages array<struct<role string, text string>>": _listed("messages", "role", "text"),
    "conversations array<struct<from string, value string>>": _listed("conversations", "from", "value"),
    "prompt string, response string": _pair("response", "prompt"),
    "prompt string, completion string": _pair("completion", "prompt"),
    "instruction string, output string": _pair("output", "instruction"),
    "instruction string, input string, output string": _pair("output", "instruction", "input"),
}
LIST_FIELDS = ["messages", "conversations"]


def all_field_paths(schema: StructType) -> list[str]:
    """The field names of a record and of the records it lists, in alphabetical order."""
    paths = [f.name for f in schema]
    for f in schema:
        if isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType):
            paths += [f"{f.name}[].{name}" for name in f.dataType.elementType.names]
    return sorted(paths)


def read_paths() -> set[str]:
    """What layouts read, without the lists themselves: an empty list says nothing."""
    return {path for fields in LAYOUTS for path in all_field_paths(StructType.fromDDL(fields))} - set(LIST_FIELDS)


def field_paths(schema: StructType) -> str:
    """The paths that some layout reads; where messages are listed, they are the conversation and only theirs count."""
    read = read_paths()
    paths = [path for path in all_field_paths(schema) if path in read]
    return ",".join([path for path in paths if "[]." in path] or paths)


def json_field_paths(record: Column) -> Column:
    """The same for a JSON object; of a list, the first entry counts."""

    def listed(field: str) -> Column:
        names = F.json_object_keys(F.get_json_object(record, f"$.{field}[0]"))
        return F.coalesce(F.transform(names, lambda name: F.concat(F.lit(f"{field}[]."), name)), F.array().cast("array<string>"))

    paths = F.array_sort(F.concat(F.json_object_keys(record), *map(listed, LIST_FIELDS)))
    paths = F.array_intersect(paths, F.array(*map(F.lit, sorted(read_paths()))))
    of_messages = F.filter(paths, lambda path: F.contains(path, F.lit("[].")))
    return F.array_join(F.when(F.size(of_messages) > 0, of_messages).otherwise(paths), ",")


def turns_of_json(records: DataFrame, json_col: str = "record") -> DataFrame:
    """``records`` with ``turns``, each row by the layout of its own JSON object.

    Rows that are NULL, no JSON object, or of an unknown layout get NULL turns.
    """
    found = F.xxhash64(json_field_paths(F.col(json_col)))
    turns = F.lit(None).cast(TURNS)
    for fields, mapping in LAYOUTS.items():
        layout = StructType.fromDDL(fields)
        turns = F.when(found == F.xxhash64(F.lit(field_paths(layout))), mapping(F.from_json(json_col, layout))).otherwise(turns)
    return records.withColumn("turns", turns)


def turns_of_table(records: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, turns) of a table whose columns hold one of the layouts or one row per turn; other columns don't matter.

    A table of turn rows (turn, role, text) is ordered by turn, then role and
    text; repeated rows are repeated turns.  Rows without an identifier form
    one conversation without one.  An unknown layout is an error.
    """
    others = records.drop(id_col)
    if {"turn", "role", "text"} <= set(others.columns):
        rows = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
        records = records.groupBy(id_col).agg(F.transform(rows, lambda r: F.struct(r["role"], r["text"])).alias("messages"))
        others = records.drop(id_col)
    known = {field_paths(layout): (layout, mapping) for layout, mapping in ((StructType.fromDDL(f), m) for f, m in LAYOUTS.items())}
    if (found := field_paths(others.schema)) not in known:
        raise ValueError(f"unknown layout: {','.join(all_field_paths(others.schema))}")
    layout, mapping = known[found]
    return records.select(id_col, mapping(F.struct(*layout.names)).alias("turns"))


def escape(text: Column) -> Column:
    """A text in which the end mark of a turn can't occur."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(TURN_END), F.lit(ESCAPED_END))


def unescape(text: Column) -> Column:
    """The text before ``escape``."""
    return F.replace(F.replace(text, F.lit(ESCAPED_END), F.lit(TURN_END)), F.lit("\\\\"), F.lit("\\"))


def format_turns(turns: Column) -> Column:
    """Segments (text, learned) that make up the training text; a model learns those that assistants wrote.

    NULL roles and texts count as empty.
    """
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(F.concat(F.lit("<turn "), F.url_encode(F.coalesce(t["role"], F.lit(""))), F.lit(">\n")).alias("text"), F.lit(False).alias("learned")),
                F.struct(
                    escape(F.coalesce(t["text"], F.lit(""))).alias("text"), F.coalesce(t["role"] == LEARNED_ROLE, F.lit(False)).alias("learned")
                ),
                F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("learned")),
            ),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a training text."""
    parts = F.split(formatted, TURN_END)
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda p: F.struct(
            F.url_decode(F.regexp_extract(p, r"^<turn ([^>]*)>\n", 1)).alias("role"),
            unescape(F.substr(p, F.instr(p, F.lit(">\n")) + 2)).alias("text"),
        ),
    )


def format_conversations(records: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, formatted, segments) of each conversation in a table of any known layout."""
    formatted = turns_of_table(records, id_col).select(id_col, format_turns(F.col("turns")).alias("segments"))
    return formatted.select(id_col, F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def conversation_report(records: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations say when read back: all turns, and the text to learn."""
    formatted = format_conversations(records)
    turns = read_turns(F.col("formatted"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescape(s["text"])), "")
    return formatted.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
