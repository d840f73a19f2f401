"""Convert chat records of several layouts into one training format with a loss mask.

Records are JSON objects or the rows of a table.  The field paths of a record, nested ones
included, are hashed to a fingerprint, which selects the layout that says where its turns are.
The canonical turns become

    <|turn|>role
    text<|end|>

one after the other.  Control strings of this and other common formats inside a text get a
backslash behind their first character and are restored on reading.  The loss mask covers the
texts of the assistant.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TURN, END = "<|turn|>", "<|end|>"
CONTROL_STRINGS = (
    TURN,
    END,
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)
_REST = "|".join(re.escape(c[1:]).replace("<", r"\x3C") for c in CONTROL_STRINGS)
_ESCAPE = rf"([<\[])(?=\\*(?:{_REST}))"
_UNESCAPE = rf"([<\[])\\(?=\\*(?:{_REST}))"

_TURNS = "array<struct<role string, text string>>"
# The JSON reader stops at strings of 20 million characters unless told otherwise.
_ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


def _turn(role: Column | str, text: Column) -> Column:
    return F.struct((F.lit(role) if isinstance(role, str) else role).alias("role"), text.alias("text"))


def _renamed(speaker: Column) -> Column:
    return F.when(speaker == "human", "user").when(speaker == "gpt", "assistant").otherwise(speaker)


def _with_input(r: Column) -> Column:
    return F.concat_ws("\n\n", r["instruction"], F.nullif(r["input"], F.lit("")))


# Field paths of a layout, its fields, and its turns as an array taken from a record with these fields.
LAYOUTS = {
    "role,text": ("role string, text string", lambda r: F.array(_turn(r["role"], r["text"]))),
    "messages[content,role]": (
        "messages array<struct<role string, content string>>",
        lambda r: F.transform(r["messages"], lambda m: _turn(m["role"], m["content"])),
    ),
    "conversations[from,value]": (
        "conversations array<struct<`from` string, value string>>",
        lambda r: F.transform(r["conversations"], lambda m: _turn(_renamed(m["from"]), m["value"])),
    ),
    "completion,prompt": (
        "prompt string, completion string",
        lambda r: F.array(_turn("user", r["prompt"]), _turn("assistant", r["completion"])),
    ),
    "instruction,output": (
        "instruction string, output string",
        lambda r: F.array(_turn("user", r["instruction"]), _turn("assistant", r["output"])),
    ),
    "input,instruction,output": (
        "instruction string, input string, output string",
        lambda r: F.array(_turn("user", _with_input(r)), _turn("assistant", r["output"])),
    ),
}


def field_paths(record: Column) -> Column:
    """Sorted field names of a JSON object, with those of nested arrays of objects in brackets."""
    shape = F.schema_of_variant(F.try_parse_json(record))
    for pattern, short in ((r": ARRAY<OBJECT<([^<>]*)>>", r"[$1]"), (r": [A-Z][A-Z0-9]*(\(\d+,\d+\))?", ""), (r"^OBJECT<|>$|\s", "")):
        shape = F.regexp_replace(shape, pattern, short)
    return shape


def column_paths(schema: StructType) -> str:
    """``field_paths`` of the records that the columns of a table hold."""
    nested = {f.name: getattr(f.dataType, "elementType", None) for f in schema.fields}
    return ",".join(n + (f"[{column_paths(t)}]" if isinstance(t, StructType) else "") for n, t in sorted(nested.items()))


def _turn_rows(found: DataFrame, turns: Column) -> DataFrame:
    return found.select("id", "position", F.posexplode(turns.cast(_TURNS)).alias("place", "turn")).select(
        "id",
        "position",
        "place",
        F.coalesce("turn.role", F.lit("")).alias("role"),
        F.coalesce("turn.text", F.lit("")).alias("text"),
    )


def canonical_turns(records: DataFrame) -> DataFrame:
    """Turns of JSON records as rows ``(id, position, place, role, text)``.

    ``records`` has ``id``, ``position`` (order of the records of one conversation) and ``record``.
    Records that are no JSON or have no known layout give no turns; ``unread_records`` lists them.
    Missing roles and texts are empty.
    """
    turns = F.lit(None).cast(_TURNS)
    for paths, (fields, mapping) in LAYOUTS.items():
        record = F.from_json("record", fields, _ANY_LENGTH)
        turns = F.when(F.col("fingerprint") == F.xxhash64(F.lit(paths)), mapping(record).cast(_TURNS)).otherwise(turns)
    return _turn_rows(records.withColumn("fingerprint", F.xxhash64(field_paths(F.col("record")))), turns)


def unread_records(records: DataFrame) -> DataFrame:
    """The records that ``canonical_turns`` leaves out: ``id``, ``position`` and ``fields``.

    ``fields`` are the record's field paths.  They are NULL if it is no JSON, or too long for the
    reader that finds the paths (16 million bytes); such chats have to come as a table.
    """
    fields = records.select("id", "position", field_paths(F.col("record")).alias("fields"))
    return fields.where(F.col("fields").isNull() | ~F.col("fields").isin(*LAYOUTS))


def table_turns(table: DataFrame, conversation: str, position: str) -> DataFrame:
    """``canonical_turns`` of a table whose columns, other than the two named, are the fields of a record.

    The field paths of the columns select the layout once for the whole table, and texts may have
    any length.  Columns of no known layout are an error.
    """
    record = table.drop(conversation, position)
    paths = column_paths(record.schema)
    if paths not in LAYOUTS:
        raise ValueError(f"no chat layout has the fields {paths}")
    found = table.select(F.col(conversation).alias("id"), F.col(position).alias("position"), F.struct(*record.columns).alias("record"))
    return _turn_rows(found, LAYOUTS[paths][1](F.col("record")))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _UNESCAPE, "$1")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``id``, ``formatted`` and ``loss``, the spans ``(start, length)`` to learn.

    Takes the rows of ``canonical_turns``.  Turns follow ``position`` and ``place``; ties go by role and
    text.  Spans count characters from 0.
    """
    # Rows are sorted with one copy of their text.
    head = F.concat(F.lit(TURN), F.url_encode("role"), F.lit("\n"))
    bodies = turns.select("id", "position", "place", "role", escape(F.col("text")).alias("body"))
    size = F.length(head) + F.length("body") + len(END) + 1
    order = Window.partitionBy("id").orderBy("position", "place", "role", "body").rowsBetween(Window.unboundedPreceding, 0)
    placed = bodies.withColumns({"end": F.sum(size).over(order), "number": F.row_number().over(order)})
    length = F.length("body").cast("long")
    span = F.when(F.col("role") == "assistant", F.struct((F.col("end") - len(END) - 1 - length).alias("start"), length.alias("length")))
    piece = F.concat(head, "body", F.lit(f"{END}\n"))
    whole = placed.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("number", piece.alias("piece"), span.alias("span")))).alias("turns")
    )
    return whole.select(
        "id",
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss"),
    )


def read_chats(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``id``, ``turns`` (role, text), ``loss_text`` and ``formatted``."""
    parts = F.split("formatted", re.escape(END) + "\n")
    turns = F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda p: F.struct(
            F.url_decode(F.substring_index(F.substr(p, F.lit(len(TURN) + 1)), "\n", 1)).alias("role"),
            unescape(F.substr(p, F.instr(p, "\n") + 1)).alias("text"),
        ),
    )
    learnt = F.transform("loss", lambda s: unescape(F.substr("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return chats.select("id", turns.alias("turns"), F.array_join(learnt, "").alias("loss_text"), "formatted")


def formatting_report(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) and describe what reads back.

    Returns per ``conv_id``: ``n_turns``, ``turns_sha256`` (of role and text, a newline after each),
    ``loss_chars`` and ``loss_sha256`` (of the text under the loss mask) and ``formatted_chars``.
    NULL texts and roles are empty, other columns are ignored, repeated rows are turns of their own.
    """
    turns = table_turns(conversations.select("conv_id", "turn", "role", "text"), "conv_id", "turn")
    read = read_chats(format_chats(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
