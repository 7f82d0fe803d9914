"""Chat transcripts in one template from differently laid out conversation tables.

The nested field paths of a table are hashed into a fingerprint that selects a declarative mapping
to canonical turns (``turn, role, text``). Conversations are then rendered with control marks
around every turn. Marks inside texts are escaped reversibly, so a transcript can be read back
into exactly the turns it was made from. Everything is built from DataFrame functions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>\n"


@dataclass(frozen=True)
class Layout:
    """``fields`` identify the layout; ``turns`` is the SQL for an array of canonical turns.

    With ``by_turn`` a conversation is spread over rows; otherwise each row is one conversation.
    """

    fields: tuple[str, ...]
    turns: str
    by_turn: bool = False


def _turns(*turns: str) -> str:
    return "array(" + ", ".join(f"named_struct('turn', {i}L, 'role', {role}, 'text', {text})"
                                for i, (role, text) in enumerate(t.split(":", 1) for t in turns)) + ")"


LAYOUTS = [
    Layout(("turn", "role", "text"), "array(named_struct('turn', CAST(turn AS BIGINT), 'role', role, 'text', text))", by_turn=True),
    Layout(("messages[].role", "messages[].content"),
           "transform(messages, (m, i) -> named_struct('turn', CAST(i AS BIGINT), 'role', m.role, 'text', m.content))"),
    Layout(("conversations[].from", "conversations[].value"),
           "transform(conversations, (m, i) -> named_struct('turn', CAST(i AS BIGINT), 'role',"
           " CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END, 'text', m.value))"),
    Layout(("prompt", "response"), _turns("'user':prompt", "'assistant':response")),
    Layout(("instruction", "input", "output"),
           _turns("'user':concat_ws('\\n\\n', instruction, nullif(input, ''))", "'assistant':output")),
]


def field_paths(kind: T.DataType, prefix: str = "") -> set[str]:
    """Paths of all leaf fields; ``[]`` marks a step into a list."""
    if isinstance(kind, T.StructType):
        return {p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)}
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return {prefix}


def fingerprint(paths) -> str:
    """Hash of a set of field paths, independent of their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


MAPPINGS = {fingerprint(layout.fields): layout for layout in LAYOUTS}


def layout_of(df: DataFrame) -> Layout:
    """The mapping for a table, by the fingerprint of those of its fields that any layout uses."""
    known = {f for layout in LAYOUTS for f in layout.fields}
    paths = field_paths(df.schema) & known
    if (found := MAPPINGS.get(fingerprint(paths))) is None:
        # Further fields of other layouts may lie beside a complete one: the widest that fits counts.
        fitting = [layout for layout in LAYOUTS if set(layout.fields) <= paths]
        if not fitting:
            raise ValueError(f"no chat layout has the fields {sorted(field_paths(df.schema))}")
        found = max(fitting, key=lambda layout: len(layout.fields))
    return found


def canonical_turns(df: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """``id, turns`` with one row per conversation, whatever layout the table has.

    Turns are ordered by number, then role and text, so ties have a fixed order; repeated turns
    stay. NULL roles and texts become empty, NULL turn numbers come first, and a conversation
    without turns has an empty list.
    """
    layout = layout_of(df)
    rows = df.select(id_column, F.expr(layout.turns).alias("turns"))
    if layout.by_turn:
        rows = rows.groupBy(id_column).agg(F.flatten(F.collect_list("turns")).alias("turns"))
    clean = F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(
        t["turn"].alias("turn"), F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return rows.select(id_column, F.array_sort(clean).alias("turns"))


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<`` + backslashes + ``|``, so no control mark is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """Roles end at the line end, so they keep neither line ends nor ``<`` as they are."""
    for plain, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def unescape_role(role: Column) -> Column:
    for plain, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def with_transcript(conversations: DataFrame, learn: str = "assistant") -> DataFrame:
    """Replace ``turns`` with the ``formatted`` transcript and its ``loss_mask``: the spans
    (``start`` from 0, ``length``, in characters) that hold the texts of role ``learn``."""
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escape_role(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == learn).alias("learn")))
    out = conversations.withColumn("parts", parts)
    zero = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def step(state, part):
        start, size = state["at"] + F.length(part["head"]), F.length(part["body"]).cast("bigint")
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct((start + size + len(END)).alias("at"),
                        F.when(part["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return out.withColumns({"formatted": text, "loss_mask": F.aggregate("parts", zero, step)["spans"]}).drop("turns", "parts")


def read_turns(formatted: Column) -> Column:
    """The turns of a transcript as an array of ``role, text``."""
    chunks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda c: c != "")

    def parse(chunk):
        stop = F.locate("\n", chunk)
        return F.struct(unescape_role(F.substring(chunk, F.lit(1), stop - 1)).alias("role"),
                        unescape(F.substring(chunk, stop + 1, F.length(chunk) - stop - len(END))).alias("text"))

    return F.transform(chunks, parse)


def read_learned_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped span by span."""
    return F.array_join(F.transform(loss_mask, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def transcript_digests(transcripts: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Sizes and digests of transcripts, taken from what is read back from them."""
    read = transcripts.select(id_column, "formatted", read_turns(F.col("formatted")).alias("turns"),
                              read_learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned"))
    plain = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(id_column, F.size("turns").cast("bigint").alias("n_turns"), F.sha2(plain, 256).alias("turns_sha256"),
                       F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
