"""Chats of different layouts in one canonical form, and their training text.

A table's layout is recognised by a fingerprint: a hash of its nested field paths. Each known
fingerprint selects a declared mapping to canonical turns: conversation, position, role and text.
Canonical turns are then written as one text per conversation, with marks between the turns and a
mask that says which stretches a model is trained on.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A turn is written ``<turn ROLE>TEXT</turn>`` and a line feed. A text may hold such marks
#: itself: there, each gets one more backslash after its ``<``, and reading takes one away.
ESCAPE = (r"<(\\*/?turn)", r"<\\$1")
UNESCAPE = (r"<\\(\\*/?turn)", r"<$1")


def field_paths(schema: T.DataType, prefix: str = "") -> set[str]:
    """The paths of all leaves of a schema; ``[]`` stands for the elements of an array."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{prefix}[]")
    if isinstance(schema, T.StructType):
        dot = "." if prefix else ""
        return {path for field in schema for path in field_paths(field.dataType, prefix + dot + field.name)}
    return {prefix}


def fingerprint(paths: set[str]) -> str:
    """A hash of field paths that does not depend on their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


@dataclass(frozen=True)
class Layout:
    """How one layout maps to turns: one row per turn, an array of messages, or a list of fields."""

    paths: frozenset[str]
    turn: tuple[str, str, str] | None = None
    messages: tuple[str, str, str] | None = None
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()


_LAYOUTS = [
    Layout(frozenset({"turn", "role", "text"}), turn=("turn", "role", "text")),
    Layout(frozenset({"messages[].role", "messages[].content"}), messages=("messages", "role", "content")),
    Layout(frozenset({"conversations[].from", "conversations[].value"}),
           messages=("conversations", "from", "value")),
    Layout(frozenset({"system", "instruction", "input", "output"}),
           fields=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(frozenset({"instruction", "input", "output"}),
           fields=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(frozenset({"instruction", "output"}),
           fields=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(frozenset({"prompt", "completion"}), fields=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(frozenset({"prompt", "response"}), fields=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(frozenset({"question", "answer"}), fields=(("user", ("question",)), ("assistant", ("answer",)))),
]
#: Mappings by fingerprint.
LAYOUTS = {fingerprint(set(layout.paths)): layout for layout in _LAYOUTS}
#: Roles as other layouts name them.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def layouts_of(schema: T.StructType) -> dict[str, Layout]:
    """The known layouts, by fingerprint, whose fields a table has; further fields are allowed."""
    paths = field_paths(schema)
    fitting = {known: layout for known, layout in LAYOUTS.items() if layout.paths <= paths}
    if not fitting:
        raise ValueError(f"no known chat layout has the fields {', '.join(sorted(paths))}")
    return fitting


def _is_filled(path: str) -> Column:
    """Whether a row has anything under a field path."""
    column = F.col(path.split("[]")[0])
    if "[]" in path:
        return F.coalesce(F.size(column) > 0, F.lit(False))
    return F.coalesce(column.cast("string") != "", F.lit(False))


def _turns_of(layout: Layout) -> Column:
    """What a row of one layout says: an array of ``turn``, ``role`` and ``text``."""
    if layout.turn:
        turn, role, text = map(F.col, layout.turn)
        return F.array(F.struct(turn.cast("long").alias("turn"), role.alias("role"), text.alias("text")))
    if layout.messages:
        column, role, text = layout.messages
        messages = F.transform(column, lambda m: F.struct(m[role].alias("role"), m[text].alias("text")))
    else:
        messages = F.filter(F.array(*(
            F.struct(F.lit(role).alias("role"), F.array_join(F.filter(
                F.array(*map(F.col, names)), lambda v: v != ""), "\n\n").alias("text"))
            for role, names in layout.fields)), lambda m: m["text"] != "")
    other = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return F.transform(messages, lambda m, i: F.struct(
        i.cast("long").alias("turn"), F.coalesce(other[F.lower(m["role"])], m["role"]).alias("role"), m["text"].alias("text")))


def canonical_turns(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Turns of a table in any known layout: ``id_col``, ``turn``, ``role`` and ``text``.

    A table may have the fields of several layouts. Then each row's mapping is looked up by the
    fingerprint of the fields that it fills; a row that fills those of no layout exactly takes the first
    layout of which it fills a field. NULL roles and texts become empty. Fields that are NULL or empty
    make no turn of their own in layouts of one row per exchange; a NULL or empty message array gives no
    turn. Further columns are ignored. An unknown layout raises ``ValueError``.
    """
    fitting = layouts_of(chats.schema)
    layouts = list(fitting.values())
    if len(layouts) == 1 and layouts[0].turn:
        turns = chats.select(id_col, *(F.col(c).alias(name) for c, name in zip(layouts[0].turn, ("turn", "role", "text"))))
    else:
        paths = sorted(set().union(*(layout.paths for layout in layouts)))
        filled = F.array_compact(F.array(*(F.when(_is_filled(path), F.lit(path)) for path in paths)))
        own = F.sha2(F.array_join(filled, "\n").cast("binary"), 256)
        said = [(known, layout, _turns_of(layout)) for known, layout in fitting.items()]
        exact = [F.when(F.col("fields") == known, turns) for known, _, turns in said]
        partly = [F.when(reduce(Column.__or__, map(_is_filled, sorted(layout.paths))), turns) for _, layout, turns in said]
        turns = (chats.withColumn("fields", own).select(F.col(id_col), F.explode(F.coalesce(*exact, *partly)).alias("m"))
                 .select(id_col, "m.turn", "m.role", "m.text"))
    return turns.withColumns({c: F.coalesce(c, F.lit("")) for c in ("role", "text")})


def format_chats(chats: DataFrame, id_col: str = "conv_id", learn_role: str = "assistant") -> DataFrame:
    """One training text per conversation: ``id_col``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists start (from 0) and length, in characters of ``formatted``, of every text
    by ``learn_role``: the part under the loss mask. Turns are ordered by number, those without one
    first, then by role and text; repeated rows are repeated turns. An empty table gives an empty
    result.
    """
    piece = F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">"), F.col("body"), F.lit("</turn>\n"))
    order = Window.partitionBy(id_col).orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.sum(F.char_length("piece")).over(before) - F.char_length("piece")
    mark = F.char_length(F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">")))
    span = F.struct((F.col("start") + mark).alias("start"), F.char_length("body").cast("long").alias("length"))
    return (canonical_turns(chats, id_col)
            .withColumn("body", F.regexp_replace("text", *map(F.lit, ESCAPE)))
            .withColumn("piece", piece).withColumn("start", start)
            .groupBy(id_col).agg(
                F.sort_array(F.collect_list(F.struct("start", "piece"))).alias("pieces"),
                F.sort_array(F.collect_list(F.when(F.col("role") == learn_role, span))).alias("loss_spans"))
            .select(id_col, F.array_join("pieces.piece", "").alias("formatted"), "loss_spans"))


def unescaped(text: Column) -> Column:
    """A text as it was before it was written between marks."""
    return F.regexp_replace(text, *map(F.lit, UNESCAPE))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of structs with ``role`` and ``text``."""
    parts = F.split(formatted, "</turn>\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        F.url_decode(F.substring_index(F.substr(part, F.lit(7)), ">", 1)).alias("role"),
        unescaped(F.substr(part, F.locate(">", part) + 1)).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order, with nothing between."""
    return F.array_join(F.transform(spans, lambda span: unescaped(
        F.substr(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")))), "")


def chat_digests(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Format all chats and digest what reading the result gives back.

    One row per conversation: ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed of
    every turn), ``loss_chars``, ``loss_sha256`` (text under the loss mask) and
    ``formatted_chars``.
    """
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (format_chats(chats, id_col)
            .select(id_col, "formatted", read_turns(F.col("formatted")).alias("turns"),
                    read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
            .select(id_col, F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
                    F.char_length("learnt").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
