"""Render conversations with a chat template that can always be read back.

A turn is ``[INST]role[/INST]text</s>``. Each turn is rendered plainly, parsed
again and compared with its source. A role or text that holds marks of its own
doesn't parse, so nobody can forge a turn: the marks are escaped with backslashes
and the turn is rendered again. The parser always undoes escapes, so a plain text
that reads like an escaped one is also caught and escaped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "[INST]", "[/INST]", "</s>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash into every mark, and before every backslash."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in (OPEN, MIDDLE, CLOSE):
        text = F.replace(text, F.lit(mark), F.lit(mark[0] + "\\" + mark[1:]))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(MIDDLE), text, F.lit(CLOSE))


def parse(rendered: Column) -> Column:
    """The turns of a rendered conversation: an array of role and text; null where it isn't well-formed.

    The grammar is deterministic: a turn ends at the first closing mark, its role at the first middle one. Neither
    a role nor a text may hold a mark.
    """
    parts = F.split(rendered, r"\Q" + CLOSE + r"\E", -1)
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part: Column) -> Column:
        middle = F.instr(part, F.lit(MIDDLE))
        begin = len(OPEN)
        once = lambda mark: F.length(F.replace(part, F.lit(mark), F.lit(""))) == F.length(part) - len(mark)
        well = F.startswith(part, F.lit(OPEN)) & (middle > begin) & once(OPEN) & once(MIDDLE)
        return F.when(well, F.struct(
            unescape(F.substring(part, F.lit(begin + 1), middle - 1 - begin)).alias("role"),
            unescape(F.substring(part, middle + len(MIDDLE), F.length(part))).alias("text")))

    read = F.transform(turns, turn)
    return F.when((F.element_at(parts, -1) == "") & ~F.exists(read, lambda t: t.isNull()), read)


def format_chats(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                 role_column: str = "role", text_column: str = "text", learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row per conversation: its id, ``formatted``, and ``loss_spans``.

    ``loss_spans`` are the texts to learn from, those of ``learned_role``, as
    ``start`` (from 0) and ``length`` in characters of ``formatted``. Turns come
    by number, those without one first, equal ones by role and text. Null roles
    and texts are empty; rows without an id form a conversation of their own.
    Other columns are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    source = turns.select(F.col(id_column).alias("id"), F.col(turn_column).alias("turn"), role.alias("role"), text.alias("text"))
    plain = render(F.col("role"), F.col("text"))
    same = F.coalesce(parse(plain) == F.array(F.struct("role", "text")), F.lit(False))
    kept = lambda c: F.when(same, F.col(c)).otherwise(escape(F.col(c)))
    rendered = source.select("id", "turn", "role", "text", kept("role").alias("shown_role"), kept("text").alias("shown"))
    rendered = rendered.withColumn("part", render(F.col("shown_role"), F.col("shown")))
    order = ["turn", "role", "text"]
    so_far = Window.partitionBy("id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rendered.select(
        "id", "role", "part", F.row_number().over(Window.partitionBy("id").orderBy(*order)).alias("number"),
        F.length("shown").cast("long").alias("length"),
        (F.sum(F.length("part").cast("long")).over(so_far) - F.length("shown") - len(CLOSE)).alias("start"))
    turn = F.struct("number", "part", F.when(F.col("role") == learned_role, F.struct("start", "length")).alias("loss"))
    chats = placed.groupBy("id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return chats.select(
        F.col("id").alias(id_column), F.array_join(F.col("turns.part"), "").alias("formatted"),
        F.filter(F.col("turns.loss"), lambda s: s.isNotNull()).alias("loss_spans"))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask as they were before rendering, one behind the other."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def read_back(chats: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Digests of what the formatted conversations hold, taken from the output alone."""
    turns, learned = parse(F.col("formatted")), learned_text(F.col("formatted"), F.col("loss_spans"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = chats.select(id_column, turns.alias("turns"), learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
    return read.select(
        id_column, F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
