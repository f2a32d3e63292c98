r"""Conversations as training text that parses back to the same turns.

A turn is written as ``### role: text</turn>`` and a line break. The parser parts the text at
``### `` and ``</turn>``, so a turn that holds these, or a backslash that would be read as an escape,
does not come back as it was. Such turns are found by parsing each one alone, and are written with
backslashes inside their control strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "### ", "</turn>"


def escape(text: Column) -> Column:
    r"""Double backslashes, and break ``### ``, ``</turn>`` and ``: `` with one."""
    for plain, written in (("\\", "\\\\"), (START, "#\\## "), (END, "<\\/turn>"), (": ", ":\\ ")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(": "), text, F.lit(END + "\n"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, f"{START}|{END}\n?", -1), lambda part: part != "")
    role = lambda part: F.substring_index(part, ": ", 1)
    return F.transform(parts, lambda part: F.struct(
        unescape(role(part)).alias("role"), unescape(F.substr(part, F.length(role(part)) + 3)).alias("text"),
    ))


def format_chats(turns: DataFrame) -> DataFrame:
    """Each conversation as one text: ``conv_id``, ``formatted`` and ``loss``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. ``loss`` lists the stretches to learn
    from, the texts of the assistant's turns, as ``start`` (from 0) and ``length`` in code points.

    Turns are ordered by ``turn``, null last; ties and repeated rows by role and text, and all are
    kept. Null roles and texts count as empty. Rows with a null ``conv_id`` are one conversation. A
    conversation is one value, so it must fit into a task. An empty table gives no rows. The job
    fails if any result does not parse back to its turns.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    plain = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    alone = F.array(F.struct("role", "text"))
    safe = parse(render(F.col("role"), F.col("text"))) == alone
    written = plain.withColumn("_safe", safe).select(
        "*", F.when(F.col("_safe"), F.col("role")).otherwise(escape(F.col("role"))).alias("_role"),
        F.when(F.col("_safe"), F.col("text")).otherwise(escape(F.col("text"))).alias("_text"),
    ).withColumn("_piece", render(F.col("_role"), F.col("_text")))
    order = [F.col("turn").asc_nulls_last(), F.col("role"), F.col("text")]
    window = Window.partitionBy("conv_id").orderBy(*order)
    before = F.coalesce(F.sum(F.length("_piece")).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = written.select(
        "conv_id", "role", "text", "_piece", F.row_number().over(window).alias("_at"),
        (before + F.length("_role") + len(START) + 2).cast("int").alias("_start"), F.length("_text").alias("_length"),
    )
    row = F.struct("_at", "_piece", "role", "text", "_start", "_length")
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("_turns"))
    spoken = F.filter("_turns", lambda t: t["role"] == "assistant")
    out = whole.select(
        "conv_id", F.array_join("_turns._piece", "").alias("formatted"),
        F.transform(spoken, lambda t: F.struct(t["_start"].alias("start"), t["_length"].alias("length"))).alias("loss"),
        F.transform("_turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("_source"),
    )
    exact = parse(F.col("formatted")) == F.col("_source")
    checked = F.when(exact, F.col("formatted")).otherwise(F.raise_error(F.lit("a formatted conversation does not parse back")).cast("string"))
    return out.select("conv_id", checked.alias("formatted"), "loss")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, all read back from the text and its loss stretches."""
    learnt = F.array_join(F.transform("loss", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"]))), "")
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        formatted.withColumn("_turns", parse(F.col("formatted"))).withColumn("_learnt", learnt)
        .select(
            "conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
            F.length("_learnt").cast("long").alias("loss_chars"), F.sha2("_learnt", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
