"""Chat formatting: conversations as one marked-up text each, with a loss mask.

A run of adjacent turns with one role becomes one block::

    <|im_start|>user\\nfirst text<|im_next|>second text<|im_end|>\\n

Inside texts, ``<|`` is written ``<\\|`` (one more backslash for every one that
stood there), so no text can open or close a block and every text can be read
back exactly. Roles are percent-encoded for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"
# Elements whose sizes are added up together.
GROUP = 128


def escape(text: Column) -> Column:
    """``text`` without any control string; ``unescape`` restores it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def offsets(sizes: Column) -> Column:
    """The sum of all elements before each element of an array of sizes.

    An aggregate copies the sums it has at every step, so it works on groups of
    elements and then on their totals; the time stays in proportion to the array.
    """
    def sums(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0)), lambda seen, size: F.concat(
            seen, F.array(F.element_at(seen, -1) + size)))

    groups = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / GROUP).cast("int")),
                         lambda g: sums(F.slice(sizes, g * GROUP + 1, GROUP)))
    totals = sums(F.transform(groups, lambda group: F.element_at(group, -1)))
    return F.flatten(F.zip_with(groups, F.slice(totals, 1, F.size(totals) - 1), lambda group, base: F.transform(
        F.slice(group, 1, F.size(group) - 1), lambda at: at + base)))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, formatted, and loss_spans: the [start, end) code points of
    every text of ``trained_role``. Turns are ordered by ``turn`` (nulls first),
    ties by role and text; repeated rows are repeated turns. A null role or
    text is empty; rows with a null conv_id form one conversation. Other
    columns are ignored. An empty table gives no rows.
    """
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (
        F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]))

    def block(start: Column, number: Column) -> Column:
        end = F.coalesce(F.get("starts", number + 1), F.size("turns"))
        role = F.get("turns", start)["role"]
        return F.struct(
            F.concat(F.lit(START), F.url_encode(role), F.lit("\n")).alias("opening"),
            (role == trained_role).alias("trained"),
            F.transform(F.slice("turns", start + 1, end - start), lambda t: escape(t["text"])).alias("texts"))

    def places(b: Column) -> Column:
        """The characters before and in each text of a block, and those up to the next text or block."""
        return F.transform(b["texts"], lambda text, i: F.struct(
            F.when(i == 0, F.char_length(b["opening"])).otherwise(0).alias("before"),
            F.char_length(text).alias("chars"),
            F.when(i == F.size(b["texts"]) - 1, len(END)).otherwise(len(NEXT)).alias("after"),
            b["trained"].alias("trained")))

    def span(place: Column, at: Column) -> Column:
        start = at + place["before"]
        return F.struct(start.alias("start"), (start + place["chars"]).alias("end"), place["trained"].alias("trained"))

    blocks = ordered.withColumn("starts", starts).select("conv_id", F.transform("starts", block).alias("blocks"))
    placed = blocks.select(
        "conv_id", F.array_join(F.transform("blocks", lambda b: F.concat(
            b["opening"], F.array_join(b["texts"], NEXT), F.lit(END))), "").alias("formatted"),
        F.flatten(F.transform("blocks", places)).alias("places"))
    sizes = F.transform("places", lambda p: p["before"] + p["chars"] + p["after"])
    spans = placed.select("conv_id", "formatted", "places", sizes.alias("sizes")).select(
        "conv_id", "formatted", F.zip_with("places", offsets(F.col("sizes")), span).alias("spans"))
    return spans.select("conv_id", "formatted", F.transform(
        F.filter("spans", lambda s: s["trained"]), lambda s: F.struct(s["start"], s["end"])).alias("loss_spans"))


def read_turns(formatted: str | Column) -> Column:
    """The turns of a formatted conversation: array<struct<role, text>>."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    blocks = F.split(formatted, r"<\|im_start\|>")

    def turns(block: Column) -> Column:
        head = F.instr(block, "\n")
        role = F.url_decode(F.substring_index(block, "\n", 1))
        body = F.substring(block, head + 1, F.char_length(block) - head - len(END))
        return F.transform(F.split(body, r"<\|im_next\|>"),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), turns))


def read_trained_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """All text under the loss mask, unescaped, with nothing between the texts.

    Texts are cut out of four bytes for each code point, where a place is found without
    counting. Each is read with the character before it, since a byte order mark that
    comes first would be lost.
    """
    def cut(points: Column, s: Column) -> Column:
        piece = F.decode(F.substring(points, 4 * s["start"] - 3, 4 * (s["end"] - s["start"] + 1)), "UTF-32")
        return unescape(F.substring(piece, 2, s["end"] - s["start"]))

    return F.get(F.transform(F.array(F.encode(F.col(formatted), "UTF-32")), lambda points: F.array_join(
        F.transform(spans, lambda s: cut(points, s)), "")), F.lit(0))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and sum up what reads back from the formatted texts."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns("formatted").alias("turns"),
        read_trained_text().alias("trained"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
