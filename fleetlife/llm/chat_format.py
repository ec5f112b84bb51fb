"""Conversations as training text: typed parts, reversible escapes and a loss mask.

A message is a list of parts (kind, text, uri, units).  A visitor turns each
into text: words are escaped, and images, audio and documents become numbered
placeholders, recorded as attachments with the tokens they expand to.  Turns
stand between control strings that cannot occur inside escaped text, so the
conversation can be read back exactly.  Everything is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "kind string, text string, uri string, units int"
START, MIDDLE, END = "<|turn|>", "<|says|>", "<|end|>"
#: Tokens that one unit of an attachment expands to: a tile, a second, a page.
EXPANDED = {"image": 256, "audio": 25, "document": 512}


def escape(text: Column) -> Column:
    """``text`` without control strings: backslashes doubled, ``<|`` and ``|>`` parted by one."""
    parted = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    parted = F.replace(parted, F.lit("<|"), F.lit("<\\|"))
    return F.replace(parted, F.lit("|>"), F.lit("|\\>"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_part(text: Column) -> Column:
    """One text part, for messages that are plain text; null counts as empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("uri"), F.lit(None).cast("int").alias("units")))


def visit(parts: Column) -> Column:
    """A message's parts, flattened: its text and its attachments in order."""
    def flat(part: Column, place: Column) -> Column:
        shown = F.when(part["kind"] == "text", escape(F.coalesce(part["text"], F.lit(""))))
        for kind in EXPANDED:
            shown = shown.when(part["kind"] == kind, F.concat(F.lit(f"<|{kind}:"), place.cast("string"), F.lit("|>")))
        return shown.otherwise("")  # unknown kinds have no text

    def attached(part: Column, place: Column) -> Column:
        size = None
        for kind, tokens in EXPANDED.items():
            each = F.coalesce(part["units"], F.lit(1)) * tokens
            size = F.when(part["kind"] == kind, each) if size is None else size.when(part["kind"] == kind, each)
        return F.struct(place.alias("place"), part["kind"].alias("kind"), part["uri"].alias("uri"), size.alias("tokens"))

    return F.struct(F.array_join(F.transform(parts, flat), "").alias("text"),
                    F.filter(F.transform(parts, attached), lambda a: a["tokens"].isNotNull()).alias("attachments"))


def format_conversations(messages: DataFrame, parts: Column | None = None) -> DataFrame:
    """One row per conversation: formatted text, loss spans, attachments and their tokens.

    ``messages`` has conv_id, turn, role and text, or ``parts`` gives each
    message's parts.  Messages are ordered by turn, nulls first; equal turns by
    role and text.  The loss spans (start, length, in code points from 0) cover
    the assistant's messages without their control strings.
    """
    parts = text_part(F.col("text")) if parts is None else parts
    seen = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), visit(parts).alias("body"))
    opening = F.concat(F.lit(START), escape(F.col("role")), F.lit(MIDDLE))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "body.text")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    placed = (seen.withColumn("opening", opening).withColumn("piece", F.concat("opening", "body.text", F.lit(END)))
              .select("conv_id", "role", "body", "piece", F.row_number().over(in_order).alias("place"),
                      (F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("opening")).alias("start")))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "piece", "role", "start", "body"))).alias("turns"))
    spoken = F.filter("turns", lambda t: t["role"] == "assistant")
    files = F.flatten(F.transform("turns", lambda t: F.transform(
        t["body"]["attachments"], lambda a: F.struct(t["place"].alias("turn"), a["place"].alias("place"), a["kind"].alias("kind"),
                                                     a["uri"].alias("uri"), a["tokens"].alias("tokens")))))
    return whole.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(spoken, lambda t: F.struct(t["start"].alias("start"), F.length(t["body"]["text"]).cast("long").alias("length"))).alias("loss"),
        files.alias("attachments"),
        F.aggregate(F.transform(files, lambda a: a["tokens"].cast("long")), F.lit(0).cast("long"), lambda s, n: s + n).alias("attached_tokens"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted text holds: its turns (role, text) and the text under the loss mask."""
    pieces = F.slice(F.split("formatted", r"<\|turn\|>"), 2, F.greatest(F.size(F.split("formatted", r"<\|turn\|>")) - 1, F.lit(0)))

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, MIDDLE, 1)
        text = F.substr(piece, F.length(role) + len(MIDDLE) + 1, F.length(piece) - F.length(role) - len(MIDDLE) - len(END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    under = F.transform("loss", lambda s: unescape(F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return formatted.select("conv_id", "formatted", F.transform(pieces, turn).alias("turns"), F.array_join(under, "").alias("loss_text"))


def checksums(formatted: DataFrame) -> DataFrame:
    """Per conversation: counts and digests of what reads back from the formatted text."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(formatted).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
