"""Conversations rebuilt from messages that quote each other.

A line's quote level is the number of ``>`` signs that begin it.  Paragraphs of
one level are normalised and hashed, and each quoted paragraph is joined to
the earliest message of its channel that wrote it.  A message answers the one
it quotes most at the lowest level.  Following these answers to their start
gives the conversation and each message's depth in it, so that sorting by
(depth, sent, id) puts every message after the one it answers.

All steps are DataFrame operations.  A paragraph that very many messages quote
meets one original row in the join, which Spark can split.

Defined cases: a message that quotes nothing known, or has no id, channel or
sending order, begins a conversation; a null text counts as empty; messages
that repeat an id keep their own text and share the conversation; an empty
table gives an empty result; further columns stay, and the columns that the
operator adds replace those of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.session import run_folder

PREFIX = r"^(?: ?>)+ ?"
#: The line that mail programs put before a quotation.
ATTRIBUTION = r"(?i)^\s*on\b.*\bwrote:\s*$"


def link_conversations(messages: DataFrame) -> DataFrame:
    """``messages`` (id, channel, sent, role, text) with their place in a conversation.

    Adds ``own_text`` (without quotes), ``answers`` (id or null),
    ``conversation`` (id of its first message), ``depth`` and ``chat_turn``,
    the message in chat markup.
    """
    spark = messages.sparkSession
    added = ["own_text", "answers", "conversation", "depth", "chat_turn"]
    messages = messages.drop(*added)
    folder = run_folder(spark, "quotations")
    paragraphs(messages).write.parquet(f"{folder}/paragraphs")
    answered(spark.read.parquet(f"{folder}/paragraphs")).write.parquet(f"{folder}/answers")
    places = follow_answers(spark.read.parquet(f"{folder}/answers"))
    own = F.array_join(F.filter(quoted_lines(F.col("text")), lambda x: x.level == 0).line, "\n")
    placed = messages.join(places, "id", "left").withColumns({
        "own_text": F.regexp_replace(own, r"^\s+|\s+$", ""),
        "conversation": F.coalesce("conversation", "id"), "depth": F.coalesce("depth", F.lit(0))})
    turn = F.concat(F.lit("<|"), F.coalesce("role", F.lit("user")), F.lit("|>\n"), "own_text", F.lit("\n<|end|>\n"))
    return placed.withColumn("chat_turn", turn).select(*messages.columns, *added)


def quoted_lines(text: Column) -> Column:
    """Lines of a text as structs (level, line), without quote signs and attribution lines."""
    lines = F.split(F.coalesce(text, F.lit("")), r"\r?\n")
    parsed = F.transform(lines, lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, PREFIX, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(line, PREFIX, "").alias("line")))
    return F.filter(parsed, lambda x: ~x.line.rlike(ATTRIBUTION))


def paragraphs(messages: DataFrame) -> DataFrame:
    """Normalised paragraphs of all messages: id, channel, sent, level, digest, size."""
    lines = messages.select("id", "channel", "sent", quoted_lines(F.col("text")).alias("lines"))
    # A blank line or a change of level ends a paragraph.
    level, line = F.col("lines.level"), F.col("lines.line")
    blank = lambda i: F.trim(F.get(line, i)) == ""
    begins = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: ~blank(i) & (
        (i == 0) | blank(i - 1) | (F.get(level, i) != F.get(level, i - 1))))
    ends = lambda start, k: F.coalesce(F.get(F.col("begins"), k + 1), F.size("lines")) - start
    parts = F.transform("begins", lambda start, k: F.struct(
        F.get(level, start).alias("level"),
        F.trim(F.lower(F.regexp_replace(F.array_join(F.slice(line, start + 1, ends(start, k)), " "), r"\s+", " "))).alias("text")))
    found = lines.filter(F.size("lines") > 0).withColumn("begins", begins)
    return found.select("id", "channel", "sent", F.explode(parts).alias("p")).select(
        "id", "channel", "sent", "p.level", F.sha2("p.text", 256).alias("digest"), F.length("p.text").alias("size"))


def answered(parts: DataFrame) -> DataFrame:
    """The message that each quoting message answers: id, answers."""
    originals = parts.filter("level = 0").groupBy("channel", "digest").agg(F.min(F.struct("sent", "id")).alias("original"))
    found = parts.filter("level > 0").join(originals, ["channel", "digest"]).filter(
        F.struct(F.col("original.sent"), F.col("original.id")) < F.struct("sent", "id"))
    votes = found.groupBy("id", "original", "level").agg(F.sum("size").alias("size"))
    return votes.groupBy("id").agg(F.min_by("original.id", F.struct("level", -F.col("size"), "original")).alias("answers"))


def follow_answers(answers: DataFrame) -> DataFrame:
    """First message and depth of every answering message: id, answers, conversation, depth.

    Every pass doubles the distance that a message looks back, so even a chain
    of a million answers takes twenty passes.
    """
    spark = answers.sparkSession
    folder = run_folder(spark, "answers")
    seen = answers.filter("id is not null").withColumns({"up": F.col("answers"), "depth": F.lit(1), "open": F.lit(True)})
    step = 0
    while True:
        seen.write.parquet(f"{folder}/{step}")
        seen = spark.read.parquet(f"{folder}/{step}")
        if seen.filter("open").isEmpty():
            return seen.select("id", "answers", F.col("up").alias("conversation"), "depth")
        further = seen.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("open").alias("goes_on"))
        moved = seen.filter("open").join(further, "up", "left").select(
            "id", "answers", F.coalesce("next", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("goes_on", F.lit(False)).alias("open"))
        seen = moved.unionByName(seen.filter("not open"))
        step += 1
