"""Conversations rebuilt from messages that quote each other.

Quoted lines start with one > for every message between.  The passage quoted at
the first level is the text of the message that is answered, so its hash finds
that message; the passage at the second level tells apart messages with the
same text.  Where only parts of a message are quoted, or parts of several, the
hashes of paragraphs and lines find them.  Following the answers up to their start gives the conversation of
each message and its place in the order of replies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliokit.llm.storage import saved

QUOTE = r"^(?:\s?>)+"
#: Share of a quoted paragraph that must come from one message, and share of the whole
#: quotation that its paragraphs must make up.  A greeting that two messages share links neither.
MOST, ENOUGH = 0.5, 0.2


def _level(line: Column) -> Column:
    """Number of quotation marks that a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), r"\s", ""))


def _lines(text: Column) -> Column:
    """The lines of a text without their quotation marks, and the level of each; level 0 is what the author wrote."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.struct(
        _level(x).alias("level"), F.regexp_replace(x, QUOTE + r"\s?", "").alias("text")))


def _passage(lines: Column, level: int) -> Column:
    """All lines of one level as one text."""
    return F.trim(F.array_join(F.transform(F.filter(lines, lambda x: x.level == level), lambda x: x.text), "\n"))


def _hash(passage: Column) -> Column:
    """Hash of a passage regardless of case and white space; null if it is empty."""
    even = F.trim(F.regexp_replace(F.lower(passage), r"\s+", " "))
    return F.when(even != "", F.xxhash64(even))


def _parts(lines: Column, level: int) -> Column:
    """Each paragraph of one level and each line of it: number and length of the paragraph, hash and own length."""
    # Lines of other levels end a paragraph, as empty lines do.
    text = F.array_join(F.transform(lines, lambda x: F.when(x.level == level, x.text).otherwise("")), "\n")
    found = F.flatten(F.transform(F.split(text, r"\n\s*\n"), lambda paragraph, i: F.transform(
        F.array_union(F.array(F.trim(paragraph)), F.split(F.trim(paragraph), "\n")), lambda x: F.struct(
            i.alias("paragraph"), F.length(F.trim(paragraph)).alias("whole"), _hash(x).alias("hash"), F.length(x).alias("chars")))))
    return F.filter(found, lambda x: x.hash.isNotNull())


def _partly_quoted(quoting: DataFrame, parts: DataFrame) -> DataFrame:
    """The messages that the parts in `quoted` come from: that of the weightiest passage, and the others.

    A passage weighs less the more messages it stands in.
    """
    sources = parts.select(F.col("message_id").alias("source"), F.explode("own").alias("hash")).groupBy("hash").agg(
        F.min("source").alias("source"), F.count(F.lit(1)).alias("n"))
    length = F.reduce(F.array_distinct(F.transform("quoted", lambda x: F.struct(x.paragraph, x.whole))), F.lit(0),
                      lambda total, x: total + x.whole)
    paragraphs = quoting.select("message_id", length.alias("length"), F.explode("quoted").alias("part")).select(
        "message_id", "length", "part.*").join(sources, "hash").where("source < message_id").groupBy(
            "message_id", "length", "paragraph", "whole", "source").agg(
                F.sum("chars").alias("chars"), F.sum(F.col("chars") / F.col("n")).alias("weight")).where(
                    F.col("chars") >= MOST * F.col("whole")).groupBy("message_id", "length", "paragraph", "whole").agg(
                        F.max(F.struct("weight", "source")).alias("best"))
    found = paragraphs.groupBy("message_id", "length", "best.source").agg(
        F.sum("whole").alias("covered"), F.max("best.weight").alias("weight")).where(F.col("covered") >= ENOUGH * F.col("length"))
    return found.groupBy("message_id").agg(F.max(F.struct("weight", "source")).alias("best"), F.collect_set("source").alias("sources")).select(
        "message_id", F.col("best.source").alias("source"), F.array_sort(F.array_except("sources", F.array("best.source"))).alias("others"))


def link(messages: DataFrame) -> DataFrame:
    """Replace quotations by links: one row per message in reply order.

    `messages` has an orderable `message_id` and `text`.  The result has
    `conversation_id` (the message that started it), `place` (0 for that one, 1
    for answers to it, and so on), `message_id`, `answers` (null at a start),
    `also_quotes` and `text` without quotes.  A message that quotes paragraphs or
    lines of several others answers the one with the longest and rarest passage;
    `also_quotes` has the rest.  Lines that make up little of a quotation, such as
    a greeting, link nothing.  A quoted text that several messages have is that
    of the smallest message_id among them; a message never answers a later one.
    Messages without an id are left out, and of repeated ids one counts.
    """
    parts = saved(messages.where("message_id IS NOT NULL").groupBy("message_id").agg(F.min("text").alias("text")).select(
        "message_id", _lines(F.col("text")).alias("lines")).select(
            "message_id", *(_passage(F.col("lines"), i).alias(f"level{i}") for i in range(3)),
            F.array_distinct(F.transform(_parts(F.col("lines"), 0), lambda x: x.hash)).alias("own"),
            _parts(F.col("lines"), 1).alias("quoted")).select(
                "message_id", F.col("level0").alias("text"), *(_hash(F.col(f"level{i}")).alias(f"hash{i}") for i in range(3)),
                "own", "quoted"),
        "messages")
    # One original per hash: a text that thousands of messages share joins as one row.
    original = lambda *keys: parts.where("hash0 IS NOT NULL").groupBy(*(F.col(k).alias(f"of_{k}") for k in keys)).agg(
        F.min("message_id").alias("_".join(["by", *keys])))
    both, one = original("hash0", "hash1"), original("hash0")
    quoting = parts.where("hash1 IS NOT NULL").select("message_id", "hash1", "hash2")
    answers = quoting.join(both, (F.col("hash1") == F.col("of_hash0")) & F.col("hash2").eqNullSafe(F.col("of_hash1")), "left").drop(
        "of_hash0", "of_hash1").join(one, F.col("hash1") == F.col("of_hash0"), "left").select(
            "message_id", F.coalesce(F.when(F.col("by_hash0_hash1") < F.col("message_id"), F.col("by_hash0_hash1")),
                                     F.when(F.col("by_hash0") < F.col("message_id"), F.col("by_hash0"))).alias("answers"))
    whole = saved(answers, "whole-quotations")
    partly = _partly_quoted(parts.where("hash1 IS NOT NULL").join(whole.where("answers IS NULL").select("message_id"), "message_id"), parts)
    linked = saved(parts.select("message_id", "text").join(whole, "message_id", "left").join(partly, "message_id", "left").select(
        "message_id", "text", F.coalesce("answers", "source").alias("answers"), F.when(F.size("others") > 0, F.col("others")).alias(
            "also_quotes")), "answers")

    # Each pass doubles the distance that a message has been followed up.  Only
    # messages that have not reached a start are followed further.
    up, place = F.coalesce("answers", "message_id").alias("up"), F.col("answers").isNotNull().cast("int").alias("place")
    steps = saved(linked.select("message_id", up, place, F.col("answers").isNull().alias("done")), "reply-steps")
    while not steps.where("NOT done").isEmpty():
        above = steps.select(F.col("message_id").alias("at"), F.col("up").alias("further"), F.col("place").alias("more"),
                             F.col("done").alias("ends"))
        longer = steps.where("NOT done").join(above, F.col("up") == F.col("at")).select(
            "message_id", F.col("further").alias("up"), (F.col("place") + F.col("more")).alias("place"), F.col("ends").alias("done"))
        steps = saved(steps.where("done").union(longer), "reply-steps")
    return linked.join(steps, "message_id").select(
        F.col("up").alias("conversation_id"), "place", "message_id", "answers", "also_quotes", "text")
