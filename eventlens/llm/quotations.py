"""Rebuild conversations from the passages that messages quote.

A message's lines are split by quote level (the number of leading ``>``), and lines of one
level that follow each other form a passage. Passages are compared by a hash of their
lower-case words. A quoted passage belongs to the latest earlier message that wrote it
itself; of the passages quoted once, the newest such message is the one replied to. Where none
of them has an original, quotes within quotes count, the shallowest level first. Replies then
form trees, which are returned in order and without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_QUOTE = r"^((?:[ \t]*>)*)[ \t]?(.*)$"
_NEXT, _TEXT = "\x01", "\x02"


def _lines(text: Column) -> Column:
    """Every line as its quote level and the rest. Control signs used as marks below go."""
    clean = F.translate(F.coalesce(text, F.lit("")), _NEXT + _TEXT + "\r", "")
    return F.transform(F.split(clean, "\n"), lambda x: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(x, _QUOTE, 1), "[^>]", "")).alias("level"),
        F.regexp_extract(x, _QUOTE, 2).alias("text")))


def _passages(lines: Column) -> Column:
    """Runs of lines of one level without an empty line, as level and hash."""

    def mark(line: Column, at: Column) -> Column:
        before = F.get(lines, at - 1)
        goes_on = (before["level"] == line["level"]) & (F.trim(before["text"]) != "")
        return F.concat(F.when(goes_on, F.lit(" ")).otherwise(
            F.concat(F.lit(_NEXT), line["level"].cast("string"), F.lit(_TEXT))), line["text"])

    runs = F.split(F.array_join(F.transform(lines, mark), ""), _NEXT)
    parts = F.transform(runs, lambda r: F.struct(
        F.substring_index(r, _TEXT, 1).try_cast("int").alias("level"),
        F.trim(F.regexp_replace(F.lower(F.substring_index(r, _TEXT, -1)), r"\s+", " ")).alias("text")))
    return F.transform(F.filter(parts, lambda p: F.length(p["text"]) > 0),
                       lambda p: F.struct(p["level"].alias("level"), F.md5(p["text"]).alias("hash")))


def _trees(links: DataFrame) -> DataFrame:
    """``id``, its ``root`` and ``depth`` for every linked message. Each round doubles the steps
    taken towards the root; messages that have reached it take no part in later rounds."""
    steps = links.select("id", F.col("parent").alias("root"), F.lit(1).alias("depth"),
                         F.lit(False).alias("done")).checkpoint()
    while not steps.filter("not done").isEmpty():
        up = steps.select(F.col("id").alias("root"), F.col("root").alias("next"),
                          F.col("depth").alias("more"), F.col("done").alias("last"))
        moved = (steps.filter("not done").drop("done").join(up, "root", "left")
                 .select("id", F.coalesce("next", "root").alias("root"),
                         (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                         F.coalesce("last", F.lit(True)).alias("done")))
        steps = steps.filter("done").unionByName(moved).checkpoint()
    return steps.drop("done")


def link_quotations(messages: DataFrame, scope: str, order: str, text: str = "text") -> DataFrame:
    """``scope``, ``order``, ``parent``, ``conversation``, ``depth``, ``position`` and ``text``
    without quotes, for each row of ``messages``.

    Quotes are looked up among messages of the same ``scope`` (a mailing list or a thread), in
    which ``order`` tells when a message was written. ``parent`` and ``conversation`` are values
    of ``order``: of the message replied to, null without one, and of the tree's first message.
    ``position`` counts from 0 within the conversation, and every reply comes after its parent.
    Null texts are empty. Rows whose scope or order is null are a conversation each (null,
    position 0). Repeated rows stay and are numbered one after the other.
    """
    rows = messages.select(F.col(scope).alias("scope"), F.col(order).alias("at"),
                           _lines(F.col(text)).alias("lines"))
    known = rows.filter(F.col("scope").isNotNull() & F.col("at").isNotNull())
    parts = (known.select("scope", "at", F.explode(_passages(F.col("lines"))).alias("p"))
             .select("scope", "at", "p.level", "p.hash").distinct())
    earlier = (Window.partitionBy("scope", "hash").orderBy("at")
               .rangeBetween(Window.unboundedPreceding, -1))
    links = (parts.withColumn("parent", F.max(F.when(F.col("level") == 0, F.col("at"))).over(earlier))
             .filter("level > 0 and parent is not null")
             .groupBy("scope", "at").agg(F.max(F.struct(-F.col("level"), "parent"))["parent"].alias("parent")))
    links = links.select(F.struct("scope", "at").alias("id"),
                         F.struct("scope", F.col("parent").alias("at")).alias("parent")).checkpoint()
    trees = _trees(links).join(links, "id").select(
        "id.scope", "id.at", F.col("parent.at").alias("parent"), F.col("root.at").alias("root"), "depth")
    own = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["text"]), "\n")
    found = (rows.select("scope", "at", F.btrim(own, F.lit(" \n")).alias("text")).join(trees, ["scope", "at"], "left")
             .withColumn("root", F.coalesce("root", "at")))
    place = F.row_number().over(Window.partitionBy("scope", "root").orderBy("at")) - 1
    whole = F.col("scope").isNotNull() & F.col("at").isNotNull()
    return found.select(
        F.col("scope").alias(scope), F.col("at").alias(order), "parent",
        F.when(whole, F.col("root")).alias("conversation"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        F.when(whole, place).otherwise(0).alias("position"), "text")
