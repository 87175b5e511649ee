"""Allow and block rules for urls, applied by one sorted sweep.

A rule names a host and a path; it fits that host, all its subdomains, and
every path that starts with its own. With the labels of a host reversed
(``com.example``), a rule's key ``reversed host / path`` covers one interval of
the sorted keys. A url is placed once for each of its parent hosts, so each
fitting rule covers exactly one of its points. Rules and points are then sorted
together: the last rule at or before a point, with the rules that enclose it
(its stack), holds every rule that covers the point.

The sweep runs over ranges of similar size, so a host with a third of all urls
spans many of them; each range starts from the last stack of earlier ranges.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case."""
    return F.coalesce(_lower(F.regexp_extract(url, _PARTS, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("/"), path)


def _stacks(rules: DataFrame) -> DataFrame:
    """Per rule, its key and the rules of its host whose path its own starts with."""
    rule = F.struct(F.length("key").alias("size"), "key", "rule", "verdict",
                    F.length("rule").alias("span"))
    starts = rules.select("key", F.explode(F.sequence(F.lit(0), F.length("path"))).alias("n"),
                          "path", "labels")
    starts = starts.select(F.col("key").alias("of"),
                           _key(F.col("labels"), F.substring("path", F.lit(1), F.col("n")))
                           .alias("key"))
    return (starts.join(rules.select("key", rule.alias("r")), "key")
            .groupBy(F.col("of").alias("key")).agg(F.collect_list("r").alias("stack")))


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
               num_ranges: int | None = None) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. The longest fitting rule (by host and
    path together) decides; without one, ``rule`` is null and ``verdict`` is ``default``.
    Of equal rules with different verdicts the alphabetically last one holds (``block``
    before ``allow``). A null url, or one without ``://``, has an empty host and path.
    Repeated rows stay, and columns of ``urls`` with the four names are replaced.
    """
    spark = urls.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    urls = urls.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    rules = (rules.groupBy(_lower(F.coalesce("host", F.lit(""))).alias("host"),
                           F.coalesce("path", F.lit("")).alias("path"))
             .agg(F.max("verdict").alias("verdict"))
             .withColumn("labels", _labels(F.col("host")))
             .withColumn("key", _key(F.col("labels"), F.col("path")))
             .withColumn("rule", F.concat("host", "path")))
    deepest = rules.agg(F.max(F.size("labels"))).first()[0] or 0
    depth = F.sequence(F.lit(0), F.least(F.size("labels"), F.lit(deepest)))
    points = (urls.select("host", "path").distinct()
              .withColumn("labels", _labels(F.col("host")))
              .select("host", "path", F.explode(depth).alias("n"), "labels")
              .select("host", "path",
                      _key(F.slice("labels", F.lit(1), F.col("n")), F.col("path")).alias("key")))
    events = points.unionByName(_stacks(rules), allowMissingColumns=True)
    ranged = (events.repartitionByRange(n, "key", F.col("host").isNotNull(), "host")
              .withColumn("range", F.spark_partition_id()).checkpoint())
    carried = (ranged.filter(F.col("host").isNull()).groupBy("range")
               .agg(F.max_by("stack", "key").alias("stack")))
    # One row a range, so this window and broadcast are as small as the number of ranges.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    begin = (spark.range(n).select(F.col("id").cast("int").alias("range"))
             .join(carried, "range", "left")
             .select("range", F.last("stack", True).over(before).alias("begin")))
    sweep = (Window.partitionBy("range").orderBy("key", F.col("host").isNotNull())
             .rowsBetween(Window.unboundedPreceding, 0))
    active = F.coalesce(F.last("stack", True).over(sweep), F.col("begin"))
    covers = F.filter("active", lambda r: F.col("key").startswith(r["key"]))
    best = (ranged.join(F.broadcast(begin), "range").withColumn("active", active)
            .filter(F.col("host").isNotNull())
            .select("host", "path", F.array_max(covers).alias("r"))
            .filter(F.col("r").isNotNull())
            .groupBy("host", "path")
            .agg(F.max_by(F.struct("r.rule", "r.verdict"), F.struct("r.span", "r.key")).alias("r")))
    kept = [c for c in urls.columns if c not in ("rule", "verdict")]
    return (urls.select(*kept).join(best, ["host", "path"], "left")
            .select(*kept, F.col("r.rule").alias("rule"),
                    F.coalesce("r.verdict", F.lit(default)).alias("verdict")))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's url under ``PAGE_RULES``."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
