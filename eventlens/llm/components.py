"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import new_run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Every round, a node takes the smallest label among its neighbours and hands it to the node
    that its old label names, so that whole groups merge; then it takes the label of its label,
    which halves long paths. Rounds go on until no label changes, and each is written
    to the shared folder, so a lost executor costs one round at most. Files have a true size. A
    checkpoint would keep the size estimated for its joins, a product of those of their inputs:
    its digits more than double every round, until the driver is busy with that number alone.
    The joins are merge joins: the driver would keep every table that a round broadcasts.
    """
    folder = new_run_dir(edges.sparkSession, "components")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return table.sparkSession.read.schema(table.schema).parquet(f"{folder}/{name}")

    links = stored(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                   .dropna().distinct(), "links")
    labels = stored(links.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "0")
    done = 0
    while True:
        near = (links.join(labels.select(F.col("a").alias("b"), "label").hint("merge"), "b")
                .groupBy("a").agg(F.min("label").alias("near")))
        step = labels.join(near.hint("merge"), "a")
        step = (step.select("a", F.col("label").alias("old"), F.least("label", "near").alias("to"))
                .unionByName(step.select(F.col("label").alias("a"), F.lit(None).alias("old"),
                                         F.col("near").alias("to")))
                .groupBy("a").agg(F.max("old").alias("old"), F.min("to").alias("to")))
        jump = labels.select(F.col("a").alias("to"), F.col("label").alias("beyond")).hint("merge")
        label = F.least("to", "beyond")
        done += 1
        new = stored(step.join(jump, "to").select("a", label.alias("label"), (label != F.col("old")).alias("moved")),
                     str(done))
        labels = new.select("a", "label")
        if new.filter("moved").isEmpty():
            return labels.select(F.col("a").alias("node"), F.col("label").alias("component"))
