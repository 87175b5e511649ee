"""Ordered streams over many small micro-batches: exact results from a bounded number of files."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timedelta, timezone
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.streaming import ordered

ROWS = T.StructType().add("id", "long").add("ts", "timestamp").add("amount", "long")
SUMS = T.StructType().add("id", "long").add("total", "long")
CARRY = T.StructType().add("total", "long")


def _running_sum() -> ordered.OrderedJob:
    def step(rows, carry, bound, keep):
        before = F.lit(carry.agg(F.sum("total")).first()[0] or 0)
        sums = keep(rows.select("id", (F.sum("amount").over(Window.orderBy("ts")) + before).alias("total")))
        total = rows.agg((F.coalesce(F.sum("amount"), F.lit(0)) + before).alias("total"))
        return {"sums": sums}, total
    return ordered.OrderedJob(ROWS, CARRY, {"sums": SUMS}, step, ["id"], delay_us=0)


def _stage(folder: str, order: list[int], first: int = 0) -> None:
    """One file for each row, to arrive in the given order."""
    os.makedirs(folder, exist_ok=True)
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    for at, i in enumerate(order, first):
        path = f"{folder}/{at:04d}.parquet"
        pq.write_table(pa.table({"id": [i], "ts": [start + timedelta(hours=i)], "amount": [i * i]}), path)
        os.utime(path, (1_700_000_000 + at, 1_700_000_000 + at))


def test_many_batches_leave_few_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(ordered, "_MERGED", 2)
    src, run, job = f"{scratch}/src", f"{scratch}/run", _running_sum()
    stream = lambda: spark.readStream.schema(ROWS).option("maxFilesPerTrigger", 1).parquet(src)

    def check(n: int) -> None:
        found = ordered.read_output(spark, run, job, "sums").collect()
        assert sorted(map(tuple, found)) == list(enumerate(accumulate(i * i for i in range(n))))

    in_order = [i for i in range(12) if i not in (3, 9)]
    _stage(src, [*in_order, 9, 3])  # the last two are late
    ordered.run(spark, stream(), run, job)
    check(12)
    count = lambda pattern: len(glob.glob(f"{run}/{pattern}"))
    assert count("progress/v=*") <= 4
    assert count("carry/v=*") <= 8
    assert count("out/sums/batch_id=*") <= 10
    assert count("rows/part=*/batch_id=*") == 2  # eight and four batches
    # A later call goes on from there, and a repeated row changes nothing.
    _stage(src, [12, 3], first=12)
    ordered.replay(spark, stream(), run, job)
    check(13)
