"""Order-dependent streams: results that follow event time, whatever arrives when.

Moving averages, count windows and liveness sweeps depend on the order of their rows, but a
stream delivers them late and in pieces. ``run`` turns such an operator into a stream:

* Every micro-batch is appended to a table of landed rows, kept by day of event time. No
  row is ever dropped for being late.
* The bound is the newest event time less ``delay_us``, taken per input and then the smallest,
  so that a fast input waits for a slow one. It only decides when a result first appears.
* The operator's ``step`` gets the rows between the last bound and the new one, and the carry
  that it left at the last bound (a few rows per key). Its output and new carry form a revision.
* If a batch brings rows at or before the last bound, the step starts again from the newest
  revision that ends before them. The later revisions no longer count.

A revision is written under its ``batch_id`` and can be written again after a crash. It is
committed with the list of revisions that still count, which ``read_output`` follows. Copies
share their event time, so the step's rows hold all copies of a row, and one is kept.

Eight revisions in a row become one, eight of those become one again, and so on; landed rows are
merged in the same way. So n micro-batches leave a number of files that grows with log n, and
each row is written again once for every factor of eight. A late row restarts the step at most
about eight times as far back as it lies. Each call of ``run`` deletes what it wrote itself and
what none of the latest commits refers to; files of earlier calls stay.

``flush`` ends a replay: it also works out the rows past the bound. Its result counts until the
next micro-batch is committed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.sources.files import remove, written_numbers
from eventlens.streaming import runner

Keep = Callable[[DataFrame], DataFrame]
Step = Callable[[DataFrame, DataFrame, int, Keep], tuple[dict[str, DataFrame], DataFrame]]

START = -(1 << 62)
_DAY_US = 86_400_000_000
_MERGED = 8  # revisions that become one
_LEVEL = 1 << 48  # an id is the newest micro-batch in it, plus this for each time it was merged
_READABLE = 4  # commits whose files stay, for readers that began before the latest
_PROGRESS = "revisions array<struct<id:long,bound:long>>, newest array<long>"


@dataclass
class OrderedJob:
    """An order-dependent operator run over a stream.

    ``row_schema``: the input rows (must hold ``ts`` and ``id_cols``).
    ``carry_schema``: the operator's carried rows between revisions.
    ``outputs``: output name -> schema.
    ``step(rows, carry, bound_us, keep)``: returns the outputs and the new carry. ``keep`` holds a
    frame that the step uses more than once in memory until the revision is written.
    ``inputs``: one SQL condition per input stream that the rows come from.
    """
    row_schema: T.StructType
    carry_schema: T.StructType
    outputs: dict[str, T.StructType]
    step: Step
    id_cols: list[str]
    delay_us: int = 6 * 3600 * 1_000_000
    inputs: tuple[str, ...] = ("true",)


@dataclass
class _Progress:
    """The revisions that count, oldest first, and the newest event time of every input."""
    revisions: list[tuple[int, int]]
    newest: list[int | None]

    @property
    def bound(self) -> int:
        return self.revisions[-1][1] if self.revisions else START


def _progress(spark: SparkSession, run_dir: str, job: OrderedJob, batch_id: int) -> _Progress:
    """What was committed with ``batch_id``; before the first batch, nothing."""
    if batch_id < 0:
        return _Progress([], [None] * len(job.inputs))
    row = spark.read.schema(_PROGRESS).parquet(f"{run_dir}/progress/v={batch_id}").first()
    return _Progress([(r.id, r.bound) for r in row.revisions], list(row.newest))


def _merges(ids: list[int]) -> Iterator[tuple[list[int], int]]:
    """Merge the newest of ``ids`` where enough of them were merged equally often; yields the ids
    that go and the one that takes their place, which the list then holds."""
    while len(ids) >= _MERGED and ids[-_MERGED] // _LEVEL == ids[-1] // _LEVEL:
        old, new = ids[-_MERGED:], ids[-1] + _LEVEL
        ids[-_MERGED:] = [new]
        yield old, new


@dataclass
class _Written:
    """The folders that one call of ``run`` wrote, and those that the latest commits refer to."""
    spark: SparkSession
    folders: set[str] = field(default_factory=set)
    used: deque[set[str]] = field(default_factory=lambda: deque(maxlen=_READABLE))

    def add(self, folder: str) -> str:
        self.folders.add(folder)
        return folder

    def commit(self, used: set[str]) -> None:
        self.used.append(used)
        for folder in self.folders.difference(*self.used):
            remove(self.spark, folder)
            self.folders.discard(folder)


def _last_batch(spark: SparkSession, run_dir: str) -> int:
    return max(written_numbers(spark, f"{run_dir}/progress", "v="), default=-1)


def _revise(spark: SparkSession, run_dir: str, job: OrderedJob, base: list[tuple[int, int]],
            bound: int, write: Callable[[str, DataFrame], None]) -> None:
    """Run the step from the last revision of ``base`` up to ``bound``."""
    carry, since = spark.createDataFrame([], job.carry_schema), START
    if base:
        carry = spark.read.schema(job.carry_schema).parquet(f"{run_dir}/carry/v={base[-1][0] % _LEVEL}")
        since = base[-1][1]
    at = F.unix_micros("ts")
    rows = (runner.landed(spark, f"{run_dir}/rows", job.row_schema)
            .filter(F.col(runner.PART_COL).between(since // _DAY_US, bound // _DAY_US))
            .filter((at > since) & (at <= bound))
            .select(*job.row_schema.fieldNames()).dropDuplicates(job.id_cols))
    kept: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        kept.append(df.persist())
        return kept[-1]

    try:
        outputs, new_carry = job.step(keep(rows), carry, bound, keep)
        for name, df in outputs.items():
            write(name, df)
        write("", new_carry)
    finally:
        for df in kept:
            df.unpersist()


def _output(run_dir: str, name: str, revision: int) -> str:
    return f"{run_dir}/out/{name}/{runner.BATCH_COL}={revision}"


def _revisions(spark: SparkSession, run_dir: str, name: str, schema: T.StructType, ids: list[int]) -> DataFrame:
    """The rows of output ``name`` in the revisions ``ids``."""
    return spark.read.schema(schema).parquet(*[_output(run_dir, name, i) for i in ids])


def run(spark: SparkSession, stream: DataFrame, run_dir: str, job: OrderedJob,
        timeout_s: float | None = None) -> None:
    """Process everything available on ``stream``, then stop; a later call resumes."""
    at = F.unix_micros("ts")
    written, landed = _Written(spark), []

    def merge_revisions(revisions: list[tuple[int, int]]) -> list[tuple[int, int]]:
        ids = [i for i, _ in revisions]
        for old, new in _merges(ids):
            for name, schema in job.outputs.items():
                runner.write_batch(_revisions(spark, run_dir, name, schema, old), f"{run_dir}/out/{name}", new)
                written.add(_output(run_dir, name, new))
        return list(zip(ids, [b for _, b in revisions][:len(ids) - 1] + [revisions[-1][1]], strict=True))

    def merge_landed() -> None:
        # A crash between the two steps leaves copies of rows, and the step takes one of each.
        for old, new in _merges(landed):
            rows = runner.landed(spark, f"{run_dir}/rows", job.row_schema).filter(F.col(runner.BATCH_COL).isin(old))
            runner.land(rows.drop(runner.BATCH_COL), f"{run_dir}/rows", new, F.col(runner.PART_COL))
            for i in old:
                remove(spark, f"{run_dir}/rows/{runner.PART_COL}=*/{runner.BATCH_COL}={i}")

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        runner.land(batch, f"{run_dir}/rows", batch_id, F.floor(at / _DAY_US))
        new = runner.landed(spark, f"{run_dir}/rows", job.row_schema).filter(
            F.col(runner.BATCH_COL) == batch_id)
        first, *newest = new.agg(F.min(at), *[F.max(F.when(F.expr(i), at))
                                              for i in job.inputs]).first()
        before = _progress(spark, run_dir, job, batch_id - 1)
        newest = [max((t for t in pair if t is not None), default=None)
                  for pair in zip(before.newest, newest)]
        bound = before.bound
        if None not in newest:
            bound = max(bound, min(newest) - job.delay_us)
        revisions = [r for r in before.revisions if first is None or r[1] < first]
        if bound > (revisions[-1][1] if revisions else START):
            def write(name: str, df: DataFrame) -> None:
                if name:
                    runner.write_batch(df, f"{run_dir}/out/{name}", batch_id)
                    written.add(_output(run_dir, name, batch_id))
                else:
                    df.write.mode("overwrite").parquet(written.add(f"{run_dir}/carry/v={batch_id}"))
            _revise(spark, run_dir, job, revisions, bound, write)
            revisions = merge_revisions([*revisions, (batch_id, bound)])
        progress = written.add(f"{run_dir}/progress/v={batch_id}")
        spark.createDataFrame([(revisions, newest)], _PROGRESS).coalesce(1).write.mode(
            "overwrite").parquet(progress)
        written.commit({progress, *[f"{run_dir}/carry/v={i % _LEVEL}" for i, _ in revisions],
                        *[_output(run_dir, name, i) for name in job.outputs for i, _ in revisions]})
        landed.append(batch_id)
        merge_landed()

    runner.foreach_batch_exactly_once(stream.select(*job.row_schema.fieldNames()), batch_fn,
                                      f"{run_dir}/checkpoint", timeout_s=timeout_s)


def flush(spark: SparkSession, run_dir: str, job: OrderedJob) -> None:
    """Work out the rows past the bound at the end of a replay."""
    last = _last_batch(spark, run_dir)
    done = _progress(spark, run_dir, job, last)
    bound = max((t for t in done.newest if t is not None), default=START)

    def write(name: str, df: DataFrame) -> None:
        if name:
            df.write.mode("overwrite").parquet(f"{run_dir}/flush/{name}/v={last}")
    if bound > done.bound:
        _revise(spark, run_dir, job, done.revisions, bound, write)


def read_output(spark: SparkSession, run_dir: str, job: OrderedJob, name: str) -> DataFrame:
    """The current result ``name``: all revisions that count, and the flush if it is the latest."""
    schema = job.outputs[name]
    last = _last_batch(spark, run_dir)
    ids = [i for i, _ in _progress(spark, run_dir, job, last).revisions]
    out = spark.createDataFrame([], schema)
    if ids:
        out = _revisions(spark, run_dir, name, schema, ids)
    if last in written_numbers(spark, f"{run_dir}/flush/{name}", "v="):
        out = out.unionByName(spark.read.schema(schema).parquet(f"{run_dir}/flush/{name}/v={last}"))
    return out


def replay(spark: SparkSession, stream: DataFrame, run_dir: str, job: OrderedJob) -> None:
    """Run a bounded replay to its end: process the stream, then flush."""
    run(spark, stream, run_dir, job)
    flush(spark, run_dir, job)
