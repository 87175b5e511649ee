"""Staging a table as a sequence of files, to replay it as a stream."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def stage(src_dir: str, name: str, dest_dir: str, pieces: int, first: int = 0,
          last: int | None = None) -> str:
    """Copy table ``name`` into ``dest_dir/name.parquet/`` as ``pieces`` files
    in file (arrival) order, writing pieces ``first`` to ``last - 1`` only.

    Files get rising modification times so the stream reads them in order.
    """
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    out = f"{dest_dir}/{name}.parquet"
    os.makedirs(out, exist_ok=True)
    n = table.num_rows
    bounds = [n * i // pieces for i in range(pieces + 1)]
    for i in range(first, pieces if last is None else last):
        path = f"{out}/part-{i:04d}.parquet"
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return dest_dir


def stage_order(src_dir: str, name: str, dest_dir: str, pieces: int, order: list[int]) -> str:
    """Stage all ``pieces`` of a table, delivered in the given order."""
    stage(src_dir, name, dest_dir, pieces)
    for at, i in enumerate(order):
        os.utime(f"{dest_dir}/{name}.parquet/part-{i:04d}.parquet",
                 (1_700_000_000 + at, 1_700_000_000 + at))
    return dest_dir
