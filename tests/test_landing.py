"""Tables that hold every id once."""

from __future__ import annotations

import glob

from eventlens.streaming import runner


def test_only_touched_blocks_are_searched(spark, scratch):
    far = 40 * runner.ID_BLOCK
    batches = [[1, 2, 2, far], [3, far + 1], [2, 4, far + 1, far + 2], []]
    fresh = []
    for number, ids in enumerate(batches):
        rows = spark.createDataFrame([(i, "x") for i in ids], "id long, page string")
        fresh.append(sorted(r.id for r in runner.land_once(rows, f"{scratch}/t", number, ["id"]).collect()))
    assert fresh == [[1, 2, far], [3, far + 1], [4, far + 2], []]
    # A middle block is not read, even if its files are damaged (made up for this test).
    blocks = spark.createDataFrame([(20 * runner.ID_BLOCK, "x")], "id long, page string")
    runner.land_once(blocks, f"{scratch}/t", 4, ["id"])
    for path in glob.glob(f"{scratch}/t/part=20/*/*.parquet"):
        with open(path, "wb") as f:
            f.write(b"damaged")
    again = spark.createDataFrame([(1, "x"), (far + 3, "x")], "id long, page string")
    assert [r.id for r in runner.land_once(again, f"{scratch}/t", 5, ["id"]).collect()] == [far + 3]
