"""Packed rows must add up to the same as the rows themselves."""

import numpy as np

from carelake.operators.blocks import add_up, matrix, pack


def test_blocks_add_up(spark):
    rows = spark.range(25).selectExpr("array(cast(id as double), 1d) as x").repartition(3)
    blocks = pack(rows, lambda batch: {"x": matrix(batch.column("x"))}, ["x"])
    assert blocks.count() <= 3 and blocks.agg({"n": "sum"}).first()[0] == 25
    total = add_up(blocks, lambda block: block["x"].reshape(-1, 2).sum(0), {"x": np.float64})
    assert total.tolist() == [300, 25]
