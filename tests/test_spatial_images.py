"""Rasters and images against brute-force NumPy versions on small made-up grids."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from fathom.operators import images


def _grid(spark):
    rnd = np.random.default_rng(1)
    pts = {(int(x), int(y)): int(n) for x, y, n in zip(rnd.integers(0, 40, 150), rnd.integers(0, 30, 150), rnd.integers(1, 9, 150))}
    pts[(0, 0)] = 3
    pts[(39, 29)] = 2
    return spark.createDataFrame([(x, y, n) for (x, y), n in pts.items()], "px int, py int, n bigint"), pts


def test_image_structs_match_python(spark):
    vals = [float(v) for v in np.random.default_rng(2).normal(size=64)]
    df = spark.createDataFrame([(1, vals), (2, [0.5] * 64)], "vec_id long, embedding array<float>")
    rows = {r.vec_id: r.image for r in df.select("vec_id", images.to_image_struct(images.gray_levels(F.col("embedding")), 8, 8).alias("image")).collect()}
    f32 = np.array(vals, dtype=np.float32).astype(np.float64)
    lo, hi = f32.min(), f32.max()
    g = [int(math.floor(255 * (v - lo) / (hi - lo) + 0.5)) for v in f32]
    data = bytes(b for v in g for b in (v, v, v))
    assert rows[1].data == data and rows[1].origin == hashlib.md5(data).hexdigest() + ".png"
    assert rows[2].data == bytes(192) and (rows[1].mode, rows[1].nChannels, rows[1].height) == (16, 3, 8)


def test_blocks_and_thumbnails(spark):
    vals = [float(i) for i in range(64)]
    df = spark.createDataFrame([(7, vals)], "vec_id long, embedding array<double>")
    blocks = {r.block: r["values"] for r in images.split_blocks(df, "embedding", 8, 8, 4, ["vec_id"]).collect()}
    assert blocks[2][:4] == [4.0, 5.0, 6.0, 7.0] and blocks[3][0] == 32.0 and blocks[4][-1] == 63.0
    th = images.thumbnails(df, "embedding", 8, 8, 4, ["vec_id"]).first()
    assert (th.width, th.height) == (4, 4) and th.pixels[0] == (0 + 1 + 8 + 9) / 4
