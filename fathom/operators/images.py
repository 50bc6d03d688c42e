"""Image tables: pixel arrays split into blocks, thumbnails, standard image records, tiles and patches.

Images are rows holding a row-major pixel array with width and height.  The block, thumbnail and
record operators are array expressions evaluated inside each row (no shuffle, no Python); patch
extraction and rendering run in Arrow batches with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _pixel(values: Column, width: int, r: Column | int, c: Column | int) -> Column:
    return F.element_at(values, (F.lit(r) if isinstance(r, int) else r) * width + (F.lit(c) if isinstance(c, int) else c) + 1)


def split_blocks(images: DataFrame, values: str, width: int, height: int, block: int, keep: Sequence[str]) -> DataFrame:
    """Non-overlapping square blocks in row-major order: (keep..., block, values) per image and block."""
    per_row = width // block
    per_col = height // block
    blocks = []
    for b in range(per_row * per_col):
        r0, c0 = (b // per_row) * block, (b % per_row) * block
        cells = [_pixel(F.col(values), width, r0 + i, c0 + j) for i in range(block) for j in range(block)]
        blocks.append(F.struct(F.lit(b + 1).alias("block"), F.array(*cells).alias("values")))
    return images.select(*keep, F.explode(F.array(*blocks)).alias("b")).select(*keep, "b.block", "b.values")


def thumbnails(images: DataFrame, values: str, width: int, height: int, max_side: int, keep: Sequence[str]) -> DataFrame:
    """Shrink to at most ``max_side`` pixels a side, keeping the aspect, each pixel a block mean."""
    factor = max(1, -(-max(width, height) // max_side))
    tw, th = width // factor, height // factor
    pix = []
    for i in range(th):
        for j in range(tw):
            cells = [_pixel(F.col(values), width, i * factor + a, j * factor + b).cast("double") for a in range(factor) for b in range(factor)]
            total = cells[0]
            for c in cells[1:]:
                total = total + c
            pix.append(total / F.lit(float(len(cells))))
    return images.select(*keep, F.lit(tw).alias("width"), F.lit(th).alias("height"), F.array(*pix).alias("pixels"))


def gray_levels(values: Column) -> Column:
    """0..255 gray levels scaled between the image's minimum and maximum (0 everywhere if flat)."""
    lo = F.array_min(values).cast("double")
    hi = F.array_max(values).cast("double")
    return F.transform(
        values,
        lambda v: F.when(hi == lo, F.lit(0)).otherwise(F.round(F.lit(255.0) * (v.cast("double") - lo) / (hi - lo), 0)).cast("int"),
    )


def to_image_struct(levels: Column, width: int, height: int) -> Column:
    """Standard image record (origin, height, width, nChannels, mode, data) with BGR bytes.

    Gray levels become three equal bytes per pixel (mode 16, CV_8UC3); the origin names the image
    by the MD5 of its bytes.
    """
    hexed = F.transform(levels, lambda g: F.repeat(F.lpad(F.hex(g), 2, "0"), 3))
    data = F.unhex(F.array_join(hexed, ""))
    return F.struct(
        F.concat(F.md5(data), F.lit(".png")).alias("origin"),
        F.lit(height).alias("height"),
        F.lit(width).alias("width"),
        F.lit(3).alias("nChannels"),
        F.lit(16).alias("mode"),
        data.alias("data"),
    )


def plan_tiles(catalog: DataFrame, starts: Sequence[int], lo: str = "m_lo", hi: str = "m_hi") -> DataFrame:
    """One task per mosaic index in [lo, hi] (empty when lo > hi), with the patch offsets attached."""
    ok = catalog.filter(F.col(lo) <= F.col(hi))
    tasks = ok.withColumn("m", F.explode(F.sequence(F.col(lo), F.col(hi))))
    return tasks.withColumn("patch_starts", F.array(*[F.lit(s) for s in starts])).drop(lo, hi)


def extract_patches(tiles: DataFrame, values: str, side: int, size: int, starts: Sequence[int], min_peak: float, keep: Sequence[str]) -> DataFrame:
    """Square ``size`` patches at every (row, column) offset pair of tiles whose peak reaches ``min_peak``.

    Tiles are filtered with a built-in expression first; only kept tiles reach Python, where NumPy
    slices the patches.
    """
    kept = tiles.filter(F.array_max(values) >= F.lit(min_peak)).select(*keep, values)
    fields = [f for f in kept.schema.fields if f.name in keep]
    schema = T.StructType(
        fields
        + [
            T.StructField("patch", T.IntegerType()),
            T.StructField("row_start", T.IntegerType()),
            T.StructField("col_start", T.IntegerType()),
            T.StructField("values", T.ArrayType(T.FloatType())),
        ]
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.itertuples(index=False):
                tile = np.asarray(getattr(rec, values), dtype=np.float32).reshape(side, side)
                n = 0
                for r in starts:
                    for c in starts:
                        n += 1
                        row = {k: getattr(rec, k) for k in keep}
                        row.update(patch=n, row_start=r, col_start=c, values=tile[r : r + size, c : c + size].ravel().tolist())
                        out.append(row)
            if out:
                yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return kept.mapInPandas(cut, schema)


def render_series(df: DataFrame, key: str, x: str, y: str, width: int = 64, height: int = 32) -> DataFrame:
    """One line-plot image per series, drawn on the executors (no axes or text).

    Points are sorted by ``x`` within each series, scaled to the canvas and joined by straight
    segments; the image is returned as a standard image record with white lines on black.
    """
    schema = T.StructType(
        [
            T.StructField(key, df.schema[key].dataType),
            T.StructField("points", T.LongType()),
            T.StructField(
                "image",
                T.StructType(
                    [
                        T.StructField("origin", T.StringType()),
                        T.StructField("height", T.IntegerType()),
                        T.StructField("width", T.IntegerType()),
                        T.StructField("nChannels", T.IntegerType()),
                        T.StructField("mode", T.IntegerType()),
                        T.StructField("data", T.BinaryType()),
                    ]
                ),
            ),
        ]
    )

    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        import hashlib

        pdf = pdf.sort_values(x)
        xs = pdf[x].astype("float64").to_numpy()
        ys = pdf[y].astype("float64").to_numpy()
        canvas = np.zeros((height, width), dtype=np.uint8)
        if len(xs):
            sx = (xs - xs.min()) / (np.ptp(xs) or 1.0) * (width - 1)
            sy = (height - 1) - (ys - ys.min()) / (np.ptp(ys) or 1.0) * (height - 1)
            for i in range(len(xs)):
                x0, y0 = sx[i], sy[i]
                x1, y1 = (sx[i + 1], sy[i + 1]) if i + 1 < len(xs) else (x0, y0)
                steps = int(max(abs(x1 - x0), abs(y1 - y0))) + 1
                for t in np.linspace(0.0, 1.0, steps + 1):
                    canvas[int(round(y0 + (y1 - y0) * t)), int(round(x0 + (x1 - x0) * t))] = 255
        data = np.repeat(canvas.reshape(-1, 1), 3, axis=1).tobytes()
        record = {
            "origin": hashlib.md5(data).hexdigest() + ".png",
            "height": height,
            "width": width,
            "nChannels": 3,
            "mode": 16,
            "data": data,
        }
        return pd.DataFrame([{key: pdf[key].iloc[0] if len(pdf) else None, "points": len(pdf), "image": record}])

    return df.groupBy(key).applyInPandas(draw, schema)


def assign_views(catalog: DataFrame, tags: str = "tags") -> DataFrame:
    """View slot 1 to 4 from side (L/R) and view (CC/MLO) path tags; NULL when a tag is missing.

    Slots: 1 = R CC, 2 = L CC, 3 = R MLO, 4 = L MLO.
    """
    t = F.col(tags)
    side = F.when(F.array_contains(t, "R"), F.lit("R")).when(F.array_contains(t, "L"), F.lit("L"))
    view = F.when(F.array_contains(t, "CC"), F.lit("CC")).when(F.array_contains(t, "MLO"), F.lit("MLO"))
    slot = (
        F.when((side == "R") & (view == "CC"), F.lit(1))
        .when((side == "L") & (view == "CC"), F.lit(2))
        .when((side == "R") & (view == "MLO"), F.lit(3))
        .when((side == "L") & (view == "MLO"), F.lit(4))
    )
    return catalog.withColumn("side", side).withColumn("view", view).withColumn("slot", slot)


def path_tags(path: Column, base: str | None = None) -> Column:
    """Path tokens after an optional base prefix, split on '/', '_', '-' and '.'."""
    rel = path if base is None else F.regexp_replace(path, "^" + base.replace(".", "\\."), "")
    return F.filter(F.split(rel, "[/_.-]"), lambda s: s != F.lit(""))
