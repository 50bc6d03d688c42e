"""Image jobs over embedding vectors read as 8 x 8 gray images, and rendered request series.

An embedding with exactly 64 non-NULL values is an image; value i sits at row i // 8, column i % 8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.time import utc_date
from fathom.operators import images
from fathom.sources.files import labelled_images
from fathom.sources.tables import read_table

SIDE = 8


def image_rows(spark: SparkSession, base: str) -> DataFrame:
    """Embeddings usable as 8 x 8 images."""
    e = read_table(spark, base, "embeddings")
    complete = (F.size("embedding") == SIDE * SIDE) & F.forall("embedding", lambda v: v.isNotNull())
    return e.filter(F.coalesce(complete, F.lit(False)))


def image_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Four 4 x 4 blocks per image, row-major."""
    return images.split_blocks(image_rows(spark, base), "embedding", SIDE, SIDE, 4, ["vec_id"])


def image_thumbnails(spark: SparkSession, base: str) -> DataFrame:
    """Each image reduced to 4 x 4 by 2 x 2 block means."""
    return images.thumbnails(image_rows(spark, base), "embedding", SIDE, SIDE, 4, ["vec_id"])


def image_structs(spark: SparkSession, base: str) -> DataFrame:
    """Each image as a standard BGR image record named by its digest."""
    imgs = image_rows(spark, base)
    return imgs.select("vec_id", "label", images.to_image_struct(images.gray_levels(F.col("embedding")), SIDE, SIDE).alias("image"))


def labelled_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Image files named after their vector, in folders named after its label; any other folder name means no label."""
    return labelled_images(spark, root).select(
        F.expr("try_cast(name AS bigint)").alias("vec_id"), F.expr("try_cast(folder AS int)").alias("label"),
        "readable", "height", "width", "nChannels", "mode", "data")


#: Patch offsets inside a 4 x 4 tile and the patch side.
PATCH_STARTS = (0, 2)
PATCH_SIZE = 2


def plan_tiles(spark: SparkSession, base: str) -> DataFrame:
    """Tile tasks: every image is a slide whose mosaic holds its four 4 x 4 tiles (indices 1 to 4)."""
    catalog = image_rows(spark, base).select(
        F.concat(F.lit("embeddings/"), F.col("vec_id").cast("string")).alias("path"),
        "vec_id",
        F.col("label").alias("scene"),
        F.lit(1).alias("m_lo"),
        F.lit(4).alias("m_hi"),
    )
    return images.plan_tiles(catalog, PATCH_STARTS).repartition("path")


#: Tiles whose brightest value is below this are skipped by :func:`extract_patches`.
MIN_PEAK = 0.15


def extract_patches(spark: SparkSession, base: str) -> DataFrame:
    """2 x 2 patches at offsets (0, 2) of every 4 x 4 tile whose peak reaches the threshold."""
    tiles = image_blocks(spark, base)
    return images.extract_patches(tiles, "values", 4, PATCH_SIZE, PATCH_STARTS, MIN_PEAK, ["vec_id", "block"])


def render_series(spark: SparkSession, base: str) -> DataFrame:
    """One plot of daily requests per revenue source, rendered on the executors."""
    r = read_table(spark, base, "user_requests").dropDuplicates(["request_id"])
    daily = r.groupBy("revenue_source", utc_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("requests"))
    series = daily.select(
        F.coalesce(F.col("revenue_source"), F.lit("(none)")).alias("revenue_source"),
        F.unix_date("day").alias("day"),
        "requests",
    )
    return images.render_series(series, "revenue_source", "day", "requests")


JOBS = (
    "image_blocks",
    "image_thumbnails",
    "image_structs",
    "plan_tiles",
    "extract_patches",
    "render_series",
)
