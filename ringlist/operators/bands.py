"""Placing accounts in inactivity bands from a user-edited band table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Band tables are edited by hand and hold a handful of rows. Up to this many rows the table
# is broadcast and matched by range; beyond it a bucketed equi-join is used instead.
BAND_BROADCAST_LIMIT = 10_000
# Width in days of the buckets used by the bucketed join.
BAND_BUCKET_DAYS = 32
# Inactive days above this share the last bucket (open-ended bands reach it).
BAND_BUCKET_CAP_DAYS = 100_000


def classify_with_table(df: DataFrame, bands: DataFrame, days_col: str = "inactive_days",
                        how: str = "inner") -> DataFrame:
    """Join each row to the band whose ``[min_days, max_days]`` holds its inactive days
    (null ``max_days`` is open-ended). Ranges must not overlap. ``how='left'`` keeps rows in
    no band with null ``band_rank`` and ``window_label``; ``'inner'`` drops them."""
    b = bands.select(
        F.col("band_rank").cast("int").alias("band_rank"),
        F.col("window_label").alias("window_label"),
        F.col("min_days").cast("int").alias("_min_days"),
        F.col("max_days").cast("int").alias("_max_days"),
    )
    base = df.drop("band_rank", "window_label")
    days = base[days_col]
    inside = (days >= b["_min_days"]) & (b["_max_days"].isNull() | (days <= b["_max_days"]))
    if b.count() <= BAND_BROADCAST_LIMIT:
        joined = base.join(F.broadcast(b), inside, how)
        return joined.drop("_min_days", "_max_days")

    cap = BAND_BUCKET_CAP_DAYS // BAND_BUCKET_DAYS
    lo = F.least(F.floor(F.col("_min_days") / BAND_BUCKET_DAYS), F.lit(cap))
    hi = F.least(F.floor(F.coalesce(F.col("_max_days"), F.lit(BAND_BUCKET_CAP_DAYS)) / BAND_BUCKET_DAYS), F.lit(cap))
    exploded = b.withColumn("_bucket", F.explode(F.sequence(lo.cast("long"), hi.cast("long"))))
    tagged = base.withColumn("_row_bucket", F.least(F.floor(F.col(days_col) / BAND_BUCKET_DAYS), F.lit(cap)).cast("long"))
    days = tagged[days_col]
    inside = (
        (tagged["_row_bucket"] == exploded["_bucket"])
        & (days >= exploded["_min_days"])
        & (exploded["_max_days"].isNull() | (days <= exploded["_max_days"]))
    )
    joined = tagged.join(exploded, inside, how)
    return joined.drop("_min_days", "_max_days", "_bucket", "_row_bucket")


def tag_band(df: DataFrame, label: str) -> DataFrame:
    """Stamp a constant ``window_label`` on every row, replacing any label already there."""
    return df.withColumn("window_label", F.lit(label))
