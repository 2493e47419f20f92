"""Approximate counts and quantiles for logs too large for exact answers.

All three are single aggregates with fixed-size sketches (HyperLogLog++ and
Greenwald-Khanna), merged map-side: no shuffle carries raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidseq.functions.categories import normalized

QUANTILE_PROBS = (0.25, 0.5, 0.75, 0.9, 0.99, 1.0)


def approx_bidder_devices(bids: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct non-null devices per bidder."""
    return bids.groupBy("bidder_id").agg(
        F.approx_count_distinct("device", rsd).alias("devices_estimate")
    )


def approx_length_quantiles(
    bids: DataFrame, probs: Sequence[float] = QUANTILE_PROBS, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of bids per bidder; p = 1.0 is the exact maximum.

    ``accuracy`` bounds the rank error at ``1 / accuracy`` of the bidders.
    """
    spark = bids.sparkSession
    per_bidder = bids.groupBy("bidder_id").agg(F.count(F.lit(1)).alias("n"))
    inner = [p for p in probs if p < 1.0]
    summary = per_bidder.agg(
        F.percentile_approx("n", list(inner), accuracy).alias("_q"), F.max("n").alias("_max")
    )
    grid = spark.createDataFrame([(float(p), i) for i, p in enumerate(probs)], "p double, _i int")
    q = summary.select(F.col("_q")).scalar()
    mx = summary.select(F.col("_max")).scalar()
    return grid.select(
        "p",
        F.when(F.col("p") >= 1.0, mx)
        .otherwise(F.element_at(q, F.col("_i") + 1))
        .cast("long")
        .alias("value"),
    )


def approx_category_cardinality(
    bids: DataFrame,
    columns: Sequence[str] = ("device", "country", "auction", "merchandise", "ip", "url"),
    rsd: float = 0.01,
) -> DataFrame:
    """Estimated distinct normalised values per categorical column."""
    one = bids.agg(*[F.approx_count_distinct(normalized(c), rsd).alias(c) for c in columns])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("distinct_estimate")) for c in columns])
    )
    return one.select(stacked.alias("_s")).select("_s.*")
