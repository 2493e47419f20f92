"""Bid-log hygiene: repeated deliveries, late arrivals and tied times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidseq.operators.indexing import range_bucket
from bidseq.sources.store import checkpoint_dir
from bidseq.schema import BIDS_SCHEMA

BID_COLUMNS = [f.name for f in BIDS_SCHEMA.fields]
ONE_HOUR_TICKS = 3_600_000_000_000


def dedup_bids(bids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(deduplicated, quarantine)``: one row per bid id, and the extra copies.

    Copies must be identical; a bid id whose rows differ fails the job with
    ``assert_true`` inside the aggregate's consumer, so no separate pass over
    the data is needed. A bid id has a handful of deliveries at most, so the
    grouping carries no hot key.
    """
    others = [c for c in bids.columns if c != "bid_id"]
    row = F.struct(*[F.col(c) for c in others])
    grouped = bids.groupBy("bid_id").agg(
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
        F.count(F.lit(1)).cast("int").alias("deliveries"),
    )
    checked = grouped.select(
        "bid_id",
        "_lo",
        "deliveries",
        F.assert_true(
            F.col("_lo").eqNullSafe(F.col("_hi")),
            F.concat(F.lit("rows with bid_id "), F.col("bid_id").cast("string"), F.lit(" differ")),
        ).alias("_check"),
    )
    # Filtering on the (always null) check keeps it in the plan.
    dedup = checked.where(F.col("_check").isNull()).select("bid_id", "_lo.*", "deliveries")
    quarantine = (
        checked.where(F.col("deliveries") > 1)
        .select("bid_id", "_lo", F.explode(F.array_repeat(F.lit(1), F.col("deliveries") - 1)).alias("_copy"))
        .select("bid_id", "_lo.*")
    )
    return dedup, quarantine


def late_bids(bids: DataFrame, allowed_lateness: int = ONE_HOUR_TICKS, buckets: int | None = None) -> DataFrame:
    """Bids whose time trails the running maximum of earlier arrivals by more than allowed.

    Arrival order is ``bid_id`` order; repeated deliveries count once. The
    frontier of a bid is the maximum time of all bids with a smaller id. It is
    a prefix maximum, computed without a single-task window: bids are cut into
    ordered id buckets, each bucket takes its own running maximum, and a small
    table of per-bucket maxima supplies each bucket's carry-in from all
    earlier buckets.
    """
    spark = bids.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    arrivals = (
        bids.groupBy("bid_id")
        .agg(F.min("bidder_id").alias("bidder_id"), F.min("time").alias("time"))
        .checkpoint()
    )
    bucketed = arrivals.withColumn("_b", range_bucket(arrivals, ["bid_id"], n))
    w = Window.partitionBy("_b").orderBy("bid_id").rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_local_max", F.max("time").over(w))
    per_bucket = bucketed.groupBy("_b").agg(F.max("time").alias("_bmax"))
    # One row per bucket: the unpartitioned window and the broadcast are bounded.
    carry = per_bucket.withColumn(
        "_carry",
        F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_b", "_carry")
    framed = local.join(F.broadcast(carry), "_b", "left").withColumn(
        "frontier", F.greatest("_local_max", "_carry")
    )
    return (
        framed.withColumn("lateness", F.col("frontier") - F.col("time"))
        .where(F.col("lateness") > F.lit(allowed_lateness))
        .select("bid_id", "bidder_id", "time", "frontier", "lateness")
    )
