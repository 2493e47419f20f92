"""Per-bid behaviour features and their per-bidder and per-class summaries.

Every feature follows one order: a bidder's bids by ``time``, then ``bid_id``.
Repeated deliveries of a bid are separate bids. Features over whole histories
use :func:`bidseq.operators.ordering.with_previous`, which splits hot bidders;
summaries aggregate per bidder first and only then join the roster, so no join
ever carries a hot bidder's full history through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidseq.functions.categories import normalized
from bidseq.operators import ordering
from bidseq.operators.roster import labelled_bidders


def fill_missing_country(bids: DataFrame) -> DataFrame:
    """Null ``country`` becomes 'unknown'; every other value is kept."""
    return bids.withColumn("country", normalized("country"))


def bid_order(bids: DataFrame, **skew) -> DataFrame:
    """``(bidder_id, pos, bid_id, time)``: 1-based position in the bidder's order."""
    return ordering.with_previous(bids.select("bidder_id", "bid_id", "time"), **skew).select(
        "bidder_id", "pos", "bid_id", "time"
    )


def with_bid_features(bids: DataFrame, **skew) -> DataFrame:
    """Add ``pos``, ``time_diff`` and the two repeat flags to every bid.

    ``time_diff`` is the exact integer gap to the previous bid (0 first). A
    flag is 1 when auction (device) equals the previous bid's, a null equal
    to a null; 0 on the first bid.
    """
    prev = ordering.with_previous(bids, carry=("auction", "device"), **skew)
    return prev.select(
        *bids.columns,
        "pos",
        ordering.gap_to_previous("time").alias("time_diff"),
        ordering.same_as_previous("auction").alias("same_auction_flag"),
        ordering.same_as_previous("device").alias("same_device_flag"),
    )


def bid_features(bids: DataFrame, **skew) -> DataFrame:
    cols = ["bidder_id", "bid_id", "time", "auction", "device"]
    return with_bid_features(bids.select(*cols), **skew).select(
        "bidder_id", "pos", "bid_id", "time", "time_diff", "same_auction_flag", "same_device_flag"
    )


def first_n_bids(bids: DataFrame, max_len: int = 500) -> DataFrame:
    """Each bidder's earliest ``max_len`` bids with their position."""
    return ordering.first_n_per_key(bids, max_len).select(
        "bidder_id", "pos", *[c for c in bids.columns if c != "bidder_id"]
    )


def per_bidder_behaviour(bids: DataFrame, **skew) -> DataFrame:
    """Per bidder: bids, gap min/max/sum, flag sums; the partial form of every summary."""
    feats = with_bid_features(
        bids.select("bidder_id", "bid_id", "time", "auction", "device"), **skew
    )
    return feats.groupBy("bidder_id").agg(
        F.count(F.lit(1)).alias("bids"),
        F.min("time_diff").alias("min_time_diff"),
        F.max("time_diff").alias("max_time_diff"),
        F.sum(F.col("time_diff").cast("decimal(20,0)")).alias("sum_time_diff"),
        F.sum("same_auction_flag").alias("same_auction"),
        F.sum("same_device_flag").alias("same_device"),
    )


def _labelled_behaviour(bids: DataFrame, train_roster: DataFrame, **skew) -> DataFrame:
    """Per-bidder behaviour of roster bidders (exact id match)."""
    roster_ids = train_roster.select("bidder_id").distinct()
    return per_bidder_behaviour(bids, **skew).join(roster_ids, "bidder_id", "left_semi")


def time_diff_stats(bids: DataFrame, train_roster: DataFrame, **skew) -> DataFrame:
    """Min, max and mean gap over all labelled bids, before any truncation."""
    return _labelled_behaviour(bids, train_roster, **skew).agg(
        F.min("min_time_diff").alias("min_time_diff"),
        F.max("max_time_diff").alias("max_time_diff"),
        (F.sum("sum_time_diff").cast("double") / F.sum("bids")).alias("mean_time_diff"),
    )


def flag_rates(bids: DataFrame, train_roster: DataFrame, **skew) -> DataFrame:
    """Share of labelled bids repeating the previous auction and device."""
    return _labelled_behaviour(bids, train_roster, **skew).agg(
        (F.sum("same_auction") / F.sum("bids")).alias("same_auction_rate"),
        (F.sum("same_device") / F.sum("bids")).alias("same_device_rate"),
    )


def behaviour_by_class(bids: DataFrame, train_roster: DataFrame, **skew) -> DataFrame:
    """Gap statistics and repeat rates of bots and humans.

    Bidders count when their roster rows hold one distinct non-null outcome.
    Both classes appear; a class without bids has zero counts and null stats.
    """
    spark = bids.sparkSession
    per_bidder = per_bidder_behaviour(bids, **skew).join(
        labelled_bidders(train_roster), "bidder_id"
    )
    per_class = per_bidder.groupBy(F.col("label").alias("outcome")).agg(
        F.count(F.lit(1)).alias("bidders"),
        F.sum("bids").alias("bids"),
        F.min("min_time_diff").alias("min_time_diff"),
        F.max("max_time_diff").alias("max_time_diff"),
        (F.sum("sum_time_diff").cast("double") / F.sum("bids")).alias("mean_time_diff"),
        (F.sum("same_auction") / F.sum("bids")).alias("same_auction_rate"),
        (F.sum("same_device") / F.sum("bids")).alias("same_device_rate"),
    )
    return (
        _classes(spark)
        .join(per_class, "outcome", "left")
        .select(
            "outcome",
            F.coalesce("bidders", F.lit(0).cast("long")).alias("bidders"),
            F.coalesce("bids", F.lit(0).cast("long")).alias("bids"),
            "min_time_diff",
            "max_time_diff",
            "mean_time_diff",
            "same_auction_rate",
            "same_device_rate",
        )
    )


def _classes(spark: SparkSession, name: str = "outcome") -> DataFrame:
    return spark.createDataFrame([(0.0,), (1.0,)], f"{name} double")


def bidder_summary(bids: DataFrame) -> DataFrame:
    """Total bids, mean gap and distinct devices per bidder.

    The gaps of a bidder telescope, so their sum is ``max(time) - min(time)``
    and the mean gap needs no ordering at all: one map-side-combined aggregate.
    """
    return bids.groupBy("bidder_id").agg(
        F.count(F.lit(1)).alias("total_bids"),
        ((F.max("time") - F.min("time")) / F.count(F.lit(1))).alias("mean_time_diff"),
        F.count_distinct("device").alias("unique_devices"),
    )


def bidder_feature_table(bids: DataFrame, train_roster: DataFrame, **skew) -> DataFrame:
    """One row of flat behaviour features per bidder, with its label if known."""
    behaviour = per_bidder_behaviour(bids, **skew)
    distincts = bids.groupBy("bidder_id").agg(
        ((F.max("time") - F.min("time")) / F.count(F.lit(1))).alias("mean_time_diff"),
        F.count_distinct("auction").alias("auctions"),
        F.count_distinct("device").alias("devices"),
        F.count_distinct("country").alias("countries"),
        F.count_distinct("ip").alias("ips"),
    )
    return (
        behaviour.join(distincts, "bidder_id")
        .join(labelled_bidders(train_roster), "bidder_id", "left")
        .select(
            "bidder_id",
            F.col("bids").alias("total_bids"),
            "mean_time_diff",
            (F.col("same_auction") / F.col("bids")).alias("same_auction_rate"),
            (F.col("same_device") / F.col("bids")).alias("same_device_rate"),
            "auctions",
            "devices",
            "countries",
            "ips",
            "label",
        )
    )


def tied_bid_times(bids: DataFrame) -> DataFrame:
    """Bidders whose distinct bids share a time, with the size of the ties."""
    per_time = bids.groupBy("bidder_id", "time").agg(F.count_distinct("bid_id").alias("_k"))
    return (
        per_time.groupBy("bidder_id")
        .agg(
            F.sum("_k").alias("bids"),
            F.count_if(F.col("_k") >= 2).alias("tied_groups"),
            F.sum(F.when(F.col("_k") >= 2, F.col("_k")).otherwise(F.lit(0))).alias("tied_bids"),
            F.max("_k").alias("max_tie"),
        )
        .where(F.col("tied_groups") > 0)
    )


def time_of_day_profile(bids: DataFrame, ticks_per_hour: int = 3_600_000_000_000) -> DataFrame:
    """Bids per hour of the time origin's clock; all 24 hours appear.

    The hour is ``floor(time / ticks_per_hour) mod 24`` in exact integer
    arithmetic; times beyond 2^53 would round in floating point.
    """
    spark = bids.sparkSession
    tph = F.lit(ticks_per_hour).cast("long")
    floor_div = ((F.col("time") - F.pmod(F.col("time"), tph)) / tph).cast("long")
    counts = bids.select(F.pmod(floor_div, F.lit(24)).cast("int").alias("hour")).groupBy("hour").count()
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    per_hour = hours.join(counts, "hour", "left").select(
        "hour", F.coalesce("count", F.lit(0).cast("long")).alias("bids")
    )
    # 24 rows: the unpartitioned window is a single tiny task.
    total = F.sum("bids").over(Window.partitionBy())
    return per_hour.withColumn("share", F.coalesce(F.try_divide(F.col("bids"), total), F.lit(0.0)))


def sequence_length_stats(bids: DataFrame) -> DataFrame:
    """Min, exact median, mean and max of bids per bidder."""
    per_bidder = bids.groupBy("bidder_id").agg(F.count(F.lit(1)).alias("n"))
    return per_bidder.agg(
        F.count(F.lit(1)).alias("n_bidders"),
        F.min("n").alias("min_bids"),
        F.median("n").cast("double").alias("median_bids"),
        F.avg("n").alias("mean_bids"),
        F.max("n").alias("max_bids"),
    )


def class_balance(bids: DataFrame, train_roster: DataFrame) -> DataFrame:
    """Bots and humans by labelled bidders with bids and by their bids."""
    spark = bids.sparkSession
    per_bidder = bids.groupBy("bidder_id").agg(F.count(F.lit(1)).alias("n"))
    labelled = per_bidder.join(labelled_bidders(train_roster), "bidder_id")
    counts = labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("bidders"), F.sum("n").alias("bids")
    )
    levels = spark.createDataFrame(
        [("bidders", 0.0), ("bidders", 1.0), ("bids", 0.0), ("bids", 1.0)],
        "level string, label double",
    )
    joined = levels.join(counts, "label", "left").select(
        "level",
        "label",
        F.coalesce(
            F.when(F.col("level") == "bidders", F.col("bidders")).otherwise(F.col("bids")),
            F.lit(0).cast("long"),
        ).alias("count"),
    )
    total = F.sum("count").over(Window.partitionBy("level"))
    return joined.withColumn("share", F.coalesce(F.try_divide(F.col("count"), total), F.lit(0.0)))
