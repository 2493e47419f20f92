"""Structured Streaming jobs over bids arriving as files in ``bid_id`` order.

Exactly-once design: every micro-batch is handled by ``foreachBatch`` and
writes only to folders named after its batch id, replacing any earlier
attempt. After a stop, Spark replays an uncommitted batch with the same
offsets (from the checkpoint), so a replay rewrites the same folders and
nothing is lost or counted twice.

Per-bid features depend on order, and a late bid can land between earlier
bids of its bidder. Those jobs keep an arrival log and, for each bidder a
batch touches, rewrite its rows from its earliest new bid on (per-bid
features) or rebuild its bounded sequence; the current table is the newest
version of each row. Mergeable summaries
(counts, minima, maxima, distinct pairs) are kept as per-batch partial
tables and combined when read.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidseq.operators import features
from bidseq.operators.roster import join_few
from bidseq.schema import BIDS_SCHEMA

MINUTE_TICKS = 60_000_000_000
HOUR_TICKS = 3_600_000_000_000


def read_bid_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Bid files under ``source_dir`` as a stream with the declared bid schema."""
    return (
        spark.readStream.schema(BIDS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )


def _batch_path(root: str, table: str, batch_id: int) -> str:
    return os.path.join(root, table, f"batch_id={batch_id}")


def run_batches(
    stream: DataFrame, root: str, process: Callable[[DataFrame, int], None], once: bool = True
) -> StreamingQuery:
    """Start ``process`` per micro-batch with a checkpoint under ``root``.

    With ``once`` the query processes all available files and stops.
    """
    writer = stream.writeStream.foreachBatch(process).option(
        "checkpointLocation", os.path.join(root, "checkpoint")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_per_key(updates: DataFrame, key: str = "bidder_id") -> DataFrame:
    """Rows of each key's most recent rebuild (largest batch id)."""
    newest = updates.groupBy(key).agg(F.max("batch_id").alias("_newest"))
    return (
        updates.join(newest, key)
        .where(F.col("batch_id") == F.col("_newest"))
        .drop("_newest", "batch_id")
    )


def _earliest_new(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """``bidder_id, _from``: each touched bidder's first new bid in order, written as several steps read it."""
    path = _batch_path(root, "starts", batch_id)
    batch.groupBy("bidder_id").agg(F.min(F.struct("time", "bid_id")).alias("_from")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _feature_suffix_update(spark: SparkSession, root: str) -> Callable[[DataFrame, int], None]:
    """Per batch: rewrite each touched bidder's rows from its earliest new bid on.

    Rows before a bidder's earliest new ``(time, bid_id)`` keep their
    position and values. A plain aggregate over them gives the position
    offset and the row just before the new ones; only the suffix from the
    earliest new bid is windowed. For bids arriving in order that suffix is
    just the new bids, whatever the length of the bidder's history.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(root, "log", batch_id))
        log = spark.read.parquet(os.path.join(root, "log")).where(F.col("batch_id") <= batch_id).drop("batch_id")
        start = _earliest_new(spark, batch, root, batch_id)
        history = join_few(log.select("bidder_id", "bid_id", "time", "auction", "device"), start)
        key = F.struct("time", "bid_id")
        before = (
            history.where(key < F.col("_from"))
            .groupBy("bidder_id")
            .agg(
                F.count(F.lit(1)).alias("_offset"),
                F.max_by(F.struct("time", "auction", "device"), key).alias("_prev"),
            )
        )
        suffix = history.where(key >= F.col("_from")).drop("_from")
        local = features.with_bid_features(
            suffix.select("bidder_id", "bid_id", "time", "auction", "device")
        )
        first = F.col("pos") == F.lit(1)
        joined = local.join(before, "bidder_id", "left")
        has_prev = F.col("_prev").isNotNull()
        rows = joined.select(
            "bidder_id",
            (F.col("pos") + F.coalesce("_offset", F.lit(0).cast("long"))).cast("int").alias("pos"),
            "bid_id",
            "time",
            F.when(first & has_prev, F.col("time") - F.col("_prev.time")).otherwise(F.col("time_diff")).alias("time_diff"),
            F.when(first & has_prev, F.col("auction").eqNullSafe(F.col("_prev.auction")).cast("int"))
            .otherwise(F.col("same_auction_flag"))
            .alias("same_auction_flag"),
            F.when(first & has_prev, F.col("device").eqNullSafe(F.col("_prev.device")).cast("int"))
            .otherwise(F.col("same_device_flag"))
            .alias("same_device_flag"),
        )
        rows.write.mode("overwrite").parquet(_batch_path(root, "updates", batch_id))

    return process


def stream_bid_features(spark: SparkSession, source_dir: str, root: str, files_per_trigger: int = 1) -> DataFrame:
    """Per-bid gap and repeat flags, kept current as bids stream in.

    Returns the current table, the newest version of every (bidder, pos):
    exactly the batch features over all bids seen.
    """
    query = run_batches(
        read_bid_stream(spark, source_dir, files_per_trigger),
        root,
        _feature_suffix_update(spark, root),
    )
    query.awaitTermination()
    updates = spark.read.parquet(os.path.join(root, "updates"))
    versions = Window.partitionBy("bidder_id", "pos").orderBy(F.desc("batch_id"))
    return updates.withColumn("_age", F.row_number().over(versions)).where(F.col("_age") == 1).drop("_age", "batch_id")


def stream_bidder_summary(spark: SparkSession, source_dir: str, root: str, files_per_trigger: int = 1) -> DataFrame:
    """Running per-bidder bids, distinct devices and auctions, first and last time.

    Each batch is read once and writes its bids, first and last time per bidder and
    auction, and per bidder and device; reading combines them.
    """
    kinds = F.inline(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("auction", "device")]))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.select("bidder_id", "time", kinds).groupBy("bidder_id", "kind", "value").agg(
            F.count(F.lit(1)).alias("bids"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
        ).write.mode("overwrite").parquet(_batch_path(root, "values", batch_id))

    run_batches(read_bid_stream(spark, source_dir, files_per_trigger), root, process).awaitTermination()
    return current_bidder_summary(spark, root)


def current_bidder_summary(spark: SparkSession, root: str) -> DataFrame:
    values = spark.read.parquet(os.path.join(root, "values")).groupBy("bidder_id", "kind", "value").agg(
        F.sum("bids").alias("bids"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
    )
    known = F.col("value").isNotNull()
    return values.groupBy("bidder_id").agg(
        F.sum(F.when(F.col("kind") == "auction", F.col("bids"))).alias("bids"),  # every bid is there once per kind
        F.count_if((F.col("kind") == "device") & known).alias("devices"),
        F.count_if((F.col("kind") == "auction") & known).alias("auctions"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def window_start(width: int = MINUTE_TICKS):
    """Start of the tumbling window ``[k*w, (k+1)*w)`` holding ``time``."""
    return F.col("time") - F.pmod(F.col("time"), F.lit(width).cast("long"))


def stream_window_counts(
    spark: SparkSession, source_dir: str, root: str, width: int = MINUTE_TICKS, files_per_trigger: int = 1
) -> DataFrame:
    """Bids and distinct auctions per bidder and one-minute window; late bids kept.

    Each batch is read once and writes its bids per bidder, window and auction.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select("bidder_id", window_start(width).alias("window_start"), "auction")
        keyed.groupBy("bidder_id", "window_start", "auction").agg(F.count(F.lit(1)).alias("bids")).write.mode(
            "overwrite"
        ).parquet(_batch_path(root, "counts", batch_id))

    run_batches(read_bid_stream(spark, source_dir, files_per_trigger), root, process).awaitTermination()
    # Moved once: both groupings find their rows in one place.
    counts = spark.read.parquet(os.path.join(root, "counts")).repartition("bidder_id", "window_start")
    auctions = counts.groupBy("bidder_id", "window_start", "auction").agg(F.sum("bids").alias("bids"))
    return auctions.groupBy("bidder_id", "window_start").agg(F.sum("bids").alias("bids"), F.count("auction").alias("auctions"))


def stream_watermark_counts(
    spark: SparkSession,
    source_dir: str,
    root: str,
    lateness: str = "1 hour",
    files_per_trigger: int = 1,
) -> DataFrame:
    """Bids per bidder and one-minute event-time window, dropping too-late bids.

    Ticks are read as nanoseconds on the event clock. The watermark trails
    the largest event time seen by ``lateness``; a window is emitted once the
    watermark passes its end, and bids for windows already past the
    watermark are dropped, which bounds the state the query keeps. Spark
    filters late bids with the watermark in force when their batch starts,
    that is, the one computed after the batch before.
    """
    events = read_bid_stream(spark, source_dir, files_per_trigger).withColumn(
        "event_time", F.timestamp_micros(F.floor(F.col("time") / F.lit(1000)).cast("long"))
    )
    counts = (
        events.withWatermark("event_time", lateness)
        .groupBy("bidder_id", F.window("event_time", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("bids"))
        .select(
            "bidder_id",
            (F.unix_micros(F.col("w.start")) * F.lit(1000)).alias("window_start"),
            "bids",
        )
    )
    query = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", os.path.join(root, "windows"))
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("bidder_id string, window_start long, bids long").parquet(os.path.join(root, "windows"))


def frontier_log(root: str) -> str:
    return os.path.join(root, "frontier")


def rebuild_touched_with_frontier(
    spark: SparkSession,
    root: str,
    rebuild: Callable[[DataFrame, DataFrame], DataFrame],
    keys: DataFrame,
    max_len: int | None = None,
) -> Callable[[DataFrame, int], None]:
    """Per batch: log the bids, rebuild the touched keyed bidders, commit the frontier.

    ``rebuild(history, touched_ids)`` returns the new rows of the touched
    bidders. Only bidders in ``keys`` are rebuilt. With ``max_len``, a bidder
    whose new bids all fall after its first ``max_len`` bids is skipped: its
    truncated sequence cannot change. The batch's largest bid id is written
    with its output, so the processed frontier is known at every commit.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(root, "log", batch_id))
        log = spark.read.parquet(os.path.join(root, "log")).where(F.col("batch_id") <= batch_id).drop("batch_id")
        start = _earliest_new(spark, batch, root, batch_id).join(keys, "bidder_id", "left_semi")
        touched = start.select("bidder_id")
        if max_len is not None:
            key = F.struct("time", "bid_id")
            ahead = (
                join_few(log.select("bidder_id", "time", "bid_id"), start)
                .groupBy("bidder_id")
                .agg(F.count_if(key < F.col("_from")).alias("_ahead"))
                .where(F.col("_ahead") < F.lit(max_len))
                .select("bidder_id")
            )
            path = _batch_path(root, "rebuilt", batch_id)  # read again by the filters below
            ahead.write.mode("overwrite").parquet(path)
            touched = spark.read.parquet(path)
        history = join_few(log, touched)
        rebuild(history, touched).write.mode("overwrite").parquet(_batch_path(root, "updates", batch_id))
        batch.agg(F.max("bid_id").alias("frontier"), F.count(F.lit(1)).alias("bids")).write.mode(
            "overwrite"
        ).parquet(_batch_path(root, "frontier", batch_id))

    return process


def committed_frontier(spark: SparkSession, root: str) -> DataFrame:
    """The largest bid id processed so far and the bids behind it."""
    f = spark.read.parquet(frontier_log(root))
    return f.agg(F.max("frontier").alias("frontier"), F.sum("bids").alias("bids"))


def current_rows(spark: SparkSession, root: str, key: str = "bidder_id") -> DataFrame:
    return latest_per_key(spark.read.parquet(os.path.join(root, "updates")), key)

