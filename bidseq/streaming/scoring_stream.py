"""Keep scoring sequences and bot scores current as bids stream in.

Each micro-batch rebuilds the sequences of the roster bidders it touches
from their full history (a late bid can move into the first ``max_len``
positions and shift the rest) with the saved training dictionary, which
never changes. With a model bundle, the rebuilt sequences are also scaled
and scored. The processed ``bid_id`` frontier is written with each batch's
output; a restart resumes from the streaming checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidseq.functions.arrays import pad_steps
from bidseq.models.bundle import Bundle
from bidseq.operators import encoding, prepare, sequences
from bidseq.schema import DEFAULT_MAX_LEN, FEATURES
from bidseq.streaming.bid_stream import (
    current_rows,
    read_bid_stream,
    rebuild_touched_with_frontier,
    run_batches,
)


def _sequence_rebuild(dictionary: DataFrame, sizes: dict[str, int], max_len: int):
    def rebuild(history: DataFrame, touched: DataFrame) -> DataFrame:
        return sequences.build_sequences(history, dictionary, max_len, sizes)

    return rebuild


def with_roster_zeros(current: DataFrame, roster: DataFrame, max_len: int = DEFAULT_MAX_LEN) -> DataFrame:
    """One row per distinct roster bidder; bidders not yet seen get zeros."""
    ids = roster.select("bidder_id").distinct()
    return ids.join(current, "bidder_id", "left").select(
        "bidder_id",
        F.coalesce("seq_len", F.lit(0)).alias("seq_len"),
        F.coalesce(
            "seq", pad_steps(F.array().cast("array<array<double>>"), max_len, len(FEATURES))
        ).alias("seq"),
    )


def incremental_scoring_sequences(
    spark: SparkSession,
    source_dir: str,
    root: str,
    roster: DataFrame,
    dictionary: DataFrame,
    max_len: int = DEFAULT_MAX_LEN,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Process all available bid files, then return the current sequence table."""
    dictionary = dictionary.select("column_name", "value", "code")
    sizes = encoding.dictionary_sizes(dictionary)
    keys = roster.select("bidder_id").distinct()
    process = rebuild_touched_with_frontier(
        spark, root, _sequence_rebuild(dictionary, sizes, max_len), keys, max_len
    )
    run_batches(read_bid_stream(spark, source_dir, files_per_trigger), root, process).awaitTermination()
    return with_roster_zeros(current_rows(spark, root), roster, max_len)


def stream_bidder_scoring(
    spark: SparkSession,
    source_dir: str,
    root: str,
    roster: DataFrame,
    bundle: Bundle,
    max_len: int = DEFAULT_MAX_LEN,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Rescore the roster bidders each batch touches with a saved classifier bundle.

    Returns ``(bidder_id, seq_len, prediction, batch_id)`` for every roster
    bidder seen so far, each with its latest score.
    """
    dictionary = bundle.dictionary.select("column_name", "value", "code")
    sizes = encoding.dictionary_sizes(dictionary)
    means, stds = prepare.scaler_arrays(bundle.scaler)
    keys = roster.select("bidder_id").distinct()

    def rebuild(history: DataFrame, touched: DataFrame) -> DataFrame:
        seqs = sequences.build_sequences(history, dictionary, max_len, sizes)
        short = seqs.select("bidder_id", "seq_len", prepare.scaled_vector(means, stds).alias("features"))
        padding = prepare.scaled_padding(means, stds, max_len)
        return bundle.model.score_column(short, out="prediction", padding=padding).select("bidder_id", "seq_len", "prediction")

    process = rebuild_touched_with_frontier(spark, root, rebuild, keys, max_len)
    run_batches(read_bid_stream(spark, source_dir, files_per_trigger), root, process).awaitTermination()
    updates = spark.read.parquet(os.path.join(root, "updates"))
    return current_rows(spark, root).join(
        updates.groupBy("bidder_id").agg(F.max("batch_id").alias("batch_id")), "bidder_id"
    )
