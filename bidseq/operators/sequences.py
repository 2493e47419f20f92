"""Pack each bidder's earliest bids into a fixed-length feature sequence.

A sequence row is ``(bidder_id, seq_len, seq)`` where ``seq`` holds
``max_len`` steps of the eight features in :data:`bidseq.schema.FEATURES`,
steps past ``seq_len`` all zero. The plan truncates first: ``row_number``
filtered at ``max_len`` becomes a partial ``WindowGroupLimit`` before the
shuffle, and the lags, the encoding and the ordered collect reuse that one
exchange. Lags only look back, so truncating before them changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidseq.functions.arrays import pad_steps
from bidseq.functions.categories import normalized
from bidseq.operators import encoding, ordering
from bidseq.operators.roster import prefilter_by_keys
from bidseq.schema import CATEGORICAL, FEATURES
from bidseq.sources.store import write_table


def truncated_steps(
    bids: DataFrame,
    dictionary: DataFrame,
    max_len: int = 500,
    sizes: dict[str, int] | None = None,
) -> DataFrame:
    """One encoded feature row per kept bid: ``(bidder_id, pos, <features>)``.

    Flags compare the normalised raw values, so two different unseen values
    stay different even though both encode to the same code.
    """
    cols = ["bidder_id", "bid_id", "time", *CATEGORICAL]
    first = ordering.first_n_per_key(
        bids.select(*[normalized(c).alias(c) if c in CATEGORICAL else F.col(c) for c in cols]),
        max_len,
    )
    prev = ordering.previous_within(first, "bidder_id", ["time", "bid_id"], ["time", "auction", "device"])
    feats = prev.select(
        "bidder_id",
        "pos",
        "time",
        ordering.gap_to_previous("time").alias("time_diff"),
        *CATEGORICAL,
        ordering.same_as_previous("auction").alias("same_auction_flag"),
        ordering.same_as_previous("device").alias("same_device_flag"),
    )
    return encoding.encode(feats, dictionary, CATEGORICAL, sizes)


def step_vector(prefix: str = "") -> Column:
    """The eight features of a step as an array of doubles, in the fixed feature order."""
    return F.array(*[F.col(f"{prefix}{c}").cast("double") for c in FEATURES])


def group_steps(steps: DataFrame) -> DataFrame:
    """Group encoded steps into ``(bidder_id, seq_len, seq)``, not padded yet.

    Each group holds at most as many rows as steps are kept per bidder, so the
    ordered collect is bounded however many bids a bidder has.
    """
    grouped = steps.groupBy("bidder_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("pos"), step_vector().alias("v")))).alias("_steps")
    )
    return grouped.select(
        "bidder_id",
        F.size("_steps").cast("int").alias("seq_len"),
        F.transform("_steps", lambda s: s["v"]).alias("seq"),
    )


def padded(seq: str | Column, max_len: int = 500) -> Column:
    """A sequence filled up with zero steps; a missing one is all zeros.

    Most sequences are short, so jobs join and sort them first and pad them last.
    """
    return pad_steps(F.coalesce(seq, F.array().cast("array<array<double>>")), max_len, len(FEATURES)).alias("seq")


def stored(sequences: DataFrame, path: str, max_len: int = 500) -> DataFrame:
    """Write sequences as the newest version of the table at ``path`` and return them read back.

    The table holds real steps only; the zero steps after them are added when it is read.
    """
    short = sequences.withColumn("seq", F.slice("seq", F.lit(1), F.col("seq_len")))
    return write_table(short, path).withColumn("seq", padded("seq", max_len))


def build_sequences(
    bids: DataFrame, dictionary: DataFrame, max_len: int = 500, sizes: dict[str, int] | None = None
) -> DataFrame:
    """Sequences of every bidder that has bids."""
    return group_steps(truncated_steps(bids, dictionary, max_len, sizes)).withColumn("seq", padded("seq", max_len))


def labelled_sequences(
    bids: DataFrame,
    labels: DataFrame,
    dictionary: DataFrame,
    max_len: int = 500,
    sizes: dict[str, int] | None = None,
) -> DataFrame:
    """``(bidder_id, seq_len, seq, label)`` for labelled bidders with bids.

    ``labels`` is ``(bidder_id, label)``, one row per labelled bidder. The
    join runs on truncated sequences, so it never carries a full history.
    """
    keys = labels.select("bidder_id")
    seqs = group_steps(truncated_steps(prefilter_by_keys(bids, keys), dictionary, max_len, sizes))
    return seqs.join(labels, "bidder_id").select("bidder_id", "seq_len", padded("seq", max_len), "label")


def scoring_sequences(
    bids: DataFrame,
    roster: DataFrame,
    dictionary: DataFrame,
    max_len: int = 500,
    sizes: dict[str, int] | None = None,
) -> DataFrame:
    """One sequence per distinct roster bidder; all zeros when it has no bids."""
    ids = roster.select("bidder_id").distinct()
    seqs = group_steps(truncated_steps(prefilter_by_keys(bids, ids), dictionary, max_len, sizes))
    return ids.join(seqs, "bidder_id", "left").select(
        "bidder_id", F.coalesce("seq_len", F.lit(0)).alias("seq_len"), padded("seq", max_len)
    )


def sequence_steps(sequences: DataFrame) -> DataFrame:
    """One row per (bidder, step), padding included, features as columns."""
    exploded = sequences.select(
        "bidder_id", "seq_len", "label", F.posexplode("seq").alias("step", "_v")
    )
    return exploded.select(
        "bidder_id",
        F.col("step").cast("int").alias("step"),
        (F.col("step") >= F.col("seq_len")).alias("is_padding"),
        "label",
        *[F.col("_v")[i].alias(name) for i, name in enumerate(FEATURES)],
    )
