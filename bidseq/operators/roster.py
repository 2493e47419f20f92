"""Roster operators: labelled bidders, roster filters and roster checks.

Bidder ids match exactly: case and surrounding spaces count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def roster_labels(train_roster: DataFrame, key: str = "bidder_id") -> DataFrame:
    """One row per roster bidder with its label status.

    ``label`` is the bidder's outcome when its rows hold exactly one distinct
    non-null outcome, else null. ``labelled`` tells the two apart.
    """
    return (
        train_roster.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("outcome").alias("_outcomes"),
            F.max("outcome").alias("_outcome"),
            F.count_if(F.col("outcome").isNull()).alias("null_rows"),
        )
        .withColumn("labelled", F.col("_outcomes") == F.lit(1))
        .withColumn("label", F.when(F.col("labelled"), F.col("_outcome")))
        .drop("_outcomes", "_outcome")
    )


def labelled_bidders(train_roster: DataFrame, key: str = "bidder_id") -> DataFrame:
    """``(bidder_id, label)`` for bidders with one distinct non-null outcome."""
    return roster_labels(train_roster, key).where("labelled").select(key, "label")


def quarantined_bidders(train_roster: DataFrame, key: str = "bidder_id") -> DataFrame:
    """Roster bidders held back from labelling: conflicting or only null outcomes."""
    return (
        roster_labels(train_roster, key)
        .where(~F.col("labelled"))
        .select(
            key,
            F.when(F.col("null_rows") == F.col("rows"), F.lit("null_outcome"))
            .otherwise(F.lit("conflict"))
            .alias("reason"),
            "rows",
        )
    )


def filter_labelled(bids: DataFrame, train_roster: DataFrame, key: str = "bidder_id") -> DataFrame:
    """Bids whose bidder is listed in the roster, whatever its outcome.

    A semi join: repeated roster rows never multiply a bid. The distinct
    roster keys are broadcast when counted within bound; otherwise the
    shuffle join's hot partitions are left to adaptive skew-join splitting,
    which applies because nothing downstream needs the join's partitioning.
    """
    keys = train_roster.select(key).distinct()
    if keys.count() <= MAX_BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return bids.join(keys, key, "left_semi").select(*bids.columns)


# Largest key set joined by broadcast before truncation (about 40 bytes a key).
MAX_BROADCAST_KEYS = 2_000_000


def prefilter_by_keys(bids: DataFrame, keys: DataFrame, key: str = "bidder_id") -> DataFrame:
    """Drop bids of other bidders early when the key set is proven small.

    ``keys`` must hold distinct keys. Counting them is an action on the key
    table only; when the count is within :data:`MAX_BROADCAST_KEYS` a
    broadcast semi join filters bids map-side. Larger key sets return ``bids``
    unchanged and the caller's exact join after truncation restricts them, so
    no shuffle join ever carries a hot bidder's full history.
    """
    if keys.count() <= MAX_BROADCAST_KEYS:
        return bids.join(F.broadcast(keys), key, "left_semi")
    return bids


def join_few(rows: DataFrame, keyed: DataFrame, key: str = "bidder_id") -> DataFrame:
    """Inner join of wide ``rows`` with the narrow columns of ``keyed``, without moving the rows when keys are few."""
    return rows.join(F.broadcast(keyed) if keyed.count() <= MAX_BROADCAST_KEYS else keyed, key)


def filter_report(bids: DataFrame, keys: DataFrame, key: str = "bidder_id") -> tuple[int, int]:
    """Bid rows before and after a filter to ``keys`` (distinct), in one pass."""
    marked = keys.select(key).distinct().withColumn("_kept", F.lit(1))
    if marked.count() <= MAX_BROADCAST_KEYS:
        marked = F.broadcast(marked)
    row = bids.select(key).join(marked, key, "left").agg(
        F.count(F.lit(1)).alias("before"), F.count("_kept").alias("after")
    ).first()
    return int(row["before"]), int(row["after"])


def attach_labels(bids: DataFrame, train_roster: DataFrame, key: str = "bidder_id") -> DataFrame:
    """Left join adding ``outcome``; a bid matching k roster rows appears k times.

    The roster side is broadcast when its row count is within bound, so bids
    are not shuffled; otherwise adaptive skew-join splitting handles hot
    bidders in the shuffle join.
    """
    labels = train_roster.select(key, "outcome")
    if labels.count() <= MAX_BROADCAST_KEYS:
        labels = F.broadcast(labels)
    joined = bids.join(labels, key, "left")
    return joined.select(*bids.columns, "outcome")


def bidders_without_bids(roster: DataFrame, bids: DataFrame, key: str = "bidder_id") -> DataFrame:
    """Distinct roster bidder ids that match no bid.

    Bid keys are made distinct before the join, so a busy bidder's bids never meet in one task.
    """
    return roster.select(key).distinct().join(bids.select(key).distinct(), key, "left_anti")


def roster_issues(train_roster: DataFrame, bids: DataFrame, key: str = "bidder_id") -> DataFrame:
    """One row per (bidder, issue) for roster bidders that need attention.

    Issues: 'repeated' (more than one row), 'conflict' (both outcomes),
    'null_outcome' (a row without outcome), 'untidy_id' (differs from its
    trimmed lower-case form) and 'no_bids' (no bid carries the id).
    """
    per_bidder = train_roster.groupBy(key).agg(
        F.count(F.lit(1)).cast("int").alias("rows"),
        F.count_distinct("outcome").alias("_outcomes"),
        F.count_if(F.col("outcome").isNull()).alias("_nulls"),
    )
    bid_keys = bids.select(key).distinct().withColumn("_has_bids", F.lit(True))
    flagged = per_bidder.join(bid_keys, key, "left")
    issues = F.array(
        F.when(F.col("rows") > 1, F.lit("repeated")),
        F.when(F.col("_outcomes") > 1, F.lit("conflict")),
        F.when(F.col("_nulls") > 0, F.lit("null_outcome")),
        F.when(F.col(key) != F.lower(F.regexp_replace(F.col(key), r"^\s+|\s+$", "")), F.lit("untidy_id")),
        F.when(F.col("_has_bids").isNull(), F.lit("no_bids")),
    )
    return (
        flagged.select(key, "rows", F.explode(issues).alias("issue"))
        .where(F.col("issue").isNotNull())
        .select(key, "issue", "rows")
    )
