"""Per-key ordered positions and previous-row values, safe under key skew.

Many bid features look one row back in a bidder's time-ordered history. The
plain form is a window ``partitionBy(key).orderBy(time, bid_id)``, which puts
all rows of a key into one task. One bidder can hold a large share of the log,
so keys with more than ``hot_rows`` rows are split into time chunks:

1. A grouped count (map-side combined) finds the hot keys. There is at most one
   per ``hot_rows`` rows of the table, which bounds the broadcast side.
2. Each hot key's time range is cut into equal-width chunks, and the window
   runs over ``(key, chunk)`` instead of ``key``.
3. A per-chunk summary (row count and last row) gives each chunk its position
   offset and the last row of the preceding chunk; a join on the window's own
   partitioning patches the first row of each chunk.

The result is exact: chunks are contiguous ranges of the (time, tie-break)
order, so the row before a chunk's first row is the previous chunk's last row.
Keys that are not hot keep the single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_HOT_ROWS = 1_000_000
DEFAULT_CHUNK_ROWS = 250_000
# Equal-width chunks are uneven when bids cluster in time; cutting more
# chunks than the row count asks for evens them out.
CHUNK_OVERSPLIT = 4


def hot_keys(
    df: DataFrame,
    key: str,
    time_col: str,
    hot_rows: int = DEFAULT_HOT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Keys with more than ``hot_rows`` rows, with their chunk geometry.

    Returns ``(key, _tmin, _width)``. The number of chunks follows the key's
    rows, so a chunk stays as small for a key of any size.
    """
    stats = (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(time_col).alias("_tmin"),
            F.max(time_col).alias("_tmax"),
        )
        .where(F.col("_n") > F.lit(hot_rows))
    )
    n_chunks = (F.ceil(F.col("_n") / F.lit(chunk_rows)) * F.lit(CHUNK_OVERSPLIT)).cast("long")
    span = F.col("_tmax") - F.col("_tmin") + F.lit(1)
    return stats.select(
        key,
        "_tmin",
        F.greatest(F.lit(1).cast("long"), F.ceil(span / n_chunks).cast("long")).alias("_width"),
    )


def with_previous(
    df: DataFrame,
    key: str = "bidder_id",
    order: Sequence[str] = ("time", "bid_id"),
    carry: Sequence[str] = (),
    hot_rows: int = DEFAULT_HOT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add ``pos`` (1-based within key), ``has_prev`` and ``prev_<c>``.

    ``prev_<c>`` is column ``c`` of the previous row in ``order`` within the
    key, for the first order column and every column in ``carry``. Rows that
    tie on all order columns keep an arbitrary but consistent order, so pass a
    unique tie-break as the last order column.
    """
    order = list(order)
    time_col = order[0]
    lagged = list(dict.fromkeys([time_col, *carry]))

    hot = hot_keys(df, key, time_col, hot_rows, chunk_rows)
    chunked = df.join(F.broadcast(hot), key, "left").withColumn(
        "_chunk",
        F.when(
            F.col("_width").isNotNull(),
            F.floor((F.col(time_col) - F.col("_tmin")) / F.col("_width")).cast("long"),
        ).otherwise(F.lit(0).cast("long")),
    )
    w = Window.partitionBy(key, "_chunk").orderBy(*order)
    local = chunked.withColumn("_rn", F.row_number().over(w))
    for c in lagged:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w))

    # Per hot chunk: rows and last row; offsets and the preceding chunk's
    # last row come from a window over this small table.
    last_row = F.max_by(
        F.struct(*[F.col(c).alias(c) for c in lagged]),
        F.struct(*[F.col(c) for c in order]),
    )
    cw = Window.partitionBy(key).orderBy("_chunk")
    summary = (
        local.where(F.col("_width").isNotNull())
        .groupBy(key, "_chunk")
        .agg(F.count(F.lit(1)).alias("_cn"), last_row.alias("_last"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_cn").over(cw.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0).cast("long"),
            ),
        )
        .withColumn("_prev_last", F.lag("_last").over(cw))
        .select(key, "_chunk", "_offset", "_prev_last")
    )
    patched = local.join(summary, [key, "_chunk"], "left")

    first_in_chunk = F.col("_rn") == F.lit(1)
    from_prev_chunk = first_in_chunk & F.col("_prev_last").isNotNull()
    out = patched.withColumn(
        "pos", (F.col("_rn") + F.coalesce(F.col("_offset"), F.lit(0).cast("long"))).cast("int")
    ).withColumn("has_prev", ~first_in_chunk | F.col("_prev_last").isNotNull())
    for c in lagged:
        out = out.withColumn(
            f"prev_{c}",
            F.when(from_prev_chunk, F.col("_prev_last")[c]).otherwise(F.col(f"_lag_{c}")),
        )
    helper = ["_tmin", "_width", "_chunk", "_rn", "_offset", "_prev_last"] + [
        f"_lag_{c}" for c in lagged
    ]
    return out.drop(*helper)


def first_n_per_key(
    df: DataFrame, n: int, key: str = "bidder_id", order: Sequence[str] = ("time", "bid_id")
) -> DataFrame:
    """Keep each key's first ``n`` rows in ``order`` and add ``pos``.

    Filtering on ``row_number`` directly lets Spark plan a partial
    ``WindowGroupLimit`` before the shuffle, so a hot key ships at most ``n``
    rows per map task instead of all of its rows. Spark plans that limit only
    for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by
    default); raise it in the session for longer sequences.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= F.lit(n))


def previous_within(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """``has_prev`` and ``prev_<c>`` by a plain window over ``key``.

    For inputs whose groups are already bounded, such as the output of
    :func:`first_n_per_key`; it reuses the same window exchange.
    """
    w = Window.partitionBy(key).orderBy(*order)
    out = df.withColumn("has_prev", F.lag(F.lit(True)).over(w).isNotNull())
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    return out


def same_as_previous(col: str) -> Column:
    """1 when ``col`` equals the previous row's value (null equals null), else 0."""
    return F.when(
        F.col("has_prev") & F.col(col).eqNullSafe(F.col(f"prev_{col}")), F.lit(1)
    ).otherwise(F.lit(0))


def gap_to_previous(col: str = "time") -> Column:
    """``col`` minus the previous row's value in exact integer arithmetic; 0 first."""
    return F.when(F.col("has_prev"), F.col(col) - F.col(f"prev_{col}")).otherwise(
        F.lit(0).cast("long")
    )
