"""Order-preserving buckets and exact row indices without a single-task window.

A window with only a group key and an order runs each group in one task. For
large groups (all distinct auctions of a log, all labelled bidders of a class)
rows are cut into ordered buckets instead: each bucket numbers its own rows,
and a small table of per-bucket counts gives every bucket its offset.

Buckets come from a literal, binary-search expression over boundary keys
taken from a sorted sample. Unlike ``spark_partition_id()`` after a range
shuffle, the expression is a pure function of the row, so every branch of a
plan and every retried task assigns the same bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidseq.sources.store import checkpoint_dir

SAMPLES_PER_BUCKET = 20
DEFAULT_SEED = 7


def _literal_key(names: Sequence[str], values: Sequence, types: Sequence[str]) -> Column:
    return F.struct(*[F.lit(v).cast(t).alias(n) for n, v, t in zip(names, values, types)])


def _search(key: Column, names, types, bounds: list[tuple], lo: int, hi: int) -> Column:
    """Number of boundaries <= key, for boundaries[lo:hi], as a balanced CASE tree."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(
        key < _literal_key(names, bounds[mid], types), _search(key, names, types, bounds, lo, mid)
    ).otherwise(_search(key, names, types, bounds, mid + 1, hi))


def range_bucket(df: DataFrame, cols: Sequence[str], buckets: int, seed: int = DEFAULT_SEED) -> Column:
    """An order-preserving bucket id in ``[0, buckets)`` for the key ``cols``.

    Runs one small job: a seeded sample of about ``buckets * 20`` keys is
    sorted by Spark and collected; every 20th key becomes a boundary. The
    driver holds at most that many keys whatever the table size.
    """
    cols = list(cols)
    n = df.count()
    if n == 0 or buckets <= 1:
        return F.lit(0)
    want = buckets * SAMPLES_PER_BUCKET
    fraction = min(1.0, want / n)
    # A seeded sample is about `want` keys; the limit makes that a hard bound.
    sample = df.select(*cols).sample(False, fraction, seed).orderBy(*cols).limit(2 * want).collect()
    if not sample:
        return F.lit(0)
    step = max(1, len(sample) // buckets)
    bounds = [tuple(r) for r in sample[step::step]][: buckets - 1]
    dedup = []
    for b in bounds:
        if not dedup or dedup[-1] != b:
            dedup.append(b)
    key = F.struct(*[F.col(c).alias(c) for c in cols])
    types = [df.schema[c].dataType.simpleString() for c in cols]
    return _search(key, cols, types, dedup, 0, len(dedup))


def index_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    name: str = "index",
    buckets: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Add ``name``: the row's 0-based position in ``order_cols`` within its group.

    With ``weight``, the position is the sum of the weights of the rows
    before it (an exclusive running total), so a row of weight c covers
    positions ``[name, name + c)``.

    ``order_cols`` must be unique within a group for the index to be
    deterministic. ``group_cols`` is meant for a handful of groups (columns,
    classes): the broadcast offset table has groups x buckets rows.
    """
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The boundary sample, the numbering and the offsets all read the input:
    # materialise it once in the shared checkpoint folder.
    checkpoint_dir(spark)
    df = df.checkpoint()
    bucketed = df.withColumn("_bucket", range_bucket(df, [*group_cols, *order_cols], n))
    w = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    size = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    local = bucketed.withColumn(
        "_local",
        F.coalesce(F.sum(size).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long")),
    )
    # At most buckets x groups rows.
    offsets = (
        bucketed.groupBy(*group_cols, "_bucket")
        .agg(F.sum(size).alias("_cnt"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_cnt").over(
                    Window.partitionBy(*group_cols)
                    .orderBy("_bucket")
                    .rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0).cast("long"),
            ),
        )
        .drop("_cnt")
    )
    return (
        local.join(F.broadcast(offsets), [*group_cols, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int" if weight is None else "long"))
        .drop("_bucket", "_local", "_offset")
    )
