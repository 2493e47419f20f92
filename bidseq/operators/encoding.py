"""Category dictionaries: fit, apply and compare integer codes.

A dictionary is a DataFrame ``(column_name, value, code)``. Per column, the
distinct values sorted by Unicode code point (Spark's binary string order)
take codes 0..n-1. Values are normalised first: a missing country is
'unknown', other missing categories 'nan'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidseq.functions.categories import normalized
from bidseq.operators.indexing import index_within
from bidseq.operators.roster import MAX_BROADCAST_KEYS
from bidseq.schema import CATEGORICAL


#: Codes of one column that are sent to all tasks.
BROADCAST_CODES = 20_000


def category_values(bids: DataFrame, columns: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Distinct ``(column_name, value)`` pairs of normalised category values."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), normalized(c).alias("value")) for c in columns])
    )
    return bids.select(stacked.alias("_cv")).select("_cv.*").distinct()


def labelled_category_values(
    bids: DataFrame, roster: DataFrame, columns: Sequence[str] = CATEGORICAL
) -> DataFrame:
    """Distinct category values over the bids of roster bidders.

    A small roster filters bids by broadcast, which leaves only values to tell apart.
    For a large one, deduplicating ``(bidder_id, column, value)`` before the roster join
    keeps a hot bidder's full history out of any shuffle join.
    """
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), normalized(c).alias("value")) for c in columns])
    )
    keys = roster.select("bidder_id").distinct()
    if keys.count() <= MAX_BROADCAST_KEYS:
        return category_values(bids.join(F.broadcast(keys), "bidder_id", "left_semi"), columns)
    triples = bids.select("bidder_id", stacked.alias("_cv")).select("bidder_id", "_cv.*").distinct()
    return triples.join(keys, "bidder_id", "left_semi").select("column_name", "value").distinct()


def fit_dictionary_from_values(values: DataFrame) -> DataFrame:
    return index_within(values, ["column_name"], ["value"], name="code").select(
        "column_name", "value", "code"
    )


def fit_dictionary(bids: DataFrame, columns: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Codes over every bid: the refit rule."""
    return fit_dictionary_from_values(category_values(bids, columns))


def fit_labelled_dictionary(
    bids: DataFrame, roster: DataFrame, columns: Sequence[str] = CATEGORICAL
) -> DataFrame:
    """Codes over the bids of roster bidders: the training rule."""
    return fit_dictionary_from_values(labelled_category_values(bids, roster, columns))


def dictionary_sizes(dictionary: DataFrame) -> dict[str, int]:
    """Number of codes per column; one small row per column reaches the driver."""
    return {r["column_name"]: r["n"] for r in dictionary.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}


def encode(
    df: DataFrame,
    dictionary: DataFrame,
    columns: Sequence[str] = CATEGORICAL,
    sizes: dict[str, int] | None = None,
) -> DataFrame:
    """Replace each category column by its code.

    Values absent from the dictionary take code n, the column's number of
    codes. Columns must already hold normalised values. Codes of columns with few
    values are sent to all tasks, so only columns with many can cause a shuffle.
    """
    if sizes is None:
        sizes = dictionary_sizes(dictionary)
    out = df
    for c in columns:
        codes = dictionary.where(F.col("column_name") == F.lit(c)).select(
            F.col("value").alias(c), F.col("code").alias(f"_code_{c}")
        )
        if sizes.get(c, 0) <= BROADCAST_CODES:
            codes = F.broadcast(codes)
        out = out.join(codes, c, "left").withColumn(
            c, F.coalesce(F.col(f"_code_{c}"), F.lit(int(sizes.get(c, 0)))).cast("int")
        ).drop(f"_code_{c}")
    return out


def category_cardinality(values: DataFrame) -> DataFrame:
    """Exact distinct values per column from distinct ``(column_name, value)`` pairs."""
    return values.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))


def dictionary_drift(training: DataFrame, refit: DataFrame) -> DataFrame:
    """Per column: values in each dictionary, values in both, shared values recoded."""
    t = training.select("column_name", "value", F.col("code").alias("_t"))
    r = refit.select("column_name", "value", F.col("code").alias("_r"))
    both = t.join(r, ["column_name", "value"], "full")
    return both.groupBy("column_name").agg(
        F.count("_t").alias("training_values"),
        F.count("_r").alias("refit_values"),
        F.count_if(F.col("_t").isNotNull() & F.col("_r").isNotNull()).alias("shared_values"),
        F.count_if(F.col("_t") != F.col("_r")).alias("changed_codes"),
    )


def unseen_category_rate(
    bids: DataFrame, roster: DataFrame, dictionary: DataFrame, columns: Sequence[str] = CATEGORICAL
) -> DataFrame:
    """Per column: bids of roster bidders whose value the dictionary lacks.

    Few roster bidders pick their bids in the scan, and only values are counted.
    Many are joined after counting per bidder, column and value, so that join sees
    pre-aggregated rows.
    """
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), normalized(c).alias("value")) for c in columns])
    )
    keys = roster.select("bidder_id").distinct()
    few = keys.count() <= MAX_BROADCAST_KEYS
    kept = bids.join(F.broadcast(keys), "bidder_id", "left_semi") if few else bids
    counted = kept.select("bidder_id", stacked.alias("_cv")).select("bidder_id", "_cv.*", F.lit(1).cast("long").alias("_n"))
    if not few:
        counted = counted.groupBy("bidder_id", "column_name", "value").agg(F.sum("_n").alias("_n")).join(keys, "bidder_id", "left_semi")
    counted = counted.groupBy("column_name", "value").agg(F.sum("_n").alias("_n"))
    known = dictionary.select("column_name", "value", F.lit(True).alias("_known"))
    flagged = counted.join(known, ["column_name", "value"], "left")
    per_column = flagged.groupBy("column_name").agg(
        F.sum("_n").alias("bids"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0).cast("long")).alias(
            "unseen_bids"
        ),
        F.count_if(F.col("_known").isNull()).alias("unseen_values"),
    )
    spark = bids.sparkSession
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(per_column, "column_name", "left").select(
        "column_name",
        F.coalesce("bids", F.lit(0).cast("long")).alias("bids"),
        F.coalesce("unseen_bids", F.lit(0).cast("long")).alias("unseen_bids"),
        F.coalesce(F.try_divide(F.col("unseen_bids"), F.col("bids")), F.lit(0.0)).alias("share"),
        F.coalesce("unseen_values", F.lit(0).cast("long")).alias("unseen_values"),
    )
