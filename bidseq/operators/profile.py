"""Data-quality profiles of input tables; reports only, nothing is enforced.

Each profile is one aggregate over the table (or one per column group), and
reports come back as small DataFrames in long form.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidseq.operators.indexing import index_within

QUARTILES = (0.25, 0.5, 0.75)


def _is_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
        )
        for name, df in tables.items()
    ]
    return _union(parts)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_counts(name: str, df: DataFrame) -> DataFrame:
    """``(table_name, column_name, missing, rows)`` per column; NaN counts in float columns."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if _is_float(f.dataType):
            miss = miss | F.isnan(F.col(f.name))
        aggs.append(F.count_if(miss).alias(f.name))
    one = df.agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("missing")) for c in df.columns])
    )
    return one.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), stacked.alias("_m")).select(
        "table_name", "_m.column_name", "_m.missing", "rows"
    )


def missing_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and percent per column, plus a '*' total row per table."""
    parts = []
    for name, df in tables.items():
        m = missing_counts(name, df)
        per_col = m.select(
            "table_name",
            "column_name",
            "missing",
            F.coalesce(F.try_divide(100.0 * F.col("missing"), F.col("rows")), F.lit(0.0)).alias("percent"),
        )
        total = m.groupBy("table_name").agg(
            F.sum("missing").alias("missing"), F.max("rows").alias("rows"), F.count(F.lit(1)).alias("_cols")
        )
        total = total.select(
            "table_name",
            F.lit("*").alias("column_name"),
            "missing",
            F.coalesce(
                F.try_divide(100.0 * F.col("missing"), F.col("rows") * F.col("_cols")), F.lit(0.0)
            ).alias("percent"),
        )
        parts += [per_col, total]
    return _union(parts)


def dtype_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Name, 1-based position and Spark SQL type name of every column (schema only)."""
    rows = [
        (name, f.name, i + 1, f.dataType.simpleString())
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string"
    )


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows minus distinct rows, nulls comparing equal; a grouped count per table."""
    parts = [
        df.groupBy(*[F.col(f"`{c}`") for c in df.columns])
        .agg(F.count(F.lit(1)).alias("_k"))
        .agg(F.coalesce(F.sum(F.col("_k") - 1), F.lit(0).cast("long")).alias("duplicate_rows"))
        .select(F.lit(name).alias("table_name"), "duplicate_rows")
        for name, df in tables.items()
    ]
    return _union(parts)


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> DataFrame:
    """``(p, value)`` by linear interpolation at position ``(n - 1) * p``.

    Values are counted per distinct value first; the distinct values are put
    in order with ordered buckets and offsets
    (:func:`bidseq.operators.indexing.index_within`), each covering as many
    positions as it has rows, so no single task holds the column and repeated
    values sort once.
    Only the order statistics around the requested positions (two per
    probability) reach the driver, where integer columns interpolate in exact
    fractions, so the result is exact until its final conversion to double.
    """
    spark = df.sparkSession
    exact = isinstance(df.schema[column].dataType, T.IntegralType)
    counted = (
        df.select(F.col(column).alias("_x"))
        .where(F.col("_x").isNotNull())
        .groupBy("_x")
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_g", F.lit(0))
    )
    # One row per distinct value: small next to the column, and every lookup
    # below reads it, so it is materialised once.
    spans = index_within(counted, ["_g"], ["_x"], name="_start", weight="_c").checkpoint()
    n = spans.agg(F.sum("_c")).first()[0] or 0
    if n == 0:
        return spark.createDataFrame([(float(p), None) for p in probs], "p double, value double")
    # Positions (n - 1) * p split into whole and fractional parts, exactly.
    wanted = {}
    for p in probs:
        k = Fraction(n - 1) * Fraction(str(p))
        wanted[p] = (math.floor(k), math.ceil(k), k - math.floor(k))
    positions = sorted({i for lo, hi, _ in wanted.values() for i in (lo, hi)})
    covering = None
    for pos in positions:
        hit = (F.col("_start") <= F.lit(pos)) & (F.lit(pos) < F.col("_start") + F.col("_c"))
        covering = hit if covering is None else covering | hit
    # At most two rows per probability: the order statistics around it.
    found = spans.where(covering).select("_start", "_c", "_x").collect()

    def value_at(pos: int):
        return next(r["_x"] for r in found if r["_start"] <= pos < r["_start"] + r["_c"])

    out = []
    for p in probs:
        lo, hi, frac = wanted[p]
        xlo, xhi = value_at(lo), value_at(hi)
        if exact:
            value = float(Fraction(xlo) + Fraction(xhi - xlo) * frac)
        else:
            value = float(xlo) + (float(xhi) - float(xlo)) * float(frac)
        out.append((float(p), value))
    return spark.createDataFrame(out, "p double, value double")


def describe_column(table_name: str, df: DataFrame, column: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of one numeric column.

    Integer columns are summed as DECIMAL(38, 0), so the mean is exact
    before its final conversion to double.
    """
    c = F.col(column)
    dt = df.schema[column].dataType
    exact_sum = (F.sum(c.cast("decimal(38,0)")) if isinstance(dt, T.IntegralType) else F.sum(c)).cast("double")
    stats = df.agg(
        F.count(c).alias("count"),
        F.try_divide(exact_sum, F.count(c).cast("double")).alias("mean"),
        F.stddev_samp(c.cast("double")).alias("std"),
        F.min(c).cast("double").alias("min"),
        F.max(c).cast("double").alias("max"),
    )
    # Three rows, one per quartile.
    q = {r["p"]: r["value"] for r in exact_quantiles(df, column, QUARTILES).collect()}

    def quartile(p: float):
        return F.lit(q.get(p)).cast("double")

    return stats.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        "count",
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        quartile(0.25).alias("q25"),
        quartile(0.5).alias("q50"),
        quartile(0.75).alias("q75"),
        "max",
    )


def describe_numeric(columns: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    return _union([describe_column(t, df, c) for t, df, c in columns])


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if _is_numeric(f.dataType)]


def validation_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values, types, duplicates and statistics of each table in long form.

    Rows are ``(table_name, check, column_name, metric, value)``.
    """
    parts = []
    for name, df in tables.items():
        m = missing_counts(name, df)
        parts.append(
            m.select(
                "table_name",
                F.lit("missing").alias("check"),
                "column_name",
                F.explode(
                    F.array(
                        F.struct(F.lit("count").alias("metric"), F.col("missing").cast("double").alias("value")),
                        F.struct(
                            F.lit("percent").alias("metric"),
                            F.coalesce(F.try_divide(100.0 * F.col("missing"), F.col("rows")), F.lit(0.0)).alias("value"),
                        ),
                    )
                ).alias("_m"),
            ).select("table_name", "check", "column_name", "_m.metric", "_m.value")
        )
        dtypes = dtype_profile(spark, {name: df}).select(
            "table_name",
            F.lit("dtype").alias("check"),
            "column_name",
            F.col("data_type").alias("metric"),
            F.lit(None).cast("double").alias("value"),
        )
        parts.append(dtypes)
        parts.append(
            duplicate_rows({name: df}).select(
                "table_name",
                F.lit("duplicates").alias("check"),
                F.lit(None).cast("string").alias("column_name"),
                F.lit("rows").alias("metric"),
                F.col("duplicate_rows").cast("double").alias("value"),
            )
        )
        cols = numeric_columns(df)
        if cols:
            desc = describe_numeric([(name, df, c) for c in cols])
            metrics = [("count", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"),
                       ("25%", "q25"), ("50%", "q50"), ("75%", "q75"), ("max", "max")]
            parts.append(
                desc.select(
                    "table_name",
                    F.lit("stats").alias("check"),
                    "column_name",
                    F.explode(
                        F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value")) for m, c in metrics])
                    ).alias("_s"),
                ).select("table_name", "check", "column_name", "_s.metric", "_s.value")
            )
    return _union(parts)
