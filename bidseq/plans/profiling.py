"""Jobs that profile and validate the input tables; they report, never enforce."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidseq.operators import approx, profile, quality, roster
from bidseq.sources import store
from bidseq.sources.tables import read_bids, read_test_roster, read_train_roster


def _core_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        "bids": read_bids(spark, tables_dir),
        "train_roster": read_train_roster(spark, tables_dir),
        "test_roster": read_test_roster(spark, tables_dir),
    }


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column count of each input table."""
    return profile.table_shape(_core_tables(spark, tables_dir))


TABLE_SHAPE_SQL = """
SELECT 'bids' AS table_name, count(*) AS n_rows, 9 AS n_columns FROM bids
UNION ALL SELECT 'train_roster', count(*), 4 FROM train_roster
UNION ALL SELECT 'test_roster', count(*), 3 FROM test_roster
"""


def _labelled_inputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {"bids": read_bids(spark, tables_dir), "train_roster": read_train_roster(spark, tables_dir)}


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count and percent per column of bids and the labelled roster."""
    return profile.missing_profile(_labelled_inputs(spark, tables_dir))


_BID_COLS = ["bid_id", "bidder_id", "auction", "merchandise", "device", "time", "country", "ip", "url"]
_ROSTER_COLS = ["bidder_id", "payment_account", "address", "outcome"]


def _missing_sql(table: str, cols: list[str], floats: set[str]) -> str:
    def miss(c: str) -> str:
        return f"({c} IS NULL OR isnan({c}))" if c in floats else f"{c} IS NULL"

    per_col = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {miss(c)}) AS missing, "
        f"count(*) AS rows FROM {table}"
        for c in cols
    )
    return per_col


MISSING_PROFILE_SQL = f"""
WITH m AS ({_missing_sql('bids', _BID_COLS, set())} UNION ALL
           {_missing_sql('train_roster', _ROSTER_COLS, {'outcome'})})
SELECT table_name, column_name, missing,
       CASE WHEN rows = 0 THEN 0.0 ELSE 100.0 * missing / rows END AS percent FROM m
UNION ALL
SELECT table_name, '*', sum(missing),
       CASE WHEN max(rows) = 0 THEN 0.0 ELSE 100.0 * sum(missing) / (max(rows) * count(*)) END
FROM m GROUP BY table_name
"""


def dtype_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, position and Spark type of each column of bids and the labelled roster."""
    return profile.dtype_profile(spark, _labelled_inputs(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that repeat an earlier row in every column, per table."""
    return profile.duplicate_rows(_core_tables(spark, tables_dir))


DUPLICATE_ROWS_SQL = """
SELECT 'bids' AS table_name, (SELECT count(*) FROM bids) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bids)) AS duplicate_rows
UNION ALL SELECT 'train_roster', (SELECT count(*) FROM train_roster) - (SELECT count(*) FROM (SELECT DISTINCT * FROM train_roster))
UNION ALL SELECT 'test_roster', (SELECT count(*) FROM test_roster) - (SELECT count(*) FROM (SELECT DISTINCT * FROM test_roster))
"""


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric column."""
    bids = read_bids(spark, tables_dir)
    train = read_train_roster(spark, tables_dir)
    return profile.describe_numeric(
        [("bids", bids, "bid_id"), ("bids", bids, "time"), ("train_roster", train, "outcome")]
    )


def _describe_sql(table: str, col: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{col}' AS column_name, count({col}) AS count,
       CAST(sum(CAST({col} AS HUGEINT)) AS DOUBLE) / count({col}) AS mean,
       stddev_samp(CAST({col} AS DOUBLE)) AS std,
       CAST(min({col}) AS DOUBLE) AS min,
       quantile_cont(CAST({col} AS DOUBLE), 0.25) AS q25,
       quantile_cont(CAST({col} AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST({col} AS DOUBLE), 0.75) AS q75,
       CAST(max({col}) AS DOUBLE) AS max
FROM {table}"""


DESCRIBE_NUMERIC_SQL = (
    _describe_sql("bids", "bid_id")
    + " UNION ALL "
    + _describe_sql("bids", "time")
    + " UNION ALL "
    + _describe_sql("train_roster", "outcome").replace("CAST(outcome AS HUGEINT)", "outcome")
)


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values, types, duplicates and statistics of bids and the labelled roster."""
    return profile.validation_report(spark, {
        "train_roster": read_train_roster(spark, tables_dir),
        "bids": read_bids(spark, tables_dir),
    })


def bid_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` bids with the smallest ids, in id order."""
    return read_bids(spark, tables_dir).orderBy("bid_id").limit(n)


BID_PREVIEW_SQL = "SELECT * FROM bids ORDER BY bid_id LIMIT 5"


def roster_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster bidders with repeated rows, conflicting or null labels, untidy ids or no bids.

    Conflicting and only-null bidders are written to a quarantine table, which
    keeps them out of labelling.
    """
    train = read_train_roster(spark, tables_dir)
    store.write_table(roster.quarantined_bidders(train), store.workspace(spark, "roster_check", "quarantine"))
    return roster.roster_issues(train, read_bids(spark, tables_dir))


ROSTER_CHECK_SQL = r"""
WITH r AS (SELECT bidder_id, CAST(count(*) AS INTEGER) AS rows,
                  count(DISTINCT outcome) AS outcomes, count(*) FILTER (WHERE outcome IS NULL) AS nulls
           FROM train_roster GROUP BY bidder_id),
f AS (SELECT r.*, b.bidder_id IS NOT NULL AS has_bids
      FROM r LEFT JOIN (SELECT DISTINCT bidder_id FROM bids) b ON r.bidder_id = b.bidder_id)
SELECT bidder_id, 'repeated' AS issue, rows FROM f WHERE rows > 1
UNION ALL SELECT bidder_id, 'conflict', rows FROM f WHERE outcomes > 1
UNION ALL SELECT bidder_id, 'null_outcome', rows FROM f WHERE nulls > 0
UNION ALL SELECT bidder_id, 'untidy_id', rows FROM f
  WHERE bidder_id <> lower(regexp_replace(bidder_id, '^\s+|\s+$', '', 'g'))
UNION ALL SELECT bidder_id, 'no_bids', rows FROM f WHERE NOT has_bids
"""


def bidders_without_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster bidders with no bid in the log, per roster."""
    bids = read_bids(spark, tables_dir)
    train = roster.bidders_without_bids(read_train_roster(spark, tables_dir), bids)
    test = roster.bidders_without_bids(read_test_roster(spark, tables_dir), bids)
    return train.select(F.lit("train").alias("roster"), "bidder_id").unionByName(
        test.select(F.lit("test").alias("roster"), "bidder_id")
    )


BIDDERS_WITHOUT_BIDS_SQL = """
SELECT DISTINCT 'train' AS roster, bidder_id FROM train_roster
WHERE bidder_id NOT IN (SELECT bidder_id FROM bids)
UNION ALL
SELECT DISTINCT 'test', bidder_id FROM test_roster
WHERE bidder_id NOT IN (SELECT bidder_id FROM bids)
"""


def bid_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per bid id; extra deliveries go to a quarantine table.

    Fails when two rows share a bid id but differ.
    """
    dedup, copies = quality.dedup_bids(read_bids(spark, tables_dir))
    out = store.workspace(spark, "bid_dedup")
    kept = store.write_table(dedup, os.path.join(out, "bids"))
    store.write_table(copies, os.path.join(out, "quarantine"))
    return kept


BID_DEDUP_SQL = """
SELECT bid_id, any_value(bidder_id) AS bidder_id, any_value(auction) AS auction,
       any_value(merchandise) AS merchandise, any_value(device) AS device, any_value(time) AS time,
       any_value(country) AS country, any_value(ip) AS ip, any_value(url) AS url,
       CAST(n.c AS INTEGER) AS deliveries
FROM (SELECT DISTINCT * FROM bids) d
JOIN (SELECT bid_id AS k, count(*) AS c FROM bids GROUP BY bid_id) n ON d.bid_id = n.k
GROUP BY bid_id, n.c
"""


def late_bid_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bids that arrived over an hour behind the latest time already seen."""
    late = quality.late_bids(read_bids(spark, tables_dir))
    return store.write_table(late, store.workspace(spark, "late_bid_quarantine"))


LATE_BID_QUARANTINE_SQL = """
WITH a AS (SELECT bid_id, any_value(bidder_id) AS bidder_id, any_value(time) AS time FROM bids GROUP BY bid_id),
f AS (SELECT *, max(time) OVER (ORDER BY bid_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier FROM a)
SELECT bid_id, bidder_id, time, frontier, frontier - time AS lateness
FROM f WHERE frontier - time > 3600000000000
"""


def approx_bidder_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct devices per bidder, for logs too large for exact counts."""
    return approx.approx_bidder_devices(read_bids(spark, tables_dir))


def approx_sequence_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of bids per bidder; the maximum is exact."""
    return approx.approx_length_quantiles(read_bids(spark, tables_dir))


def approx_category_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values of each categorical column over all bids."""
    return approx.approx_category_cardinality(read_bids(spark, tables_dir))
