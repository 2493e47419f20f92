"""Jobs that derive per-bid features, their summaries and category codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidseq.functions.categories import normalize_categories
from bidseq.operators import encoding, features, roster
from bidseq.schema import CATEGORICAL
from bidseq.sources import store
from bidseq.sources.tables import read_bids, read_test_roster, read_train_roster

# Shared SQL building blocks over the bids and train_roster views.
BID_WINDOW = "WINDOW w AS (PARTITION BY bidder_id ORDER BY time, bid_id)"
BID_FEATURES_BODY = f"""
SELECT *, CAST(row_number() OVER w AS INTEGER) AS pos,
       CASE WHEN row_number() OVER w = 1 THEN 0 ELSE time - lag(time) OVER w END AS time_diff,
       CAST(CASE WHEN row_number() OVER w > 1 AND auction IS NOT DISTINCT FROM lag(auction) OVER w
                 THEN 1 ELSE 0 END AS INTEGER) AS same_auction_flag,
       CAST(CASE WHEN row_number() OVER w > 1 AND device IS NOT DISTINCT FROM lag(device) OVER w
                 THEN 1 ELSE 0 END AS INTEGER) AS same_device_flag
FROM bids {BID_WINDOW}
"""
LABELLED_BIDDERS = """
SELECT bidder_id, max(outcome) AS label FROM train_roster
GROUP BY bidder_id HAVING count(DISTINCT outcome) = 1
"""
ROSTER_BIDS = "(SELECT * FROM bids WHERE bidder_id IN (SELECT bidder_id FROM train_roster))"


def labelled_bid_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bids of bidders listed in the labelled roster; reports rows before and after."""
    bids = read_bids(spark, tables_dir)
    kept = roster.filter_labelled(bids, read_train_roster(spark, tables_dir))
    out = store.write_table(kept, store.workspace(spark, "labelled_bid_filter"))
    before, after = roster.filter_report(bids, read_train_roster(spark, tables_dir))
    store.report("labelled bid filter: rows before %s, after %s", before, after)
    return out


LABELLED_BID_FILTER_SQL = f"SELECT * FROM {ROSTER_BIDS}"


def fill_missing_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bids with a missing country replaced by 'unknown'; reports nulls left."""
    filled = features.fill_missing_country(read_bids(spark, tables_dir))
    out = store.write_table(filled, store.workspace(spark, "fill_missing_country"))
    nulls = out.select(
        sum(F.count_if(F.col(c).isNull()) for c in out.columns).alias("n")
    ).first()["n"]
    store.report("missing values remaining: %s", nulls)
    return out


FILL_MISSING_COUNTRY_SQL = """
SELECT bid_id, bidder_id, auction, merchandise, device, time,
       coalesce(country, 'unknown') AS country, ip, url FROM bids
"""


def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bid with the roster outcome by a left join on bidder id."""
    return roster.attach_labels(read_bids(spark, tables_dir), read_train_roster(spark, tables_dir))


ATTACH_LABELS_SQL = """
SELECT b.*, t.outcome FROM bids b LEFT JOIN train_roster t ON b.bidder_id = t.bidder_id
"""


def bid_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each bid in its bidder's (time, bid_id) order."""
    return features.bid_order(read_bids(spark, tables_dir))


BID_ORDER_SQL = f"SELECT bidder_id, pos, bid_id, time FROM ({BID_FEATURES_BODY})"


def bid_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap to the previous bid and auction/device repeat flags, per bid."""
    return features.bid_features(read_bids(spark, tables_dir))


BID_FEATURES_SQL = f"""
SELECT bidder_id, pos, bid_id, time, time_diff, same_auction_flag, same_device_flag
FROM ({BID_FEATURES_BODY})
"""


def first_n_bids(spark: SparkSession, tables_dir: str, max_len: int = 500) -> DataFrame:
    """Each bidder's earliest ``max_len`` bids."""
    return features.first_n_bids(read_bids(spark, tables_dir), max_len)


FIRST_N_BIDS_SQL = f"""
SELECT bidder_id, pos, bid_id, auction, merchandise, device, time, country, ip, url
FROM ({BID_FEATURES_BODY}) WHERE pos <= 500
"""


def time_diff_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, max and mean gap over all labelled bids, before truncation."""
    return features.time_diff_stats(read_bids(spark, tables_dir), read_train_roster(spark, tables_dir))


TIME_DIFF_STATS_SQL = f"""
SELECT min(time_diff) AS min_time_diff, max(time_diff) AS max_time_diff,
       avg(time_diff) AS mean_time_diff
FROM ({BID_FEATURES_BODY}) WHERE bidder_id IN (SELECT bidder_id FROM train_roster)
"""


def flag_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of labelled bids repeating the previous auction and device."""
    return features.flag_rates(read_bids(spark, tables_dir), read_train_roster(spark, tables_dir))


FLAG_RATES_SQL = f"""
SELECT avg(same_auction_flag) AS same_auction_rate, avg(same_device_flag) AS same_device_rate
FROM ({BID_FEATURES_BODY}) WHERE bidder_id IN (SELECT bidder_id FROM train_roster)
"""


def behaviour_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For bots and humans: gap statistics and auction/device repeat rates."""
    return features.behaviour_by_class(read_bids(spark, tables_dir), read_train_roster(spark, tables_dir))


BEHAVIOUR_BY_CLASS_SQL = f"""
WITH lab AS ({LABELLED_BIDDERS}),
f AS (SELECT f.*, lab.label FROM ({BID_FEATURES_BODY}) f JOIN lab ON f.bidder_id = lab.bidder_id),
c AS (SELECT label, count(DISTINCT bidder_id) AS bidders, count(*) AS bids,
             min(time_diff) AS min_time_diff, max(time_diff) AS max_time_diff,
             avg(time_diff) AS mean_time_diff, avg(same_auction_flag) AS same_auction_rate,
             avg(same_device_flag) AS same_device_rate
      FROM f GROUP BY label)
SELECT o.outcome, coalesce(c.bidders, 0) AS bidders, coalesce(c.bids, 0) AS bids,
       c.min_time_diff, c.max_time_diff, c.mean_time_diff, c.same_auction_rate, c.same_device_rate
FROM (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) o(outcome) LEFT JOIN c ON o.outcome = c.label
"""


def bidder_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total bids, mean gap and distinct devices per bidder."""
    return features.bidder_summary(read_bids(spark, tables_dir))


BIDDER_SUMMARY_SQL = """
SELECT bidder_id, count(*) AS total_bids, (max(time) - min(time)) / count(*) AS mean_time_diff,
       count(DISTINCT device) AS unique_devices
FROM bids GROUP BY bidder_id
"""


def bidder_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of flat behaviour features per bidder with its label if known."""
    return features.bidder_feature_table(read_bids(spark, tables_dir), read_train_roster(spark, tables_dir))


BIDDER_FEATURE_TABLE_SQL = f"""
WITH lab AS ({LABELLED_BIDDERS})
SELECT f.bidder_id, count(*) AS total_bids, (max(time) - min(time)) / count(*) AS mean_time_diff,
       avg(same_auction_flag) AS same_auction_rate, avg(same_device_flag) AS same_device_rate,
       count(DISTINCT auction) AS auctions, count(DISTINCT device) AS devices,
       count(DISTINCT country) AS countries, count(DISTINCT ip) AS ips, any_value(lab.label) AS label
FROM ({BID_FEATURES_BODY}) f LEFT JOIN lab ON f.bidder_id = lab.bidder_id
GROUP BY f.bidder_id
"""


def tied_bid_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bidders whose distinct bids share a time, and how large the ties are."""
    return features.tied_bid_times(read_bids(spark, tables_dir))


TIED_BID_TIMES_SQL = """
WITH t AS (SELECT bidder_id, time, count(DISTINCT bid_id) AS k FROM bids GROUP BY bidder_id, time)
SELECT bidder_id, sum(k) AS bids, count(*) FILTER (WHERE k >= 2) AS tied_groups,
       coalesce(sum(k) FILTER (WHERE k >= 2), 0) AS tied_bids, max(k) AS max_tie
FROM t GROUP BY bidder_id HAVING count(*) FILTER (WHERE k >= 2) > 0
"""


def time_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bids per hour of the time origin's clock."""
    return features.time_of_day_profile(read_bids(spark, tables_dir))


TIME_OF_DAY_PROFILE_SQL = """
WITH c AS (SELECT CAST((time // 3600000000000) % 24 AS INTEGER) AS hour, count(*) AS n FROM bids GROUP BY 1)
SELECT h.hour, coalesce(c.n, 0) AS bids,
       coalesce(c.n, 0) / (SELECT count(*) FROM bids) AS share
FROM (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) h LEFT JOIN c ON h.hour = c.hour
"""


def sequence_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, median, mean and max bids per bidder over the whole log."""
    return features.sequence_length_stats(read_bids(spark, tables_dir))


SEQUENCE_LENGTH_STATS_SQL = """
WITH c AS (SELECT bidder_id, count(*) AS n FROM bids GROUP BY bidder_id)
SELECT count(*) AS n_bidders, min(n) AS min_bids, CAST(median(n) AS DOUBLE) AS median_bids,
       avg(n) AS mean_bids, max(n) AS max_bids FROM c
"""


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bots and humans by labelled bidders with bids and by their bids."""
    return features.class_balance(read_bids(spark, tables_dir), read_train_roster(spark, tables_dir))


CLASS_BALANCE_SQL = f"""
WITH lab AS ({LABELLED_BIDDERS}),
b AS (SELECT bidder_id, count(*) AS n FROM bids GROUP BY bidder_id),
j AS (SELECT lab.label, b.n FROM b JOIN lab ON b.bidder_id = lab.bidder_id),
c AS (SELECT 'bidders' AS level, label, count(*) AS count FROM j GROUP BY label
      UNION ALL SELECT 'bids', label, sum(n) FROM j GROUP BY label),
g AS (SELECT l.level, l.label, coalesce(c.count, 0) AS count
      FROM (VALUES ('bidders', 0.0::DOUBLE), ('bidders', 1.0), ('bids', 0.0), ('bids', 1.0)) l(level, label)
      LEFT JOIN c ON l.level = c.level AND l.label = c.label)
SELECT level, label, CAST(count AS BIGINT) AS count,
       CASE WHEN sum(count) OVER (PARTITION BY level) = 0 THEN 0.0
            ELSE count / sum(count) OVER (PARTITION BY level) END AS share
FROM g
"""


def _roster_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    bids = read_bids(spark, tables_dir)
    return encoding.fit_labelled_dictionary(bids, read_train_roster(spark, tables_dir))


def category_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer codes of the four categorical columns over roster bidders' bids."""
    return _roster_dictionary(spark, tables_dir)


def dictionary_sql(source: str) -> str:
    """Codes 0..n-1 per column over the normalised values of ``source`` (a bid relation)."""
    return f"""
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT 'device' AS column_name, coalesce(device, 'nan') AS value FROM {source}
      UNION SELECT DISTINCT 'country', coalesce(country, 'unknown') FROM {source}
      UNION SELECT DISTINCT 'auction', coalesce(auction, 'nan') FROM {source}
      UNION SELECT DISTINCT 'merchandise', coalesce(merchandise, 'nan') FROM {source})
"""


CATEGORY_DICTIONARY_SQL = dictionary_sql(ROSTER_BIDS)


def encode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster bidders' bids with the four categorical columns replaced by codes."""
    bids = read_bids(spark, tables_dir)
    train = read_train_roster(spark, tables_dir)
    dictionary = encoding.fit_labelled_dictionary(bids, train)
    kept = normalize_categories(roster.filter_labelled(bids, train), CATEGORICAL)
    return encoding.encode(kept, dictionary).select(
        "bid_id", "bidder_id", "time", *CATEGORICAL
    )


ENCODE_CATEGORIES_SQL = f"""
WITH d AS ({CATEGORY_DICTIONARY_SQL})
SELECT b.bid_id, b.bidder_id, b.time,
       dd.code AS device, dc.code AS country, da.code AS auction, dm.code AS merchandise
FROM {ROSTER_BIDS} b
JOIN d dd ON dd.column_name = 'device' AND dd.value = coalesce(b.device, 'nan')
JOIN d dc ON dc.column_name = 'country' AND dc.value = coalesce(b.country, 'unknown')
JOIN d da ON da.column_name = 'auction' AND da.value = coalesce(b.auction, 'nan')
JOIN d dm ON dm.column_name = 'merchandise' AND dm.value = coalesce(b.merchandise, 'nan')
"""


def category_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct values of each encoded column over roster bidders' bids."""
    bids = read_bids(spark, tables_dir)
    values = encoding.labelled_category_values(bids, read_train_roster(spark, tables_dir))
    return encoding.category_cardinality(values)


CATEGORY_CARDINALITY_SQL = f"""
SELECT column_name, count(*) AS distinct_values FROM ({CATEGORY_DICTIONARY_SQL}) GROUP BY column_name
"""


def dictionary_refit_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes fitted on roster bidders' bids against codes refitted on all bids."""
    bids = read_bids(spark, tables_dir)
    training = encoding.fit_labelled_dictionary(bids, read_train_roster(spark, tables_dir))
    return encoding.dictionary_drift(training, encoding.fit_dictionary(bids))


DICTIONARY_REFIT_DRIFT_SQL = f"""
WITH t AS ({CATEGORY_DICTIONARY_SQL}), r AS ({dictionary_sql('bids')}),
j AS (SELECT coalesce(t.column_name, r.column_name) AS column_name, t.code AS tc, r.code AS rc
      FROM t FULL JOIN r ON t.column_name = r.column_name AND t.value = r.value)
SELECT column_name, count(tc) AS training_values, count(rc) AS refit_values,
       count(*) FILTER (WHERE tc IS NOT NULL AND rc IS NOT NULL) AS shared_values,
       count(*) FILTER (WHERE tc <> rc) AS changed_codes
FROM j GROUP BY column_name
"""


def unseen_category_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many scoring-roster bids carry values the training dictionary lacks."""
    bids = read_bids(spark, tables_dir)
    dictionary = encoding.fit_labelled_dictionary(bids, read_train_roster(spark, tables_dir))
    return encoding.unseen_category_rate(bids, read_test_roster(spark, tables_dir), dictionary)


UNSEEN_CATEGORY_RATE_SQL = f"""
WITH d AS ({CATEGORY_DICTIONARY_SQL}),
s AS (SELECT * FROM bids WHERE bidder_id IN (SELECT bidder_id FROM test_roster)),
v AS (SELECT 'device' AS column_name, coalesce(device, 'nan') AS value FROM s
      UNION ALL SELECT 'country', coalesce(country, 'unknown') FROM s
      UNION ALL SELECT 'auction', coalesce(auction, 'nan') FROM s
      UNION ALL SELECT 'merchandise', coalesce(merchandise, 'nan') FROM s),
f AS (SELECT v.column_name, v.value, d.code IS NULL AS unseen
      FROM v LEFT JOIN d ON v.column_name = d.column_name AND v.value = d.value),
c AS (SELECT column_name, count(*) AS bids, count(*) FILTER (WHERE unseen) AS unseen_bids,
             count(DISTINCT value) FILTER (WHERE unseen) AS unseen_values FROM f GROUP BY column_name)
SELECT n.column_name, coalesce(c.bids, 0) AS bids, coalesce(c.unseen_bids, 0) AS unseen_bids,
       CASE WHEN coalesce(c.bids, 0) = 0 THEN 0.0 ELSE c.unseen_bids / c.bids END AS share,
       coalesce(c.unseen_values, 0) AS unseen_values
FROM (VALUES ('device'), ('country'), ('auction'), ('merchandise')) n(column_name)
LEFT JOIN c ON n.column_name = c.column_name
"""
