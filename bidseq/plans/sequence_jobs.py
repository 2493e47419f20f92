"""Jobs that turn the bid log into encoded, fixed-length sequences.

The training dictionary is fitted on the bids of labelled bidders (one
distinct non-null outcome), before any truncation, and persisted next to the
sequences; scoring reuses it and never refits unless asked to.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidseq.functions.arrays import flatten_steps
from bidseq.operators import encoding, roster, sequences
from bidseq.plans.bid_features import LABELLED_BIDDERS, dictionary_sql
from bidseq.schema import DEFAULT_MAX_LEN
from bidseq.sources import store
from bidseq.sources.tables import read_bids, read_test_roster, read_train_roster


@dataclass
class LabelledSet:
    """Labelled sequences with the dictionary they were encoded with."""

    sequences: DataFrame
    dictionary: DataFrame
    sizes: dict[str, int]


def build_labelled_set(
    bids: DataFrame, train_roster: DataFrame, max_len: int = DEFAULT_MAX_LEN, out_dir: str | None = None
) -> LabelledSet:
    """Fit the training dictionary and pack labelled sequences.

    With ``out_dir`` the dictionary, the quarantined roster bidders and the
    sequences are written there (replacing earlier output) and read back.
    """
    labels = roster.labelled_bidders(train_roster)
    dictionary = encoding.fit_labelled_dictionary(bids, labels)
    if out_dir:
        dictionary = store.write_table(dictionary, os.path.join(out_dir, "dictionary"), partitions=1)
        store.write_table(roster.quarantined_bidders(train_roster), os.path.join(out_dir, "quarantine"))
    sizes = encoding.dictionary_sizes(dictionary)
    seqs = sequences.labelled_sequences(bids, labels, dictionary, max_len, sizes)
    if out_dir:
        seqs = sequences.stored(seqs, os.path.join(out_dir, "sequences"), max_len)
    return LabelledSet(seqs, dictionary, sizes)


def dataset_key(tables_dir: str) -> str:
    """A short stable name for a dataset folder, used in workspace paths."""
    return hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]


def labelled_set_path(spark: SparkSession, tables_dir: str) -> str:
    return store.workspace(spark, "labelled_set", dataset_key(tables_dir))


def labelled_set(spark: SparkSession, tables_dir: str, max_len: int = DEFAULT_MAX_LEN) -> LabelledSet:
    """Labelled sequences and their dictionary, written to the workspace and read back.

    Training jobs start from this written table: it cuts the long lineage of
    the sequence build, so later passes and retries read Parquet instead of
    re-deriving sequences from the bid log. Scoring loads the dictionary
    saved here.
    """
    out = labelled_set_path(spark, tables_dir)
    return build_labelled_set(read_bids(spark, tables_dir), read_train_roster(spark, tables_dir), max_len, out)


def saved_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training dictionary saved with the labelled set, building it if none is saved."""
    try:
        return store.read_latest(spark, os.path.join(labelled_set_path(spark, tables_dir), "dictionary"))
    except AnalysisException:
        return labelled_set(spark, tables_dir).dictionary


def labelled_sequences(spark: SparkSession, tables_dir: str, max_len: int = DEFAULT_MAX_LEN) -> DataFrame:
    """One zero-padded, encoded sequence per labelled bidder with bids.

    Persists the dictionary and the quarantined roster bidders, reports bid
    rows before and after the roster filter, and writes the sequences as one
    keyed table.
    """
    bids = read_bids(spark, tables_dir)
    train = read_train_roster(spark, tables_dir)
    built = labelled_set(spark, tables_dir, max_len)
    before, after = roster.filter_report(bids, roster.labelled_bidders(train))
    store.report("roster filter: bid rows before %s, after %s", before, after)
    return built.sequences


LABELLED_BIDS = f"""
(SELECT b.* FROM bids b WHERE b.bidder_id IN (SELECT bidder_id FROM ({LABELLED_BIDDERS})))
"""


def sequences_sql(ids: str, dictionary: str, with_label: bool, keep_empty: bool) -> str:
    """Sequences of the bidders in ``ids`` encoded with ``dictionary``.

    ``ids`` is a relation with ``bidder_id`` (and ``label`` when
    ``with_label``); codes missing from the dictionary become its size.
    """
    zeros = "[0.0::DOUBLE, 0, 0, 0, 0, 0, 0, 0]"
    label_col = ", ids.label" if with_label else ""
    join = "LEFT JOIN" if keep_empty else "JOIN"
    return f"""
WITH ids AS ({ids}),
d AS ({dictionary}),
n AS (SELECT column_name, count(*) AS n FROM d GROUP BY column_name),
b AS (SELECT bid_id, bidder_id, time, coalesce(device, 'nan') AS device,
             coalesce(country, 'unknown') AS country, coalesce(auction, 'nan') AS auction,
             coalesce(merchandise, 'nan') AS merchandise
      FROM bids WHERE bidder_id IN (SELECT bidder_id FROM ids)),
o AS (SELECT *, row_number() OVER w AS pos, time - lag(time) OVER w AS gap,
             lag(auction) OVER w AS pa, lag(device) OVER w AS pd
      FROM b WINDOW w AS (PARTITION BY bidder_id ORDER BY time, bid_id)),
s AS (SELECT o.bidder_id, o.pos,
             [CAST(o.time AS DOUBLE), CAST(coalesce(o.gap, 0) AS DOUBLE),
              CAST(coalesce(dd.code, (SELECT n FROM n WHERE column_name = 'device')) AS DOUBLE),
              CAST(coalesce(dc.code, (SELECT n FROM n WHERE column_name = 'country')) AS DOUBLE),
              CAST(coalesce(da.code, (SELECT n FROM n WHERE column_name = 'auction')) AS DOUBLE),
              CAST(coalesce(dm.code, (SELECT n FROM n WHERE column_name = 'merchandise')) AS DOUBLE),
              CASE WHEN o.pos > 1 AND o.auction = o.pa THEN 1.0 ELSE 0.0 END,
              CASE WHEN o.pos > 1 AND o.device = o.pd THEN 1.0 ELSE 0.0 END] AS step
      FROM o
      LEFT JOIN d dd ON dd.column_name = 'device' AND dd.value = o.device
      LEFT JOIN d dc ON dc.column_name = 'country' AND dc.value = o.country
      LEFT JOIN d da ON da.column_name = 'auction' AND da.value = o.auction
      LEFT JOIN d dm ON dm.column_name = 'merchandise' AND dm.value = o.merchandise
      WHERE o.pos <= 500),
g AS (SELECT bidder_id, CAST(count(*) AS INTEGER) AS seq_len, list(step ORDER BY pos) AS steps
      FROM s GROUP BY bidder_id)
SELECT ids.bidder_id, CAST(coalesce(g.seq_len, 0) AS INTEGER) AS seq_len,
       list_resize(coalesce(g.steps, []), 500, {zeros}) AS seq{label_col}
FROM ids {join} g ON ids.bidder_id = g.bidder_id
"""


TRAINING_DICTIONARY_SQL = dictionary_sql(LABELLED_BIDS)
LABELLED_SEQUENCES_SQL = sequences_sql(LABELLED_BIDDERS, TRAINING_DICTIONARY_SQL, True, False)


def scoring_sequences(
    spark: SparkSession, tables_dir: str, max_len: int = DEFAULT_MAX_LEN, refit: bool = False
) -> DataFrame:
    """One sequence per scoring-roster bidder, encoded with the training dictionary.

    The dictionary is the one saved with the labelled set of these tables
    (built first if none is saved); it is never refitted unless ``refit``,
    which refits codes on all bids and saves them with the output.
    """
    bids = read_bids(spark, tables_dir)
    test = read_test_roster(spark, tables_dir)
    out = store.workspace(spark, "scoring_sequences_refit" if refit else "scoring_sequences", dataset_key(tables_dir))
    if refit:
        dictionary = store.write_table(encoding.fit_dictionary(bids), os.path.join(out, "dictionary"), partitions=1)
    else:
        dictionary = saved_dictionary(spark, tables_dir)
    seqs = sequences.scoring_sequences(bids, test, dictionary, max_len, encoding.dictionary_sizes(dictionary))
    return store.write_table(seqs, os.path.join(out, "sequences"))


SCORING_IDS = "SELECT DISTINCT bidder_id FROM test_roster"
SCORING_SEQUENCES_SQL = sequences_sql(SCORING_IDS, TRAINING_DICTIONARY_SQL, False, True)


def scoring_sequences_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring sequences with codes refitted on all bids."""
    return scoring_sequences(spark, tables_dir, refit=True)


SCORING_SEQUENCES_REFIT_SQL = sequences_sql(SCORING_IDS, dictionary_sql("bids"), False, True)


def sequence_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled sequences unpacked to one row per bidder and step."""
    built = build_labelled_set(read_bids(spark, tables_dir), read_train_roster(spark, tables_dir))
    return sequences.sequence_steps(built.sequences)


SEQUENCE_STEPS_SQL = f"""
WITH s AS ({LABELLED_SEQUENCES_SQL}),
e AS (SELECT bidder_id, seq_len, label, unnest(seq) AS v, generate_subscripts(seq, 1) - 1 AS step FROM s)
SELECT bidder_id, CAST(step AS INTEGER) AS step, step >= seq_len AS is_padding, label,
       v[1] AS time, v[2] AS time_diff, v[3] AS device, v[4] AS country, v[5] AS auction,
       v[6] AS merchandise, v[7] AS same_auction_flag, v[8] AS same_device_flag
FROM e
"""


def flat_sequence_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled sequences flattened step-major to ``max_len * 8`` values."""
    built = build_labelled_set(read_bids(spark, tables_dir), read_train_roster(spark, tables_dir))
    return built.sequences.select("bidder_id", "label", flatten_steps(F.col("seq")).alias("features"))


FLAT_SEQUENCE_VECTORS_SQL = f"""
SELECT bidder_id, label, flatten(seq) AS features FROM ({LABELLED_SEQUENCES_SQL})
"""
