"""A catalogue of delivered tables: from CSV files to the folder that every job reads.

Deliveries are ingested as a whole. Each makes a new folder with one Parquet table
per name and the rows that could not be read, and becomes the catalogue's latest
only when all its tables are written. A stopped ingest is never seen, a rerun
replaces it, and jobs that still read an earlier delivery aren't disturbed.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

from bidseq.schema import BIDS_SCHEMA, TEST_ROSTER_SCHEMA, TRAIN_ROSTER_SCHEMA
from bidseq.sources import store
from bidseq.sources.csv_ingest import read_delivered_csv
from bidseq.sources.tables import table_path

#: Declared columns of each table and those that no row can do without.
TABLES = {
    "bids": (BIDS_SCHEMA, ["bid_id", "bidder_id", "time"]),
    "train_roster": (TRAIN_ROSTER_SCHEMA, ["bidder_id"]),
    "test_roster": (TEST_ROSTER_SCHEMA, ["bidder_id"]),
}


def ingest_delivery(spark: SparkSession, delivered: Mapping[str, str], catalogue: str) -> str:
    """Ingest CSV files, given by table name, and return the tables folder that they now form.

    Rows that don't fit their table's declaration are kept as text in
    ``quarantine/<name>.parquet`` of that folder and counted in the log.
    """
    unknown = set(delivered) - set(TABLES)
    if unknown:
        raise ValueError(f"no such tables: {sorted(unknown)}")
    folder = store.new_version(catalogue)
    for name, path in delivered.items():
        schema, required = TABLES[name]
        ingested = read_delivered_csv(spark, path, schema, required=required)
        ingested.rows.write.parquet(table_path(folder, name))
        quarantine = table_path(os.path.join(folder, "quarantine"), name)
        ingested.quarantine.write.parquet(quarantine)
        store.report("ingested %s: %s rows in quarantine", name, spark.read.parquet(quarantine).count())
    store.name_latest(spark, catalogue, folder)
    return folder


def latest_tables(spark: SparkSession, catalogue: str) -> str:
    """The tables folder of the newest complete delivery."""
    return store.latest_version(spark, catalogue)
