"""Readers for the Parquet tables of a bid-log dataset directory.

A dataset directory holds one Parquet file or folder per table, named
``<table>.parquet``. Readers return lazy DataFrames, so column pruning and
filters placed later reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bids")


def read_train_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "train_roster")


def read_test_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "test_roster")


def read_score_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_log")
