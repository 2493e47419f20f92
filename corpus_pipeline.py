"""From raw documents to packed training sequences, one filter after another.

Every stage works on what the one before kept and writes its result, so a run
that stops can be followed up stage by stage. ``run`` applies all of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidseq.llm import decontaminate, fertility, packing, simhash, toxicity
from bidseq.llm.jobs import RANK_VOCABULARIES, WORD_VOCABULARY
from bidseq.llm.tokens import default_tokenizer
from bidseq.sources.store import checkpoint_dir, workspace, write_table
from bidseq.sources.tables import read_table

TOXIC_FROM = 0.5


def _numbered(docs: DataFrame) -> DataFrame:
    """``row, doc``: the documents stored under a number of their own, as ids can be null, repeated or shared by different texts."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("doc"))
    return write_table(rows, workspace(docs.sparkSession, "numbered-documents"))


def _by_row(numbered: DataFrame) -> DataFrame:
    """The documents under their row numbers, for operators that report what they find by ``doc_id``."""
    return numbered.select(F.col("row").alias("doc_id"), "doc.text", "doc.lang")


def _without(numbered: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents less the rows whose numbers are the ``doc_id`` of ``rejected``."""
    return numbered.join(rejected.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the toxicity model, learned from the labelled ones among them, doesn't reject."""
    model = toxicity.learn(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity(model) < TOXIC_FROM)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that pass the word and tokeniser rules."""
    rows = _numbered(docs)
    judged = fertility.judge(_by_row(rows), {default_tokenizer(name): width for name, width in RANK_VOCABULARIES.items()})
    return _without(rows, judged.where(~F.col("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest id."""
    rows = _numbered(docs)
    groups = simhash.near_duplicates(_by_row(rows)).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = rows.select("row", "doc.doc_id").join(groups, "row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    rows = _numbered(docs)
    return _without(rows, decontaminate.find_leaks(_by_row(rows), read_table(spark, tables_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token sequences to train on, one row per piece of a document."""
    return packing.pack(docs, default_tokenizer(WORD_VOCABULARY)).withColumn("ids_crc32", F.crc32("tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each is written to a folder of this run and read again."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
