"""One job per operator over a folder of text tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidseq.llm import backoff, bpe, decontaminate, fertility, language, packing, records, resampling, ring, simhash, style_tree, toxicity
from bidseq.llm.tokens import default_tokenizer
from bidseq.sources.store import checkpoint_dir
from bidseq.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
#: Vocabularies for quality rules and the half widths of their bands. The first was made for English and also finds
#: passages in other languages odd, which are no fault, so its bands are wider.
RANK_VOCABULARIES = {"byte_bpe_50k.tiktoken": 4.0, "byte_bpe_multi_50k.tiktoken": 2.0}


def fold(folds: int) -> Column:
    """A document's fold by the checksum of its id as text; learning leaves one fold out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return style_tree.extract(read_table(spark, tables_dir, "pages"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; fold 2 of 4 is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    found = language.identify(docs, language.learn(docs.where(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; labels of fold 0 of 5 are held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.learn(docs, read_table(spark, tables_dir, "labels").where(fold(5) != 0))
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"), toxicity.toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts, tokeniser measures and verdict of every document."""
    return fertility.judge(read_table(spark, tables_dir, "documents"), {default_tokenizer(name): width for name, width in RANK_VOCABULARIES.items()})


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stupid-backoff score of every document under trigram counts of all documents."""
    return backoff.score(read_table(spark, tables_dir, "documents"), default_tokenizer(WORD_VOCABULARY))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records and list what the files hold, per document."""
    folder = os.path.join(checkpoint_dir(spark), "token-records")
    files = records.write_records(read_table(spark, tables_dir, "documents"), folder, default_tokenizer(WORD_VOCABULARY))
    ids = F.length("tokens") / 4
    return records.read_records(spark, files).select(
        "doc_id", "start", ids.cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return describe_pieces(packing.pack(read_table(spark, tables_dir, "documents"), default_tokenizer(WORD_VOCABULARY)))


def describe_pieces(pieces: DataFrame) -> DataFrame:
    """Packed pieces with their tokens' checksum in place of the tokens."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with shard counts at most one apart."""
    dealt = ring.deal_to_shards(read_table(spark, tables_dir, "documents"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, exactly or edited."""
    return decontaminate.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts, with every document's weight."""
    return resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def recoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = bpe.recode(read_table(spark, tables_dir, "documents"), default_tokenizer(WORD_VOCABULARY))
    return coded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
