"""Read delivered CSV files under a declared schema, never inferring types.

Columns bind by each file's own header, not by position, so files may order
their columns differently. Extra columns are dropped; a missing declared column
is an error. In text columns the null tokens below become null; other text is
kept byte for byte. A row goes to the quarantine if a value does not parse as its
declared type, if a required value is missing, or if it has fewer or more fields
than its file's header. An empty cell is a missing value in every column.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text read as a missing value, as common CSV readers treat it.
NULL_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan"]


@dataclass
class Ingested:
    rows: DataFrame
    quarantine: DataFrame


#: Files whose headers are looked up at the same time.
HEADERS_AT_ONCE = 8


def _literal_path(uri: str) -> str:
    """A file's reported address as a path to read: decoded, without patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


def _headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files at ``path`` by their header line; only the start of each file is read, however large it is."""
    paths = [_literal_path(uri) for uri in sorted(spark.read.text(path).inputFiles())]
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        lines = list(pool.map(lambda file: spark.read.text(file).first(), paths))
    files: dict[str, list[str]] = {}
    for file, line in zip(paths, lines):
        if line is not None:  # an empty file has no header
            files.setdefault(line["value"], []).append(file)
    return files


def _read_alike(spark: SparkSession, files: list[str], schema: T.StructType, multi_line: bool) -> DataFrame:
    """The declared columns as text, and ``_malformed`` for rows of another length, of files with one header."""
    # Without column pruning Spark compares every row with the whole header.
    options = {"header": True, "multiLine": multi_line, "columnPruning": False, "columnNameOfCorruptRecord": "_malformed"}
    options |= {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    names = spark.read.options(**options).csv(files[0]).columns
    missing = [f.name for f in schema.fields if f.name not in names]
    if missing:
        raise ValueError(f"delivered files lack declared columns: {missing}")
    text = T.StructType([T.StructField(name, T.StringType()) for name in [*names, "_malformed"]])
    return spark.read.schema(text).options(**options).csv(files).select(*schema.names, "_malformed")


def read_delivered_csv(
    spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False, required: Sequence[str] = ()
) -> Ingested:
    """Typed rows and quarantined rows of the CSV files at ``path``.

    The quarantine keeps the text of every declared column plus ``reason``: the
    first column that failed to parse, or that is ``required`` and has no value,
    or ``malformed row``.
    """
    headers = _headers(spark, path)
    if not headers:
        raise ValueError(f"no delivered file has a header: {path}")
    raw = reduce(DataFrame.union, [_read_alike(spark, files, schema, multi_line) for files in headers.values()])
    typed = []
    failures = [F.when(F.col("_malformed").isNotNull(), F.lit("malformed row"))]
    for f in schema.fields:
        value = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            parsed = F.when(~value.isin(*NULL_TOKENS), value)
        else:
            parsed = value.try_cast(f.dataType)
            failures.append(F.when((value != "") & parsed.isNull(), F.lit(f.name)))
        if f.name in required:
            failures.append(F.when(parsed.isNull(), F.lit(f.name)))
        typed.append(parsed.alias(f.name))
    checked = raw.withColumn("reason", F.coalesce(*failures))
    return Ingested(checked.where("reason is null").select(*typed), checked.where("reason is not null").drop("_malformed"))
