"""Column expressions for categorical bid values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidseq.schema import MISSING_CATEGORY, MISSING_COUNTRY


def normalized(column: str) -> Column:
    """The value a categorical column takes before encoding.

    A missing country is imputed as 'unknown'; other missing categories
    stringify as 'nan'. Present values are kept exactly as stored.
    """
    fill = MISSING_COUNTRY if column == "country" else MISSING_CATEGORY
    return F.coalesce(F.col(column).cast("string"), F.lit(fill))


def normalize_categories(df, columns):
    """Replace each of ``columns`` by :func:`normalized` in place."""
    for c in columns:
        df = df.withColumn(c, normalized(c))
    return df
