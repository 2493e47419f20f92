"""Array expressions for sequences: padding, flattening, reshaping, interpolation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_steps(steps: Column, max_len: int, width: int) -> Column:
    """Right-pad an array of steps with all-zero steps up to ``max_len``."""
    zero_step = F.array_repeat(F.lit(0.0), width)
    missing = F.greatest(F.lit(max_len) - F.size(steps), F.lit(0))
    return F.concat(steps, F.array_repeat(zero_step, missing))


def flatten_steps(seq: Column) -> Column:
    """Step-major flat vector: step 0's features, then step 1's, and so on."""
    return F.flatten(seq)


def unflatten(flat: Column, width: int) -> Column:
    """Cut a flat vector into consecutive groups of ``width`` values."""
    n_steps = F.floor(F.size(flat) / F.lit(width)).cast("int")
    return F.when(
        n_steps > 0,
        F.transform(
            F.sequence(F.lit(0), n_steps - 1),
            lambda i: F.slice(flat, i * F.lit(width) + 1, F.lit(width)),
        ),
    ).otherwise(F.array().cast("array<array<double>>"))


def interpolate(a: Column, b: Column, u: Column) -> Column:
    """``a + u * (b - a)`` element by element, one ``u`` for the whole array."""
    return F.zip_with(a, b, lambda x, y: x + u * (y - x))
