"""Training-set preparation: split, scale, find neighbours and oversample.

Randomness comes from hashing a seed with row keys, so the same seed and rows
give the same result in any partitioning or row order.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidseq.functions.arrays import interpolate
from bidseq.models.blocks import Block, Padding, dense, pack
from bidseq.operators.indexing import index_within
from bidseq.schema import DEFAULT_MAX_LEN, FEATURES
from bidseq.sources.store import workspace, write_table

DEFAULT_SEED = 42
KNN_BLOCK_ROWS = 2048
#: Synthetic bots that one task makes, if the vectors come to it.
SYNTHETIC_ROWS = 1024


def seeded_hash(seed: int, *cols) -> F.Column:
    """A hex digest of the seed and the given columns; the split's random key."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols]))


def unit_uniform(seed: int, salt: str, col: F.Column) -> F.Column:
    """A deterministic draw in [0, 1) from a seed, a salt and a key column."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), col)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def split_quotas(counts: dict[float, int], test_size: float) -> dict[float, int]:
    """Test bidders per label: ceil(test_size * n) shared by largest remainder.

    Equal remainders go to the larger label first (bots before humans).
    """
    n = sum(counts.values())
    total = math.ceil(test_size * n - 1e-9)
    base = {c: (total * k) // n for c, k in counts.items()}
    rema = {c: (total * k) % n for c, k in counts.items()}
    left = total - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rema[c], -c))[:left]:
        base[c] += 1
    return base


def stratified_split(
    labelled: DataFrame, test_size: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """``(bidder_id, label, split)`` with exact per-class test quotas.

    Only the per-label counts (one row per class) reach the driver. Within a
    label, bidders are ranked by a seeded hash; the first quota are 'test'.
    """
    keyed = labelled.select("bidder_id", "label")
    counts = {r["label"]: r["n"] for r in keyed.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return keyed.withColumn("split", F.lit(None).cast("string"))
    quotas = split_quotas(counts, test_size)
    ranked = index_within(
        keyed.withColumn("_h", seeded_hash(seed, "bidder_id")), ["label"], ["_h", "bidder_id"], "_rank"
    )
    quota = F.lit(0)
    for label, q in quotas.items():
        quota = F.when(F.col("label") == F.lit(label), F.lit(q)).otherwise(quota)
    return ranked.select(
        "bidder_id",
        "label",
        F.when(F.col("_rank") < quota, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def _real_steps() -> F.Column:
    """The steps of a sequence before its padding."""
    return F.slice("seq", F.lit(1), F.greatest(F.col("seq_len"), F.lit(0)))


def fit_scaler(sequences: DataFrame, include_padding: bool = True, max_len: int | None = None) -> DataFrame:
    """Per-feature mean and population std over sequence steps; std 0 becomes 1.

    Only real steps (below ``seq_len``) are read. Padding steps are zeros,
    so with ``include_padding`` they join the statistics in closed form: a
    block of z zeros merged into (m, mean, var) gives mean' = m*mean/N and
    var' = (m*var + mean^2*m*z/N)/N with N = m + z.

    Each sequence adds up its own steps in their order. Sums over sequences are over decimals,
    which come out the same in any order: first the means, then the squares of deviations,
    each taken relative to the feature's range.
    """
    real, width = _real_steps(), range(len(FEATURES))

    def cells(i: int) -> F.Column:
        return F.transform(real, lambda step: step[i])

    def total_of(values: F.Column) -> F.Column:
        return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)

    length = F.size(F.col("seq")) if max_len is None else F.lit(max_len)
    first = sequences.agg(
        F.coalesce(F.sum(F.size(real)), F.lit(0)).alias("m"),
        F.coalesce(F.sum(length), F.lit(0)).alias("n"),
        *[F.sum(total_of(cells(i)).cast("decimal(38,10)")).alias(f"sum{i}") for i in width],
        *[(F.max(F.array_max(cells(i))) - F.min(F.array_min(cells(i)))).alias(f"range{i}") for i in width],
    ).first()
    m = first["m"]
    means = [float(first[f"sum{i}"] / m) if m else 0.0 for i in width]
    ranges = [first[f"range{i}"] or 1.0 for i in width]

    def squares_of(i: int) -> F.Column:
        off = F.transform(cells(i), lambda x: (x - means[i]) / ranges[i])
        return total_of(F.transform(off, lambda d: d * d))

    squares = sequences.agg(*[F.sum(squares_of(i).cast("decimal(38,20)")) for i in width]).first()
    n = first["n"] if include_padding else m
    rows = []
    for i, name in enumerate(FEATURES):
        mean = means[i] * m / n if n else 0.0
        total = float(squares[i] or 0) * ranges[i] ** 2 + (means[i] ** 2 * m * (n - m) / n if n else 0.0)
        rows.append((name, i + 1, mean, math.sqrt(total / n) if n and total > 0 else 1.0))
    return sequences.sparkSession.createDataFrame(rows, "feature string, position int, mean double, std double").coalesce(1)


def scaler_arrays(scaler: DataFrame) -> tuple[list[float], list[float]]:
    """The fitted means and stds in feature order; eight rows reach the driver."""
    rows = sorted(scaler.collect(), key=lambda r: r["position"])
    return [float(r["mean"]) for r in rows], [float(r["std"]) for r in rows]


def apply_scaler(sequences: DataFrame, means: list[float], stds: list[float]) -> DataFrame:
    """``(x - mean_f) / std_f`` on every cell of every step, padding included.

    Steps from ``seq_len`` on are zeros, which all scale alike: that step is worked out once.
    """
    scaled = _scaled_steps(means, stds)
    padding = F.array(*map(F.lit, scaled_padding(means, stds).step))
    return sequences.withColumn("seq", F.concat(scaled, F.array_repeat(padding, F.size("seq") - F.size(scaled))))


def _scaled_steps(means: list[float], stds: list[float]) -> F.Column:
    return F.transform(_real_steps(), lambda step: F.array(*[(step[i] - m) / s for i, (m, s) in enumerate(zip(means, stds))]))


def scaled_padding(means: list[float], stds: list[float], max_len: int = DEFAULT_MAX_LEN) -> Padding:
    """What :func:`scaled_vector` leaves out: the zero steps after a sequence, scaled."""
    return Padding(tuple((0.0 - m) / s for m, s in zip(means, stds)), max_len * len(means))


def scaled_vector(means: list[float], stds: list[float]) -> F.Column:
    """The flat vector of a sequence's real steps, standardised as by :func:`apply_scaler`."""
    return F.flatten(_scaled_steps(means, stds))


def scaled_value_check(sequences: DataFrame) -> DataFrame:
    """Overall mean and population std of all scaled cells: about 0 and 1."""
    cells = sequences.select(F.explode(F.flatten("seq")).alias("x"))
    return cells.agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"))


def _squares(queries: np.ndarray, refs: np.ndarray) -> np.ndarray:
    """Squared distances by matrix products: fast but rounded."""
    return (queries**2).sum(axis=1)[:, None] + (refs**2).sum(axis=1) - 2 * queries @ refs.T


def _ranked(ids: np.ndarray, queries: np.ndarray, ref_ids: np.ndarray, refs: np.ndarray, squares: np.ndarray, k: int) -> pd.DataFrame:
    """Per query its ``k`` nearest refs other than itself.

    Rounded squares choose the nearest refs and all that may tie with them, with a slack
    that covers the rounding; exact distances of these few settle the order.
    """
    out_id, out_rank, out_nb, out_d = [], [], [], []
    slack = 1e-9 * ((queries**2).sum(axis=1) + (refs**2).sum(axis=1).max())
    for qid, qv, row, more in zip(ids, queries, squares, slack):
        near = np.flatnonzero(row <= np.partition(row, k)[k] + more) if len(row) > k + 1 else np.arange(len(row))
        near = near[ref_ids[near] != qid]  # the point itself may be one
        dd, ii = np.sqrt(((refs[near] - qv) ** 2).sum(axis=1)), ref_ids[near]
        order = np.lexsort((ii, dd))[:k]
        out_id += [qid] * len(order)
        out_rank += list(range(1, len(order) + 1))
        out_nb += list(ii[order])
        out_d += list(dd[order])
    # As objects: without rows pandas would take the ids for floats, which Spark can't turn into strings.
    found, neighbours = pd.Series(out_id, dtype=object), pd.Series(out_nb, dtype=object)
    return pd.DataFrame({"id": found, "rank": out_rank, "neighbour_id": neighbours, "distance": out_d})


NEIGHBOURS = "id string, rank int, neighbour_id string, distance double"


def _block_knn(k: int):
    def run(key, pdf: pd.DataFrame) -> pd.DataFrame:
        sides = [pdf[pdf["_role"] == role] for role in "qr"]
        if not all(map(len, sides)):
            return pd.DataFrame({"id": [], "rank": [], "neighbour_id": [], "distance": []}, dtype=object)
        (qid, qs), (rid, rv) = ((side["id"].to_numpy(), np.stack(side["vec"].to_numpy()).astype(np.float64)) for side in sides)
        parts = np.array_split(np.arange(len(qs)), math.ceil(len(qs) / 256))
        return pd.concat([_ranked(qid[p], qs[p], rid, rv, _squares(qs[p], rv), k) for p in parts])

    return run


def _pack_block(padding: Padding | None):
    """All points of a block as one row."""

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        packed = pack(dense(rows["vec"].chunk(0), padding), np.arange(len(rows)))
        order = Block(pa.scalar(packed)).values[0].astype(int)
        return pa.table({"_block": pa.array([key[0].as_py()], pa.int32()), "ids": [rows["id"].take(order).to_pylist()], "vecs": [packed]})

    return run


def _pair_knn(k: int):
    """The nearest of one block for each point of the other, both ways, or within a single block."""

    def run(key: tuple, blocks: pa.Table) -> pa.Table:
        low, high = (side.as_py() for side in key)
        sides = {b: (np.array(i, object), Block(v).matrix()) for b, i, v in zip(blocks["_block"].to_pylist(), blocks["ids"].to_pylist(), blocks["vecs"])}
        found = []
        if low in sides and high in sides:  # a block without points has no row
            squares = _squares(sides[low][1], sides[high][1])
            found.append(_ranked(*sides[low], *sides[high], squares, k))
            if low != high:
                found.append(_ranked(*sides[high], *sides[low], squares.T.copy(), k))
        schema = pa.schema([("id", pa.string()), ("rank", pa.int32()), ("neighbour_id", pa.string()), ("distance", pa.float64())])
        return pa.Table.from_pandas(pd.concat(found), schema, preserve_index=False) if found else schema.empty_table()

    return run


def nearest_neighbours(
    points: DataFrame, k: int, block_rows: int = KNN_BLOCK_ROWS, padding: Padding | None = None
) -> DataFrame:
    """Exact k nearest other points by Euclidean distance; ties by neighbour id.

    ``points`` is ``(id string, vec array<double>)``; vectors may leave out their ``padding``. Points are hashed into
    B blocks of about ``block_rows``, each packed into one row; every pair of
    blocks becomes one group, where NumPy compares the two both ways and keeps k
    per point. No pair table is ever materialised: a final window keeps the best k
    of the B x k candidates per point. Each packed block is shipped B times, and a
    task holds two of them, however many points there are.
    """
    n = points.count()
    blocks = max(1, math.ceil(n / block_rows))
    b = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    packed = points.select("id", "vec", b.alias("_block")).groupBy("_block").applyInArrow(
        _pack_block(padding), "_block int, ids array<string>, vecs binary"
    )
    other = packed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = other.withColumns({"_low": F.least("_block", "_other"), "_high": F.greatest("_block", "_other")})
    return _best(pairs.groupBy("_low", "_high").applyInArrow(_pair_knn(k), NEIGHBOURS), k)


def _closest(queries: DataFrame, refs: DataFrame, group: list[str], k: int) -> DataFrame:
    """The ``k`` nearest of the refs that share a group with each query."""
    return _best(queries.unionByName(refs).groupBy(*group).applyInPandas(_block_knn(k), NEIGHBOURS), k)


def _best(cands: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("id").orderBy("distance", "neighbour_id")
    return (
        cands.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(F.col("id").alias("bidder_id"), F.col("rank").cast("int").alias("rank"), "neighbour_id", "distance")
    )


def smote(
    train: DataFrame,
    k: int = 5,
    seed: int = DEFAULT_SEED,
    block_rows: int = KNN_BLOCK_ROWS,
    approximate: bool = False,
    padding: Padding | None = None,
) -> DataFrame:
    """Add synthetic bots until bots equal humans, interpolating near bots.

    Neighbours are exact; with ``approximate`` they come from
    :func:`approx_neighbours`, for minorities too large to compare in full.

    ``train`` is ``(bidder_id, label, features array<double>)``; features may leave
    out their ``padding``, and those returned then do so too. Each synthetic
    row i draws a base bot x, one of x's k nearest bots y and u in [0, 1)
    from hashes of (seed, i), and equals ``x + u * (y - x)``.
    """
    bots = train.where(F.col("label") == 1.0)
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_bots, n_humans = counts.get(1.0, 0), counts.get(0.0, 0)
    if n_bots <= k:
        raise ValueError(f"SMOTE needs more than k={k} minority rows, found {n_bots}")
    original = train.select(
        "bidder_id", "label", F.lit(False).alias("synthetic"), "features"
    )
    n_new = max(0, n_humans - n_bots)
    if n_new == 0:
        return original
    indexed = index_within(bots.select("bidder_id").withColumn("_g", F.lit(0)), ["_g"], ["bidder_id"], "_bi")
    points = bots.select(F.col("bidder_id").alias("id"), F.col("features").alias("vec"))
    if approximate:
        full = points if padding is None else points.withColumn("vec", padding.extend("vec"))
        knn = approx_neighbours(full, k, seed=seed)
    else:
        knn = nearest_neighbours(points, k, block_rows, padding)
    draws = bots.sparkSession.range(n_new).select(
        F.col("id").alias("_i"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("base"), F.col("id")), F.lit(n_bots)).cast("int").alias("_bi"),
        (F.pmod(F.xxhash64(F.lit(seed), F.lit("nb"), F.col("id")), F.lit(min(k, n_bots - 1))) + 1).cast("int").alias("rank"),
        unit_uniform(seed, "u", F.col("id")).alias("_u"),
    )
    # Pairs are chosen by id first; only then do vectors join them.
    pairs = draws.join(indexed.select("_bi", "bidder_id"), "_bi").join(
        knn.select("bidder_id", "rank", "neighbour_id"), ["bidder_id", "rank"]
    )
    # Pairs are small and would otherwise meet in a few tasks, which then make all bots.
    pairs = pairs.repartition(math.ceil(n_new / SYNTHETIC_ROWS))
    x, y = F.col("_x"), F.col("_y")
    if padding is not None:
        x, y = padding.extend(x, F.size(y)), padding.extend(y, F.size(x))
    ends = [bots.select(F.col("bidder_id").alias(i), F.col("features").alias(v)) for i, v in (("bidder_id", "_x"), ("neighbour_id", "_y"))]
    synth = pairs.join(ends[0], "bidder_id").join(ends[1], "neighbour_id").select(
        F.lit(None).cast("string").alias("bidder_id"),
        F.lit(1.0).alias("label"),
        F.lit(True).alias("synthetic"),
        interpolate(x, y, F.col("_u")).alias("features"),
    )
    return original.unionByName(synth)


def random_oversample(train: DataFrame, target: int = 500, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every train row once, plus copies of hash-picked bots up to ``target`` bots."""
    bots = train.where(F.col("label") == 1.0)
    n_bots = bots.count()
    original = train.withColumn("copy", F.lit(False))
    n_new = max(0, target - n_bots)
    if n_new == 0 or n_bots == 0:
        return original
    indexed = index_within(bots.withColumn("_g", F.lit(0)), ["_g"], ["bidder_id"], "_bi").drop("_g")
    draws = bots.sparkSession.range(n_new).select(
        F.pmod(F.xxhash64(F.lit(seed), F.lit("copy"), F.col("id")), F.lit(n_bots)).cast("int").alias("_bi")
    )
    copies = draws.join(indexed, "_bi").drop("_bi").withColumn("copy", F.lit(True))
    return original.unionByName(copies.select(*original.columns))


def class_weights(split: DataFrame) -> DataFrame:
    """Train-split counts per label; bots weighted by humans per bot."""
    counts = split.where(F.col("split") == "train").groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    humans = counts.where(F.col("label") == 0.0).agg(F.max("count")).scalar()
    return counts.select(
        "label",
        "count",
        F.when(F.col("label") == 1.0, F.try_divide(humans.cast("double"), F.col("count").cast("double")))
        .otherwise(F.lit(1.0))
        .alias("weight"),
    )


#: Each point is compared with this many others at least, and with this many times the root of their number.
LEAST_REACH = 2048
REACH_PER_ROOT = 40
#: Cells that together hold as many points as one point is compared with.
CELLS_PER_REACH = 16
#: Sampled vectors per cell, and values of all of them at most, that the cells are fitted on.
SAMPLE_PER_CELL = 64
SAMPLE_VALUES = 8_000_000
CELL_ROUNDS = 5


def cell_centres(points: DataFrame, n: int, cells: int, seed: int) -> np.ndarray:
    """At most ``cells`` k-means centres, fitted on a seeded sample of the ``n`` points."""
    dim = max(1, points.select(F.size("vec")).first()[0])
    share = min(SAMPLE_PER_CELL * cells, SAMPLE_VALUES // dim) / n
    drawn = points.select("id", "vec", unit_uniform(seed, "cells", F.col("id")).alias("_u")).where(F.col("_u") < share)
    vectors = drawn.orderBy("_u", "id").select("vec").toArrow().column("vec").combine_chunks()
    sample = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    centres = sample[:cells].copy()
    for _ in range(CELL_ROUNDS):
        cell = ((centres**2).sum(axis=1) - 2 * sample @ centres.T).argmin(axis=1)
        for c in np.unique(cell):
            centres[c] = sample[cell == c].mean(axis=0)
    return centres


def approx_neighbours(
    points: DataFrame,
    k: int,
    reach: int | None = None,
    seed: int = DEFAULT_SEED,
    block_rows: int = KNN_BLOCK_ROWS,
) -> DataFrame:
    """Approximate k nearest other points: exact search in the nearest cells.

    The space is cut into k-means cells. Each point is compared with all points of
    the cells nearest to it, as many cells as hold ``reach`` points. By default that
    grows with the root of the number of points, so neighbours are still found among
    many. Up to ``reach`` points are compared in full. Cells and the points that look
    into them are split into blocks of about ``block_rows``, so no task grows with a
    crowded cell. Every point gets ``k`` neighbours, or all others if there are fewer.
    """
    n = points.count()
    reach = max(k + 1, reach or max(LEAST_REACH, math.ceil(REACH_PER_ROOT * math.sqrt(n))))
    if n <= reach:
        return nearest_neighbours(points, k, block_rows)
    centres = cell_centres(points, n, math.ceil(CELLS_PER_REACH * n / reach), seed)

    @F.pandas_udf("array<int>")
    def by_distance(v: pd.Series) -> pd.Series:
        # One point at a time: the order of cells must not depend on the batch.
        return pd.Series([((centres - x) ** 2).sum(axis=1).argsort(kind="stable").astype(np.int32) for x in v], dtype=object)

    # Written once: the cells are counted before the search reads them again.
    cells = points.select("id", "vec", by_distance("vec").alias("_cells"))
    cells = write_table(cells, workspace(points.sparkSession, "neighbour-cells"))

    def counts(rows: DataFrame, cell: F.Column) -> np.ndarray:
        found = np.zeros(len(centres), np.int64)
        for row in rows.groupBy(cell.alias("cell")).count().collect():
            found[row["cell"]] = row["count"]
        return found

    held = counts(cells, F.col("_cells")[0])

    @F.pandas_udf("array<int>")
    def enough(ordered: pd.Series) -> pd.Series:
        return pd.Series([c[: np.searchsorted(held[c].cumsum(), reach) + 1] for c in ordered], dtype=object)

    near = cells.select("id", "vec", F.explode(enough("_cells")).alias("_cell"))
    ref_blocks, query_blocks = (
        F.lit([max(1, math.ceil(c / block_rows)) for c in count.tolist()]) for count in (held, counts(near, F.col("_cell")))
    )

    def placed(rows: DataFrame, own: str, own_blocks: F.Column, other: str, other_blocks: F.Column, role: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), own_blocks[F.col("_cell")]).cast("int")
        others = F.explode(F.sequence(F.lit(0), other_blocks[F.col("_cell")] - 1))
        return rows.select("id", "vec", "_cell", block.alias(own), others.alias(other), F.lit(role).alias("_role"))

    queries = placed(near, "_qb", query_blocks, "_rb", ref_blocks, "q")
    homes = cells.select("id", "vec", F.col("_cells")[0].alias("_cell"))
    refs = placed(homes, "_rb", ref_blocks, "_qb", query_blocks, "r")
    return _closest(queries, refs, ["_cell", "_qb", "_rb"], k)
