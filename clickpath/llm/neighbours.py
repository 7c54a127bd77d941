"""Approximate nearest neighbours by counting collisions of single projections.

Vectors are scaled to length 1 and projected on ``PROJECTIONS`` random lines;
each projection is one sorted array.  A query looks at a window around its own
value in every array.  A vector found in at least ``COLLISIONS`` of the
windows is verified by its exact cosine.  While verified vectors of fewer than
``k`` other ids lie within the radius the windows stand for, the radius grows
(virtual rehashing: the arrays stay, the windows widen), up to the sphere's
diameter, where every vector is verified.  So no query ends with fewer
neighbours than there are, and copies of one vector are always found together.

Vectors are dealt into blocks and queries into tiles, and each pair of a block
and a tile is one bounded task with its own arrays; the best ``k`` of every
block meet in one ranking per query.

Defined results: vectors that are null, of length 0, or hold a null or
non-finite component take no part; only vectors with equally many components
are compared; an id never finds itself, and is found once if it repeats, by its
best score; ties go to the smaller id; an empty table gives no neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PROJECTIONS = 40
COLLISIONS = 22
# Half the width of a window for radius 1: what is that near falls into it with a
# probability of 0.79.
HALF_WIDTH = 1.25
FIRST_RADIUS, GROWTH = 0.1, 1.3
BLOCK, TILE = 8192, 2048


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, none null, not all zero."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0),
        F.lit(False),
    )


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int, seed: int = 7):
    """For each query the numbers and cosines of found vectors, at least its ``k`` nearest ``ids``."""
    repeated = len(np.unique(ids)) < len(ids)
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], PROJECTIONS))
    values = (vectors / lengths[:, None]) @ lines
    order = np.argsort(values, axis=0, kind="stable").T.copy()
    arrays = np.take_along_axis(values.T, order, axis=1)
    query_lengths = np.sqrt((queries * queries).sum(axis=1))
    centres = ((queries / query_lengths[:, None]) @ lines).T
    radii = FIRST_RADIUS * GROWTH ** np.arange(np.ceil(np.log(2 / FIRST_RADIUS) / np.log(GROWTH)))
    # Window edges of every array, radius and query.
    edges = [
        np.stack(
            [np.searchsorted(a, c - HALF_WIDTH * radii[:, None]) for a, c in zip(arrays, centres)]
        ),
        np.stack(
            [
                np.searchsorted(a, c + HALF_WIDTH * radii[:, None], "right")
                for a, c in zip(arrays, centres)
            ]
        ),
    ]
    found = []
    for query, direction in enumerate(queries):
        counts = np.zeros(len(vectors), np.int64)
        cosine = np.full(len(vectors), -np.inf)
        low, high = (side[:, :, query].tolist() for side in edges)
        seen = [(window[0], window[0]) for window in low]
        for at, radius in enumerate(radii):
            # A wider window only adds what lies on both sides of the last one.
            added = []
            for line, (first, last) in enumerate(seen):
                wider = low[line][at], high[line][at]
                added += [order[line, wider[0] : first], order[line, last : wider[1]]]
                seen[line] = wider
            counts += np.bincount(np.concatenate(added), minlength=len(vectors))
            near = np.flatnonzero((counts >= COLLISIONS) & (cosine == -np.inf))
            cosine[near] = (vectors[near] * direction).sum(axis=1)
            cosine[near] /= lengths[near] * query_lengths[query]
            # On the unit sphere a distance r is a cosine of 1 - r * r / 2.
            # One id more than k: the query's own may be among them.
            within = cosine >= 1 - radius * radius / 2
            if (len(np.unique(ids[within])) if repeated else np.count_nonzero(within)) > k:
                break
        else:
            near = np.flatnonzero(cosine == -np.inf)
            cosine[near] = (vectors[near] * direction).sum(axis=1)
            cosine[near] /= lengths[near] * query_lengths[query]
        near = np.flatnonzero(cosine > -np.inf)
        found.append((near, cosine[near]))
    return found


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest of ``vectors`` (``vec_id``, ``embedding``) for each row of ``is_query``.

    Returns ``query_id, rank, vec_id, score``.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>"),
        is_query.alias("is_query"),
    ).where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    count, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, tiles = max(1, -(-count // BLOCK)), max(1, -(-asked // TILE))
    spread = F.xxhash64("vec_id", "embedding")

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.select(
            "vec_id",
            "embedding",
            F.size("embedding").alias("components"),
            F.pmod(spread, F.lit(parts)).alias(own),
            F.explode(F.expr(f"sequence(0L, {others - 1}L)")).alias(other),
        )

    def search(base: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if base.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, query_ids = base["vec_id"].to_numpy(), asking["vec_id"].to_numpy()
        found = search_block(np.stack(base["embedding"]), ids, np.stack(asking["embedding"]), k)
        best = []
        for query_id, (near, cosine) in zip(query_ids, found, strict=True):
            other = ids[near] != query_id
            near, cosine = near[other], cosine[other]
            near_ids, first = np.unique(ids[near], return_index=True)
            if len(near_ids) < len(near):
                by_id = np.lexsort((-cosine, ids[near]))
                first = by_id[np.searchsorted(ids[near][by_id], near_ids)]
            top = np.lexsort((near_ids, -cosine[first]))[:k]
            best.append((np.full(len(top), query_id), near_ids[top], cosine[first][top]))
        columns = [np.concatenate(column) for column in zip(*best, strict=True)]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    keys = ["block", "tile", "components"]
    base = dealt(rows, "block", blocks, "tile", tiles)
    asking = dealt(rows.where("is_query"), "tile", tiles, "block", blocks)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        base.groupBy(keys)
        .cogroup(asking.groupBy(keys))
        .applyInPandas(search, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth id, among all embeddings."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 50 == 0)
