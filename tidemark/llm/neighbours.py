"""Approximate nearest neighbours by a robust-pruned directed graph.

Distinct vectors are dealt to shards by hash. Each shard gets a graph: every
vector is searched for greedily in the graph so far, and of the vectors the
search proposes, those stay as neighbours that are not much closer to a nearer
neighbour than to the vector itself. That keeps a few diverse edges, over
which a beam search reaches the surroundings of any query in few steps.
Queries search every shard, in blocks, and the nearest over all shards win.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.work import settle
from tidemark.sources.tables import read_table

K = 10
EVERY = 100
# Vectors per shard, and queries searched in one task.
SHARD = 10_000
BLOCK = 20_000
DEGREE, BEAM, SLACK = 24, 40, 1.2
SEARCH_BEAM = 128
BATCH = 512


def _distances(vectors: np.ndarray, norms: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distances, less the query's norm, of each query to its own ids."""
    return norms[ids] - 2 * np.matmul(vectors[ids], queries[:, :, None])[:, :, 0]


def beam_search(vectors: np.ndarray, norms: np.ndarray, graph: np.ndarray, queries: np.ndarray, start: int,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors that a walk from ``start`` finds for each
    query, nearest first, and their distances; -1 fills up short results.
    All queries take a step at a time together."""
    n = len(queries)
    rows = np.arange(n)[:, None]
    ids, far = np.full((n, beam), -1), np.full((n, beam), np.inf, np.float32)
    ids[:, 0] = start
    far[:, :1] = _distances(vectors, norms, ids[:, :1], queries)
    open_ = np.zeros((n, beam), bool)
    open_[:, 0] = True
    seen = np.zeros((n, len(vectors) + 1), bool)  # the last column takes the -1s
    seen[:, [start, -1]] = True
    active = np.arange(n)
    while len(active):
        at = open_[active].argmax(1)  # the nearest not yet expanded
        open_[active, at] = False
        near = graph[ids[active, at]]
        new = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        away = np.where(new, _distances(vectors, norms, near, queries[active]), np.inf)
        all_far = np.concatenate([far[active], away], 1)
        best = np.argsort(all_far, 1, kind="stable")[:, :beam]
        mine = rows[:len(active)]
        far[active] = all_far[mine, best]
        ids[active] = np.concatenate([ids[active], near], 1)[mine, best]
        open_[active] = np.concatenate([open_[active], new], 1)[mine, best] & np.isfinite(far[active])
        active = active[open_[active].any(1)]
    return np.where(np.isfinite(far), ids, -1), far


def robust_prune(vectors: np.ndarray, points: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours of each point from its candidates
    ``near`` (-1: none): nearest first, each dropping those it is closer to than
    the point is, by the factor ``SLACK``."""
    own = vectors[points]
    valid = (near >= 0) & (near != points[:, None])
    away = np.where(valid, ((vectors[near] - own[:, None]) ** 2).sum(2), np.inf)
    order = np.argsort(away, 1)
    rows = np.arange(len(points))[:, None]
    near, away = near[rows, order], away[rows, order]
    found = vectors[near]
    norms = (found ** 2).sum(2)
    between = norms[:, :, None] + norms[:, None] - 2 * np.matmul(found, found.transpose(0, 2, 1))
    alive = np.isfinite(away)
    out, count = np.full((len(points), DEGREE), -1), np.zeros(len(points), np.int64)
    for i in range(near.shape[1]):
        chosen = np.flatnonzero(alive[:, i] & (count < DEGREE))
        out[chosen, count[chosen]] = near[chosen, i]
        count[chosen] += 1
        alive[chosen] &= SLACK ** 2 * between[chosen, i] > away[chosen]
    return out


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Neighbour ids of every vector, -1 for none, and where searches start."""
    n = len(vectors)
    norms = (vectors ** 2).sum(1)
    start = int(np.argmin(((vectors - vectors.mean(0)) ** 2).sum(1)))
    graph = np.full((n + 1, DEGREE), -1)
    order = np.random.default_rng(0).permutation(n)
    order = np.r_[start, order[order != start]]
    done = 1
    while done < n:
        points = order[done:done + min(BATCH, done)]
        done += len(points)
        near, _ = beam_search(vectors, norms, graph, vectors[points], start, BEAM)
        graph[points] = robust_prune(vectors, points, near)
        # Each neighbour learns of the new points; nearest first, then pruned again.
        back, to = np.repeat(points, DEGREE), graph[points].ravel()
        back, to = back[to >= 0], to[to >= 0]
        away = ((vectors[back] - vectors[to]) ** 2).sum(1)
        by = np.lexsort((away, to))
        back, to = back[by], to[by]
        hubs, first, counts = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, counts)
        room = place < DEGREE
        more = np.full((len(hubs), DEGREE), -1)
        more[np.repeat(np.arange(len(hubs)), counts)[room], place[room]] = back[room]
        both = np.concatenate([graph[hubs], more], 1)
        both = np.take_along_axis(both, np.argsort(both < 0, 1, kind="stable"), 1)
        full = (both >= 0).sum(1) > DEGREE
        graph[hubs[~full]] = both[~full, :DEGREE]
        if full.any():
            graph[hubs[full]] = robust_prune(vectors, hubs[full], both[full])
    return graph, start


def _index(group: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(group["embedding"]).astype(np.float32)
    graph, start = build_graph(vectors)
    return pd.DataFrame({"shard": group["shard"].iloc[:1], "width": vectors.shape[1], "start": start,
                         "vectors": [vectors.tobytes()], "graph": [graph.astype(np.int32).tobytes()],
                         "members": [list(group["members"])]})


def _search(k: int):
    def found(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        out = []
        for shard in index.itertuples():
            vectors = np.frombuffer(shard.vectors, np.float32).reshape(-1, shard.width)
            graph = np.frombuffer(shard.graph, np.int32).reshape(-1, DEGREE)
            norms = (vectors ** 2).sum(1)
            for at in range(0, len(queries), BATCH):
                part = queries.iloc[at:at + BATCH]
                wanted = np.stack(part["embedding"]).astype(np.float32)
                near, _ = beam_search(vectors, norms, graph, wanted, shard.start, max(SEARCH_BEAM, 2 * k))
                away = np.sqrt(((vectors[near].astype(np.float64) - wanted[:, None].astype(np.float64)) ** 2).sum(2))
                for query, ids, scores in zip(part["query_id"], near, np.where(near < 0, np.inf, away)):
                    best = np.argsort(scores, kind="stable")[:2 * k + 1]
                    pairs = sorted((scores[i], int(m)) for i in best if ids[i] >= 0 for m in shard.members[ids[i]]
                                   if m != query)[:k]
                    out += [(query, vec, score) for score, vec in pairs]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])
    return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = K, shard_size: int = SHARD) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows of
    ``vectors(vec_id, embedding)`` found for each row of ``queries``, itself
    excepted, by Euclidean distance; ties go to the smaller id.

    Rows whose id or vector is null, whose vector is all zero or has a null or
    non-finite component, take no part; vectors are compared with those of the
    same length. Equal vectors are indexed once with their ``k + 1`` smallest
    ids, which are all that can be among the ``k`` nearest. Repeated rows count once.
    """
    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding")).where(
            F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite
            & F.exists("embedding", lambda x: x != 0)).distinct()

    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = settle(usable(vectors).select("*", place.alias("place")).where(F.col("place") <= k + 1).groupBy(
        "embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("members")), "points")
    shards = points.count() // shard_size + 1
    shard = F.concat_ws("/", F.size("embedding"), F.pmod(F.xxhash64("embedding"), F.lit(shards)))
    index = settle(points.select(shard.alias("shard"), "embedding", "members").groupBy("shard").applyInPandas(
        _index, "shard string, width int, start int, vectors binary, graph binary, members array<array<long>>"), "graphs")
    asked = settle(usable(queries).dropDuplicates(["vec_id"]).withColumnRenamed("vec_id", "query_id"), "queries")
    blocks = asked.count() // BLOCK + 1
    sent = asked.select("*", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"), F.explode(
        F.sequence(F.lit(0), F.lit(shards - 1))).alias("n")).select(
        "query_id", "embedding", "block", F.concat_ws("/", F.size("embedding"), "n").alias("shard"))
    copies = index.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1))).alias("block"))
    found = sent.groupBy("shard", "block").cogroup(copies.groupBy("shard", "block")).applyInPandas(
        _search(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    table = read_table(spark, root, "embeddings")
    return nearest(table, table.where(F.col("vec_id") % EVERY == 0))
