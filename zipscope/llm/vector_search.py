"""Exact top-k search by inner product with a pivot table.

A block of vectors has a table of their distances to a set of pivots. By the triangle inequality the
largest difference between two vectors' rows of such tables is a lower bound of their distance, and
with both lengths known it bounds their inner product from above. A query looks at candidates in
the order of that bound until no later one can enter its list, and in further blocks only at those
whose bound reaches the list.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipscope.llm.tables import stored

PIVOTS = 32
#: Vectors of a packed block, and queries that meet a block at once.
BLOCK, QUERIES = 2048, 32_768
#: Vectors, about, that one task searches for one group of queries, until there are SHARES such parts.
SHARE, SHARES = 16_384, 256
#: Tasks of a search at most.
TASKS = 2048


def grid_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, vector`` with each component as ``floor(scale * x)``; vectors null or holding null, NaN or infinity are left out."""
    x = F.col("embedding")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (rows.where(x.isNotNull() & F.coalesce(whole, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("vector")))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def _pack(batches: Iterable[pa.RecordBatch], width: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Up to ``limit`` vectors of equal ``block`` to a row: their ids, and their numbers in the narrowest type that holds them."""
    schema = pa.schema([("block", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())])

    def packed(block: int, rows: list) -> pa.RecordBatch:
        x = np.zeros((len(rows), width))
        for i, (_, v) in enumerate(rows):
            x[i, : len(v)] = v
        kind = next((t for t in (np.int16, np.int32) if np.abs(x).max() <= np.iinfo(t).max), np.float64)
        return pa.RecordBatch.from_pylist([{"block": block, "ids": np.array([r[0] for r in rows]).tobytes(), "vectors": x.astype(kind).tobytes()}], schema)

    block, rows = None, []
    for batch in batches:
        for here, i, v in zip(batch["block"].to_pylist(), batch["vec_id"].to_pylist(), batch["vector"]):
            if rows and (here != block or len(rows) == limit):
                yield packed(block, rows)
                rows = []
            block = here
            rows.append((i, v.values.to_numpy()))
    if rows:
        yield packed(block, rows)


def _unpack(ids: pa.Buffer, vectors: pa.Buffer, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    kind = {2: np.int16, 4: np.int32, 8: np.float64}[vectors.size // (len(ids) * width)]
    return ids, np.frombuffer(vectors, kind).reshape(-1, width).astype(float)


def best(query: int, x: np.ndarray, row: np.ndarray, ids: np.ndarray, vectors: np.ndarray, table: np.ndarray, lengths: np.ndarray, k: int, top: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ``k`` best ``(score, id)`` for one query among those in ``top`` and one block, whose ``table`` has a row for each pivot."""
    gap = np.abs(table - row[:, None]).max(0)
    bound = (x @ x + lengths - gap * gap) / 2
    bound += 1e-6 * (1 + np.abs(bound) + lengths)  # rounding must not hide a candidate
    least = top[-1][0] if len(top) == k else -np.inf
    # A full list rules out most candidates at once; one still to be filled starts with the most promising.
    order, at, step = (np.argsort(-bound), 0, 64) if least == -np.inf else (np.flatnonzero(bound >= least), 0, len(ids))
    while at < len(order) and bound[order[at]] >= least:
        part = order[at : at + step]
        part = part[ids[part] != query]
        scores = (vectors @ x)[part] if 4 * len(part) > len(ids) else vectors[part] @ x
        near = np.flatnonzero(scores >= least)
        if len(near) > k:
            near = near[scores[near] >= np.partition(scores[near], -k)[-k]]
        if len(near):
            top = sorted([*top, *((int(scores[i]), int(ids[part[i]])) for i in near)], key=lambda t: (-t[0], t[1]))[:k]
            least = top[-1][0] if len(top) == k else -np.inf
        at, step = at + step, step * 2
    return top


def _search(batches: Iterable[pa.RecordBatch], pivots: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """Each query's best matches in the blocks that its packed row meets one after another."""
    width, group, tops = pivots.shape[1], None, []

    def result() -> pa.RecordBatch:
        found = [(q, v, s) for q, top in zip(group[1].tolist(), tops) for s, v in top]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))], ["query_id", "vec_id", "score"])

    for batch in batches:
        for i in range(batch.num_rows):
            ids, vectors = _unpack(batch["ids"][i].as_buffer(), batch["vectors"][i].as_buffer(), width)
            here = batch["part"][i].as_py(), batch["share"][i].as_py()
            if group is None or here != group[0]:
                if group is not None:
                    yield result()
                queries, x = _unpack(batch["q_ids"][i].as_buffer(), batch["q_vectors"][i].as_buffer(), width)
                group, rows, tops = (here, queries.copy()), _distances(x, pivots), [[] for _ in queries]
            table, lengths = np.ascontiguousarray(_distances(vectors, pivots).T), (vectors * vectors).sum(1)
            tops = [best(q, y, r, ids, vectors, table, lengths, k, top) for q, y, r, top in zip(group[1].tolist(), x, rows, tops)]
    if group is not None:
        yield result()


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` largest inner products among all vectors but its own.

    Both tables hold ``vec_id`` and ``vector``, whole numbers as doubles whose products stay below 2**53.
    Equal scores go to the smaller id; with fewer candidates all are returned. Shorter vectors count
    as filled up with zeros. Ids are taken as unique; rows without an id are left out.
    """
    vectors, queries = (t.where("vec_id IS NOT NULL") for t in (stored(vectors, "vectors"), queries))
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.zeros((max(1, len(chosen)), width))
    for i, row in enumerate(chosen):
        pivots[i, : len(row.vector)] = row.vector
    packed = "block int, ids binary, vectors binary"
    groups, shares = -(-queries.count() // QUERIES) or 1, min(SHARES, -(-vectors.count() // SHARE)) or 1
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).repartition("block").sortWithinPartitions("block")
             .mapInArrow(lambda it: _pack(it, width, QUERIES), packed).toDF("block", "q_ids", "q_vectors"))
    asked = asked.withColumn("part", F.monotonically_increasing_id()).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    blocks = (vectors.withColumn("block", F.lit(0)).mapInArrow(lambda it: _pack(it, width, BLOCK), packed)
              .select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("block"), F.pmod(F.xxhash64("ids"), F.lit(shares)).cast("int").alias("share"), "ids", "vectors"))
    # Spark guesses the size of packed rows from that of single ones; a wrong guess would collect all queries, once for each share, on the driver.
    # The join keeps a share's blocks at hand and passes them to one packed row of queries after the other.
    # Packed rows are small for the work they bring, so the number of tasks is set here, not left to the size of the data.
    tasks = min(TASKS, 4 * groups * shares)
    asked, blocks = (t.repartition(tasks, "block", "share") for t in (asked, blocks))
    pairs = asked.hint("merge").join(blocks, ["block", "share"])
    found = pairs.mapInArrow(lambda it: _search(it, pivots, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
