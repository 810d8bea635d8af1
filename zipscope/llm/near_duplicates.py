"""Near-duplicate documents by SetSketch registers, banding, likelihood and a check on full sets.

A document's set holds its distinct word shingles. Each shingle stands for a fixed random stream
of points, and a register keeps the smallest point that any shingle of the set sends to it,
rounded on an exponential scale. Registers of a union are the registers' maxima, and two sets
agree in a register about as often as their Jaccard similarity says.

Documents with equal sets collapse to one first. Bands of registers then bring candidates
together, a likelihood estimate over all registers screens the pairs, and what remains is decided
on the full sets. A group of candidates is only searched until its members hang together, and
large buckets are cut into blocks, so no group is written out as pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipscope.llm.components import connected_components
from zipscope.llm.tables import Shared, filter_slot, held, id_filter, stored
from zipscope.llm.words import Words, chunks, mix, windows

SHINGLE = 5
#: A pair at a similarity of 0.8 shares no band once in 14,000 times.
BANDS, BAND_ROWS = 24, 5
REGISTERS = BANDS * BAND_ROWS
#: Registers hold 1 - log(x / SCALE) to this base.
BASE, SCALE = 1.001, 20.0
#: Points that lie beyond this many times the expected minimum are left out; a register stays empty 6 times in a million.
REACH = 12.0
#: Pairs estimated this far below the wanted similarity, four standard errors, are not compared in full.
MARGIN = 0.15
#: Members of a group or block that one task compares.
BLOCK = 512


def shingle_sets(words: Words, size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a shorter text is one shingle, an empty one has none."""
    hashes = words.hashes(lower=True)
    values, at = windows(hashes, words.first, size)
    cut = np.searchsorted(at, words.first)
    sets = [np.unique(values[a:b]) for a, b in zip(cut[:-1], cut[1:])]
    for n in range(1, size):
        short = np.flatnonzero(words.counts == n)
        if len(short):
            values, at = windows(hashes, words.first, n)
            for i, value in zip(short, values[np.searchsorted(at, words.first[short])]):
                sets[i] = np.array([value])
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``REGISTERS`` 16-bit values for each set."""
    sizes = np.array([len(s) for s in sets])
    least = np.full(len(sets) * REGISTERS, np.inf)
    state = mix(np.concatenate([*sets, np.zeros(0, np.uint64)]), 1)
    owner, x = np.repeat(np.arange(len(sets)), sizes), np.zeros(len(state))
    limit = REACH / np.maximum(sizes, 1)
    while len(state):
        x = x - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / REGISTERS
        near = x < limit[owner]
        x, owner, state = x[near], owner[near], state[near]
        np.minimum.at(least, owner * REGISTERS + (mix(state, 2) % np.uint64(REGISTERS)).astype(np.int64), x)
        state = mix(state, 3)
    with np.errstate(divide="ignore"):
        levels = np.floor(1 - np.log(least / SCALE) / np.log(BASE))
    return np.clip(levels, 0, 65535).astype(np.uint16).reshape(len(sets), REGISTERS)


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, words in chunks(batch["text"]):
            sets = shingle_sets(words)
            keys = [np.array([np.bitwise_xor.reduce(mix(s, 4)), mix(s, 5).sum(dtype=np.uint64)]).tobytes() if len(s) else None for s in sets]
            rows = [r.tobytes() for r in registers(sets)]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"][a:b], pa.array([len(s) for s in sets], pa.int64()),
                pa.array(keys, pa.binary()), pa.array(rows, pa.binary())], ["doc_id", "n_shingles", "set_key", "registers"])


def _pack(batches: Iterable[pa.RecordBatch], wanted) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(pa.array(held(wanted.value, batch["slot"].to_numpy())))
        for a, b, words in chunks(batch["text"]):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][a:b], pa.array([s.tobytes() for s in shingle_sets(words)], pa.binary())], ["doc_id", "shingles"])


def likely(a: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """Whether the joint likelihood of two register rows peaks at a similarity of ``least`` or more.

    The likelihood has one peak, so its slope at ``least`` tells the side. A register is larger in
    one set when the union's minimum lies in that set alone.
    """
    more, less = (a > others).sum(1), (a < others).sum(1)
    equal = others.shape[1] - more - less
    u = size / (size + sizes)
    v = 1 - u
    only_a, only_b = np.maximum(u - v * least, 1e-9), np.maximum(v - u * least, 1e-9)
    return equal / least - more * v / only_a - less * u / only_b >= 0


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], rows: np.ndarray, blocks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that hold together what belongs together, each confirmed on the full sets.

    Members of different blocks only are compared where there are two blocks. A pair that already
    hangs together through others is not compared again.
    """
    sizes = np.array([len(s) for s in sets])
    group, out = np.arange(len(ids)), []
    across = len(np.unique(blocks)) > 1
    for i in range(1, len(ids)):
        open_ = (group[:i] != group[i]) & (100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i]))
        if across:
            open_ &= blocks[:i] != blocks[i]
        at = np.flatnonzero(open_)
        at = at[likely(rows[i], sizes[i], rows[at], sizes[at], percent / 100 - MARGIN)]
        while len(at):
            j, at = at[0], at[1:]
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                out.append((int(ids[j]), int(ids[i])))
                group[group == group[i]] = group[j]
                at = at[group[at] != group[i]]
    return out


def _compare(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by ``place``; each run of equal places is one group to compare."""
    def links(rows: list[tuple]) -> list[tuple[int, int]]:
        rows.sort(key=lambda r: r[0])
        ids, blocks, sketch, sets = zip(*rows)
        return spanning_links(np.array(ids), [np.frombuffer(s, np.uint64) for s in sets],
                              np.stack([np.frombuffer(r, np.uint16) for r in sketch]), np.array(blocks), percent)

    place, rows = None, []
    for batch in batches:
        found = []
        for here, *row in zip(*(batch[c].to_pylist() for c in ("place", "doc_id", "block", "registers", "shingles"))):
            if here != place:
                found += links(rows) if len(rows) > 1 else []
                place, rows = here, []
            rows.append(row)
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    if len(rows) > 1:
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links(rows)], pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document of ``(doc_id, text)``.

    Documents are linked when their shingle sets' intersection is at least ``percent`` hundredths
    of their union. ``component_id`` is the smallest id reachable over links, and the one document
    that carries it is kept. Documents without words, null texts among them, are linked with nothing.
    Other columns are ignored. Ids are taken as unique; rows without an id link with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(docs.mapInArrow(_sketches, "doc_id long, n_shingles long, set_key binary, registers binary"), "sketches")
    unique = stored(sketches.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key")
                    .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "sets")
    first = sketches.join(unique.select("doc_id"), "doc_id", "left_semi").where("set_key IS NOT NULL").dropDuplicates(["doc_id"])

    bands = first.select("doc_id", F.explode(F.expr(
        f"transform(sequence(0, {BANDS - 1}), i -> xxhash64(i, substring(registers, 1 + i * {2 * BAND_ROWS}, {2 * BAND_ROWS})))")).alias("bucket"))
    bands = stored(bands, "bands")
    buckets = (bands.groupBy("bucket").agg(F.count("*").alias("n"), F.min("doc_id").alias("head"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
               .where("n > 1").groupBy("who", "n", "head").agg(F.min("bucket").alias("bucket")))
    members = stored(bands.join(buckets, "bucket").select("doc_id", "bucket", "n", "head"), "members")

    # Small sets of touching buckets are compared in one place; of larger ones each bucket is.
    touching = stored(connected_components(members.select(F.col("head").alias("a"), F.col("doc_id").alias("b"))), "touching")
    sizes = touching.groupBy("component").agg(F.count("*").alias("size"))
    touching = touching.join(sizes, "component").select(F.col("id").alias("doc_id"), "component", "size")
    small = touching.where(F.col("size") <= BLOCK).select("doc_id", F.struct(F.lit(0).alias("kind"), F.col("component").alias("key"), F.lit(0).alias("i"), F.lit(0).alias("j")).alias("place"), F.lit(0).alias("block"))
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    large = (members.join(touching.where(F.col("size") > BLOCK).select("doc_id"), "doc_id", "left_semi")
             .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(7)), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("doc_id", F.struct(F.lit(1).alias("kind"), F.col("bucket").alias("key"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).alias("place"), "block"))

    wanted = Shared(docs, id_filter(touching, "doc_id"))
    sets = docs.withColumn("slot", filter_slot("doc_id")).mapInArrow(lambda it: _pack(it, wanted), "doc_id long, shingles binary").dropDuplicates(["doc_id"])
    rows = small.unionByName(large).join(first.select("doc_id", "registers"), "doc_id").join(sets, "doc_id")
    links = (rows.repartition("place").sortWithinPartitions("place")
             .select(F.to_json("place").alias("place"), "doc_id", "block", "registers", "shingles")
             .mapInArrow(lambda it: _compare(it, percent), "a long, b long"))

    groups = connected_components(links).withColumnRenamed("id", "doc_id")
    known = (unique.join(groups, "doc_id", "left").where("copies > 1 OR component IS NOT NULL")
             .select("set_key", F.coalesce("component", "doc_id").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (sketches.join(known, "set_key", "left").select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
