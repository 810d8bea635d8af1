"""Removal of passages that repeat across or within documents, window by window.

A window is a run of consecutive words. Counting every window exactly would move the corpus many
times over, so a count-min sketch goes first. Every window is represented by its minimizer, the
short word run in it with the smallest hash: equal windows have equal minimizers, so a window
occurs at most as often as the sketch says of its minimizer. Each partition sketches its own texts,
the sketches are merged block by block, and only windows estimated to occur twice are then grouped
exactly. A full sketch lets more windows through to that step; it never loses one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from zipscope.llm.tables import Shared, document_key, filter_slot, held, id_filter, stored
from zipscope.llm.words import Words, chunks, mix, windows

WINDOW = 20
#: Words of a minimizer.
GRAM = 8
#: The sketch: blocks of 65,536 counters; a minimizer adds to DEPTH counters of one block.
BLOCKS, CELLS, DEPTH = 4096, 65536, 3
#: Windows estimated to occur more often are grouped by partial sums; fewer occurrences fit side by side in one task.
HOT = 16_383


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    step = 1
    while 2 * step <= width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return pick(values[: len(values) - (width - step)], values[width - step :]) if width > step else values


def minimizers(hashes: np.ndarray, starts: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The minimizer of each window that begins at ``starts``, and the values of all places picked as one."""
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    grams, _ = windows(hashes, np.array([0, len(hashes)]), gram)
    grams = mix(grams, 6) | np.uint64(1)
    span = size - gram + 1
    least = _sliding(grams, span, np.minimum)
    valid = np.zeros(len(grams) + span - 1, np.uint64)
    valid[starts + span - 1] = least[starts]
    return least[starts], grams[_sliding(valid, span, np.maximum) >= grams]


def cells(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block of each minimizer and its counters there, one row for each of ``DEPTH``."""
    spread = mix(values, 7)
    shifts = np.arange(DEPTH, dtype=np.uint64)[:, None] * np.uint64(16)
    return (spread >> np.uint64(48)).astype(np.int64) % BLOCKS, ((spread[None] >> shifts) & np.uint64(0xFFFF)).astype(np.uint16)


def _sketch(batches: Iterable[pa.RecordBatch], size: int, gram: int) -> Iterator[pa.RecordBatch]:
    """Sketches in sparse form: for each block the counters to raise, one for each time."""
    for batch in batches:
        found = [np.zeros(0, np.uint64)]
        for _, _, words in chunks(batch["text"]):
            hashes = words.hashes()
            found.append(minimizers(hashes, windows(hashes, words.first, size)[1], size, gram)[1])
        block, at = cells(np.concatenate(found))
        order = np.argsort(block, kind="stable")
        at = np.ascontiguousarray(at[:, order].T)
        here, first = np.unique(block[order], return_index=True)
        ends = [*first[1:], len(order)]
        yield pa.RecordBatch.from_arrays([pa.array(here, pa.int32()), pa.array([at[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())], ["block", "cells"])


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sketches of each block; say which counters reached 2, and which passed ``HOT``."""
    schema = pa.schema([("block", pa.int32()), ("twice", pa.binary()), ("hot", pa.binary())])
    block, counts = None, np.zeros(CELLS, np.int64)

    def result() -> pa.RecordBatch:
        planes = [np.packbits(counts >= least, bitorder="little").tobytes() for least in (2, HOT + 1)]
        return pa.RecordBatch.from_pylist([{"block": block, "twice": planes[0], "hot": planes[1] if counts.max() > HOT else None}], schema)

    for batch in batches:
        for here, raised in zip(batch["block"].to_pylist(), batch["cells"]):
            if here != block:
                if block is not None:
                    yield result()
                block, counts = here, np.zeros(CELLS, np.int64)
            raised = np.frombuffer(raised.as_buffer(), np.uint16).reshape(-1, DEPTH)
            for k in range(DEPTH):
                counts += np.bincount(raised[:, k], minlength=CELLS)
    if block is not None:
        yield result()


def _estimate(plane: tuple[np.ndarray, np.ndarray], values: np.ndarray) -> np.ndarray:
    """Whether every counter of a minimizer reached the plane's bound; a plane says where each block's bits are, and holds them."""
    place, bits = plane
    block, at = cells(values)
    at = at.astype(np.int64)
    return np.logical_and.reduce((bits[place[block], at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)


def _planes(sketch: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """The bits of both bounds on the driver: 32 MB for the first, and for the second only the few blocks that hold any."""
    twice, hot = np.zeros((BLOCKS, CELLS // 8), np.uint8), {}
    for block, *rows in sketch.toLocalIterator():
        twice[block] = np.frombuffer(rows[0], np.uint8)
        if rows[1] is not None:
            hot[block] = np.frombuffer(rows[1], np.uint8)
    place = np.zeros(BLOCKS, np.int32)
    place[list(hot)] = np.arange(1, 1 + len(hot))
    return [(np.arange(BLOCKS, dtype=np.int32), twice), (place, np.stack([np.zeros(CELLS // 8, np.uint8), *hot.values()]))]


def _first_in_text(words: Words, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Marks windows whose words do not occur earlier in the same text."""
    text = np.searchsorted(words.first, starts, "right").astype(np.uint64)
    out = np.zeros(len(starts), bool)
    out[np.unique(mix(text, 8) ^ values, return_index=True)[1]] = True
    return out


def _suspects(batches: Iterable[pa.RecordBatch], planes, size: int, gram: int) -> Iterator[pa.RecordBatch]:
    twice, hot = planes.value
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for a, b, words in chunks(batch["text"]):
            hashes = words.hashes()
            values, starts = windows(hashes, words.first, size)
            least, _ = minimizers(hashes, starts, size, gram)
            often = _estimate(twice, least)
            values, starts, least = values[often], starts[often], least[often]
            new = _first_in_text(words, starts, values)
            values, starts, least = values[new], starts[new], least[new]
            text = np.searchsorted(words.first, starts, "right") - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(values.view(np.int64)), pa.array(ids[a:b][text]), pa.array((starts - words.first[text]).astype(np.int32)),
                pa.array(_estimate(hot, least))], ["window", "doc_id", "start", "hot"])


def _cut(text: bytes, starts: np.ndarray, keep: np.ndarray, layout: bool) -> bytes:
    """The words kept, each with the white space that follows it or with one space between them."""
    if not layout:
        return b" ".join(compress(text.split(), keep))
    if keep.all():
        return text
    edges = np.flatnonzero(np.diff(np.concatenate([[False], keep, [False]])))
    starts = np.append(starts, len(text))
    return b"".join(text[starts[a] : starts[b]] for a, b in zip(edges[::2], edges[1::2]))


def _strip(batches: Iterable[pa.RecordBatch], size: int, layout: bool, carry: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """Drop the words of windows listed in ``starts``, of windows equal to those, and of windows repeated in the text."""
    for batch in batches:
        listed = batch["starts"] if "starts" in batch.schema.names else pa.nulls(len(batch))
        for a, b, words in chunks(batch["text"]):
            values, starts = windows(words.hashes(), words.first, size)
            repeated = ~_first_in_text(words, starts, values)
            edge = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(edge, starts[repeated], 1)
            np.add.at(edge, starts[repeated] + size, -1)
            for i in range(b - a):
                if listed[a + i].is_valid:
                    at = words.first[i] + listed[a + i].values.to_numpy()
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + size, -1)
            keep = np.cumsum(edge)[:-1] == 0
            kept = [_cut(words.data[lo:hi].tobytes(), words.starts[i:j] - lo, keep[i:j], layout)
                    for lo, hi, i, j in zip(words.offsets[:-1], words.offsets[1:], words.first[:-1], words.first[1:])]
            removed = np.concatenate([[0], np.cumsum(~keep)])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"][a:b], pa.array(words.counts, pa.int64()), pa.array(removed[words.first[1:]] - removed[words.first[:-1]], pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string()), *(batch[c][a:b] for c in carry)], ["doc_id", "n_words", "n_removed", "text", *carry])


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW, layout: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every document of ``(doc_id, text)``, with repeats cut out.

    A word goes if it lies in a window of ``size`` words that also begins earlier: in a document of
    smaller id, or further up in the same one. Windows are judged on the input. ``text`` holds the
    words kept, joined by single spaces or, with ``layout``, by their own white space; a null text counts as empty. Words are compared byte by
    byte. Columns named in ``carry`` stay with their rows, others are ignored. Ids are taken as unique. Rows
    without an id come after all others; of these, equal texts don't count as repeats of each other.
    """
    docs = docs.select(document_key().alias("doc_id"), "text", F.col("doc_id").cast("long").alias("_id"), *carry)
    carry = ("_id", *carry)
    gram = max(1, size * 2 // 5)
    sketch = (docs.select("text").mapInArrow(lambda it: _sketch(it, size, gram), "block int, cells binary")
              .repartition("block").sortWithinPartitions("block").mapInArrow(_merge, "block int, twice binary, hot binary"))
    planes = Shared(docs, _planes(sketch))

    suspects = stored(docs.mapInArrow(lambda it: _suspects(it, planes, size, gram), "window long, doc_id long, start int, hot boolean"), "windows")
    planes.packed.destroy()
    few = suspects.where("NOT hot").withColumn("first", F.min("doc_id").over(Window.partitionBy("window")))
    hot = suspects.where("hot")
    many = hot.join(hot.groupBy("window").agg(F.min("doc_id").alias("first")), "window")
    later = few.unionByName(many).where("doc_id > first").select("doc_id", "start")
    later = stored(later.groupBy("doc_id").agg(F.collect_list("start").alias("starts")), "repeats")

    cut = Shared(docs, id_filter(later, "doc_id"))

    def choose(batches: Iterable[pa.RecordBatch], touched: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(held(cut.value, batch["slot"].to_numpy()) == touched)).select(["doc_id", "text", *carry])

    # Documents without repeats elsewhere are chosen and stripped in one step, so a task holds one Python worker, not two.
    kinds = {c: docs.schema[c].dataType for c in ("doc_id", "text", *carry)}
    rows = StructType([StructField(c, kind) for c, kind in kinds.items()])
    out = StructType([StructField("doc_id", LongType()), StructField("n_words", LongType()), StructField("n_removed", LongType()),
                      StructField("text", StringType()), *(StructField(c, kinds[c]) for c in carry)])
    slotted = docs.withColumn("slot", filter_slot("doc_id"))
    whole = slotted.mapInArrow(lambda it: _strip(choose(it, False), size, layout, carry), out)
    touched = slotted.mapInArrow(lambda it: choose(it, True), rows).join(later, "doc_id", "left")
    cut_docs = whole.unionByName(touched.mapInArrow(lambda it: _strip(it, size, layout, carry), out))
    return cut_docs.select(F.col("_id").alias("doc_id"), "n_words", "n_removed", "text", *carry[1:])
