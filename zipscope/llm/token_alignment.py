"""How the tokens of two vocabularies line up in a corpus, and how well each document keeps to the usual links.

Two tokens are linked where they end at the same byte of a text. How often a pair of ids is linked needs
a count over all documents, and its count is then wanted back in each of them. For this, every pair has an
inverted list of documents: compressed bitmaps, one for each block of documents, whose bits are counted.
Further bitmaps, one for each binary digit, hold how many more links than one a document has, so their
counts weigh 1, 2, 4 and so on. Blocks share no document, so merging their bitmaps adds up their counts.
A pair that every document holds takes a few hundred bytes per block, and no pair has a row per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipscope.llm.tables import stored
from zipscope.llm.token_counts import runs
from zipscope.llm.vocabularies import Encoder, Learned, Vocabulary

#: Documents of a block at most, as a power of two, and the bits that an id of the second vocabulary may take.
PLACES, IDS = 12, 22
BITMAP = (1 << PLACES) // 8
#: Characters of a block's texts, about.
CHUNK = 4_000_000
#: One row for each document, with its place in a block, and one for each bitmap of a pair.
ROWS = ("block long, place int, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
        "a int, b int, plane int, docs binary")


class Aligner:
    """Aligns words: both vocabularies' tokens of a word and the space before it."""

    def __init__(self, first: tuple[bytes, str], second: tuple[bytes, str]):
        self.encoders = [Encoder(*file, plain=True) for file in (first, second)]
        self.bytes = [encoder.token_bytes() for encoder in self.encoders]
        self.sizes = [np.array([len(x) for x in spelt]) for spelt in self.bytes]
        # An id as written within a group, and at the end of its side of one.
        self.within, self.last = ([np.array([f"{i}{sign}" for i in range(len(self.bytes[side]))], object) for side, sign in enumerate(signs)] for signs in (",,", "|;"))
        self.known = Learned(self.align)

    def cut(self, text: str) -> list[str]:
        return self.encoders[0].cut(text) if self.encoders[1].by_word else [text]

    def align(self, words: list[str]) -> list[tuple[str, tuple[int, ...], int, int] | None]:
        """For each word its groups as text, the pairs linked at their ends, and both numbers of tokens.

        None where the tokens' bytes are not those of the word.
        """
        tokens = [list(encoder.later(words)) for encoder in self.encoders]
        right = [all(b"".join([spelt[i] for i in ids]) == said for spelt, ids in zip(self.bytes, both))
                 for said, both in zip([b" " + word.encode() for word in words], zip(*tokens))]
        counts = np.array([[len(ids) for ids in compress(side, right)] for side in tokens])
        ids = [np.fromiter(chain.from_iterable(compress(side, right)), np.int64) for side in tokens]
        ends = [np.cumsum(size[x]) for size, x in zip(self.sizes, ids)]
        common = [np.isin(ends[0], ends[1], assume_unique=True), np.isin(ends[1], ends[0], assume_unique=True)]
        pairs = (ids[0][common[0]] << IDS | ids[1][common[1]]).tolist()
        written = np.concatenate([np.where(end, last[x], within[x]) for end, last, within, x in zip(common, self.last, self.within, ids)])
        order = np.argsort(np.concatenate([2 * (np.cumsum(end) - end) + side for side, end in enumerate(common)]), kind="stable")
        written = written[order].tolist()
        at = np.cumsum(counts.sum(0)).tolist()
        linked = np.cumsum(common[0])[np.cumsum(counts[0]) - 1].tolist() if len(pairs) else []
        found = ("".join(written[i:j]) for i, j in zip([0, *at], at)), (tuple(pairs[i:j]) for i, j in zip([0, *linked], linked)), *counts.tolist()
        found = zip(*found)
        return [next(found) if fits else None for fits in right]


def _bitmaps(places: np.ndarray, first: np.ndarray) -> pa.Array:
    """A list of documents for each pair: their places if they are few, or a bit for every place of the block."""
    lists = np.split(places.astype(np.uint16), first[1:])
    return pa.array([np.packbits(np.bincount(x, minlength=1 << PLACES) > 0, bitorder="little").tobytes() if 2 * len(x) >= BITMAP else x.tobytes()
                     for x in lists], pa.binary())


def _table(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    schema = pa.schema([("block", pa.int64()), ("place", pa.int32()), *((c, pa.int64()) for c in ("doc_id", "n_a", "n_b", "n_groups")),
                        ("groups_sha256", pa.string()), *((c, pa.int32()) for c in ("a", "b", "plane")), ("docs", pa.binary())])
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)


def _align(batches: Iterable[pa.RecordBatch], first: tuple[bytes, str], second: tuple[bytes, str]) -> Iterator[pa.RecordBatch]:
    aligner = Aligner(first, second)
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        at = 0
        for texts in runs(batch["text"].fill_null("").to_pylist(), CHUNK):
            for k in range(0, len(texts), 1 << PLACES):
                some = texts[k : k + (1 << PLACES)]
                yield from _block(aligner, block, batch["doc_id"][at : at + len(some)], some)
                at += len(some)
                block += 1


def _block(aligner: Aligner, block: int, ids: pa.Array, texts: list[str | None]) -> Iterator[pa.RecordBatch]:
    """The document rows of a block and the bitmaps of its pairs."""
    cut = [aligner.cut(text) if text else [] for text in texts]
    known = aligner.known.of(chain.from_iterable(cut))
    figures, links = [], []
    for words in cut:
        found = [known[word] for word in words]
        if not found or None in found:
            figures.append((0, 0, ""))
            links.append([])
            continue
        groups, pairs, n_a, n_b = zip(*found)
        figures.append((sum(n_a), sum(n_b), sha256("".join(groups)[:-1].encode()).hexdigest()))
        links.append(list(chain.from_iterable(pairs)))
    sizes = np.array([len(x) for x in links], np.int64)
    n_a, n_b, digests = zip(*figures) if figures else ((), (), ())
    yield _table({"block": pa.array(np.full(len(texts), block)), "place": pa.array(np.arange(len(texts))), "doc_id": ids, "n_a": pa.array(n_a, pa.int64()),
                  "n_b": pa.array(n_b, pa.int64()), "n_groups": pa.array(sizes), "groups_sha256": pa.array(digests, pa.string())})
    places = np.repeat(np.arange(len(texts)), sizes)
    keys, times = np.unique(np.fromiter(chain.from_iterable(links), np.int64, sizes.sum()) << PLACES | places, return_counts=True)
    surplus = times - 1
    digits = [surplus >> k & 1 == 1 for k in range(int(surplus.max(initial=0)).bit_length())]
    for plane, held in enumerate([surplus >= 0, *digits]):
        if held.any():
            pairs, here = keys[held] >> PLACES, keys[held] & (1 << PLACES) - 1
            first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
            yield _table({"block": pa.array(np.full(len(first), block)), "a": pa.array(pairs[first] >> IDS), "b": pa.array(pairs[first] & (1 << IDS) - 1),
                          "plane": pa.array(np.full(len(first), plane)), "docs": _bitmaps(here, first)})


#: What a document in a bitmap adds to a pair's links.
WEIGHT = "CASE WHEN plane = 0 THEN 1L ELSE shiftleft(1L, plane - 1) END"


def pair_counts(bitmaps: DataFrame) -> DataFrame:
    """``a, b, n_docs, links, best`` for every pair: its documents, its links, and whether no other pair of ``b`` has more."""
    held = F.when(F.octet_length("docs") == BITMAP, F.bitmap_count("docs")).otherwise(F.octet_length("docs") / 2).cast("long")
    counts = bitmaps.groupBy("a", "b").agg(F.sum(F.when(F.col("plane") == 0, held)).alias("n_docs"), F.sum(held * F.expr(WEIGHT)).alias("links"))
    return counts.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def _return_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up, for each document of a block, the counts of the pairs whose bitmaps hold it."""
    block, sums = None, np.zeros((2, 1 << PLACES), np.int64)

    def result() -> pa.RecordBatch:
        places = np.flatnonzero(sums[0])
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(places), block)), pa.array(places.astype(np.int32)), *map(pa.array, sums[:, places])],
                                          ["block", "place", "count_sum", "n_best"])

    for batch in batches:
        blocks = batch["block"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
        for start, end in zip(edges[:-1], edges[1:]):
            if start == end:
                continue
            if blocks[start] != block:
                if block is not None:
                    yield result()
                block, sums = int(blocks[start]), np.zeros_like(sums)
            rows = batch.slice(start, end - start)
            values = np.array([rows["links"].to_numpy(), rows["best"].to_numpy()])
            full = pc.binary_length(rows["docs"]).to_numpy() == BITMAP
            for value, docs in zip(values[:, full].T, rows["docs"].filter(pa.array(full)).to_pylist()):
                sums += value[:, None] * np.unpackbits(np.frombuffer(docs, np.uint8), bitorder="little")
            few = rows["docs"].filter(pa.array(~full))
            places = np.frombuffer(b"".join(few.to_pylist()), np.uint16)
            each = np.repeat(values[:, ~full], pc.binary_length(few).to_numpy() // 2, axis=1)
            for total, value in zip(sums, each):
                np.add.at(total, places, value)
    if block is not None:
        yield result()


def align_tokens(docs: DataFrame, first: Vocabulary, second: Vocabulary) -> DataFrame:
    """How the tokens of every text of ``(doc_id, text)`` line up, and how common their links are in all texts.

    ``n_a`` and ``n_b`` count the tokens of a space and the text, without begin and end tokens and with special
    tokens' strings as ordinary text. ``n_groups`` runs of tokens lie between places where tokens of both end, one
    of the ``n_links`` at each; ``groups_sha256`` is the digest of their ids, written ``a1,a2|b1;a3|b2,b3``.
    ``count_sum`` adds up how often each link's pair of ids is linked in all texts, and ``n_best`` counts links
    that are the commonest of their second id, ties included. Texts that are null, empty or changed by a
    vocabulary, such as by dropping white space, have no tokens: zeros and an empty digest. Repeated rows count
    each time, rows without an id like others.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast([(v.content, v.library) for v in (first, second)])
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(lambda batches: _align(batches, *files.value), ROWS), "alignments")
    bitmaps = rows.where("a IS NOT NULL").select("block", "a", "b", "plane", "docs")
    counts = stored(pair_counts(bitmaps), "pair-counts")
    scored = bitmaps.join(counts.select("a", "b", "links", "best"), ["a", "b"]).select(
        "block", (F.col("links") * F.expr(WEIGHT)).alias("links"), (F.col("best").cast("long") * F.expr(WEIGHT)).alias("best"), "docs")
    sums = (scored.repartition("block").sortWithinPartitions("block")
            .mapInArrow(_return_counts, "block long, place int, count_sum long, n_best long"))
    return (rows.where("place IS NOT NULL").join(sums, ["block", "place"], "left")
            .select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
