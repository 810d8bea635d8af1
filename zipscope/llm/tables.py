"""Written intermediate tables and small bounded summaries shared by the corpus jobs."""

from __future__ import annotations

import pickle
import zlib
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipscope.session import run_dir

#: Bits of an id filter: 4 MB, however many ids it takes in.
FILTER_BITS = 1 << 25


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back: its lineage ends there, and any executor can be lost."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Shared:
    """A value of bounded size for all tasks, sent compressed.

    Every executor keeps a file of each broadcast until it collects its garbage, and maps of fixed size are mostly empty.
    """

    def __init__(self, df: DataFrame, value):
        self.packed = df.sparkSession.sparkContext.broadcast(zlib.compress(pickle.dumps(value, 5), 1))

    @cached_property
    def value(self):
        return pickle.loads(zlib.decompress(self.packed.value))


def id_filter(ids: DataFrame, column: str, bits: int = FILTER_BITS, hashed: bool = False) -> np.ndarray:
    """A bitmap of fixed size that holds every id of a column at its :func:`filter_slot`.

    A scan can skip rows whose id is surely absent. Other rows may pass too, the more the more
    ids there are, so an exact join follows wherever this is used. ``hashed`` ids are hashes already
    and stand at their lowest bits.
    """
    at = (F.pmod(F.col(column), F.lit(bits)) if hashed else filter_slot(column, bits)) + 1
    rows = (ids.select(at.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("map")).collect())
    out = np.zeros((bits // 32768, 4096), np.uint8)
    for part, held in rows:
        out[part - 1] = np.frombuffer(bytes(held), np.uint8)
    return out.ravel()


def filter_slot(column: str, bits: int = FILTER_BITS):
    """The bit of an id in such a bitmap, as a column for the scan that tests it."""
    return F.pmod(F.xxhash64(column), F.lit(bits))


def held(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def document_key(table: str = ""):
    """The ``doc_id`` of a row, in a table of that alias; one without stands behind all others, under a hash of its text."""
    doc_id, text = (f"{table}.{c}" if table else c for c in ("doc_id", "text"))
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(1 << 62).bitwiseOR(F.shiftrightunsigned(F.xxhash64(text), 2)))


def labelled_sample(labels: DataFrame, docs: DataFrame, most: int, by: str | None = None) -> DataFrame:
    """Up to ``most`` labelled documents, picked by a hash of ``doc_id``, with their texts.

    With ``by``, half of them are shared out evenly among that column's values first, so rare ones
    are there at any size of the table. The picked rows of ``labels`` are few by construction and go
    to the texts, not the other way.
    """
    def drawn(n: int, size):
        """Some twice ``n`` of ``size`` rows pass, however many there are, so no task sorts many."""
        return F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) * size < (2 * n + 100) * float(1 << 30)

    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = labels.where(drawn(most, F.lit(labels.count()))).orderBy(*order).limit(most) if by else labels.orderBy(*order).limit(most)
    if by:
        # A sample of ``most`` rows holds as many values at most, so this table is bounded by it.
        sizes = labels.groupBy(by).agg(F.count("*").alias("size")).orderBy(F.desc("size"), by).limit(most)
        share = max(1, most // (2 * max(1, sizes.count())))
        place = F.row_number().over(Window.partitionBy(by).orderBy(*order))
        even = (labels.join(F.broadcast(sizes), by).where(drawn(share, F.col("size"))).withColumn("place", place)
                .where(F.col("place") <= share).select(*labels.columns, F.lit(0).alias("later")))
        picked = (even.unionByName(picked.withColumn("later", F.lit(1))).groupBy(*labels.columns).agg(F.min("later").alias("later"))
                  .orderBy("later", *order).limit(most).drop("later"))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
