"""Mixing the documents of several sources to target weights by systematic sampling.

Every document of a source is due the same expected number of copies. Along a fixed order these
expected numbers are summed up from one random offset, and a document is taken once for each whole
number its part of the sum passes. The order runs by size, so the words taken miss the target by
about one document's size at most; of several random offsets the best is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipscope.llm.tables import stored

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Copies of a document, and of a source's size, at most.
MOST = 3
#: Random offsets drawn for a source; the one whose words come nearest to the target is used.
OFFSETS = 32


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """``source, source_size, target`` from ``(source, source_size)``, one row for each source.

    Targets share the sum of all sizes by weight. A source gets ``most`` times its size at most;
    what it can't take goes to the others by weight. With ``level`` words for each unit of weight,
    a source is full if ``most * size / weight`` lies below it, so sources are passed in the order
    of that ratio until the level fits.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    by_ratio = everything.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    room = F.col("source_size") * float(most)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(by_ratio), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_ratio), F.lit(0)))
    return (sizes.withColumn("weight", weight).withColumn("ratio", room / F.col("weight")).withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything))
            .select("source", "source_size", F.coalesce(F.least(room, F.col("level") * F.col("weight")), F.lit(0.0)).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST, seed: int = 0) -> DataFrame:
    """``doc_id, size, source_size, target, taken, copies`` for every document of ``(doc_id, text, source)``.

    ``size`` is the number of words (0 for a null or empty text), ``taken`` is ``copies * size``.
    Null is a source of its own and comes last by name. Every row counts, repeated ones too; an
    empty table gives an empty result. The same rows and seed give the same copies on any cluster.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long").alias("size"))
    order = ["size", F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    # Ranges of the order, not sources, make up the partitions: a source of any size spreads over many.
    sized = stored(sized.repartitionByRange("source", *order).withColumn("part", F.spark_partition_id()), "sizes")
    parts = sized.groupBy("source", "part").agg(F.count("*").alias("n"), F.sum("size").alias("source_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("source_size").alias("source_size")), weights, most)
    before = F.coalesce(F.sum("n").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = (parts.select("source", "part", before.alias("before")).alias("p")
             .join(targets.alias("t"), F.expr("p.source <=> t.source")).select("p.*", "source_size", "target"))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("source", "part").orderBy(*order))
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    ranked = (sized.alias("s").join(parts.alias("p"), F.expr("s.part = p.part AND s.source <=> p.source"))
              .select("s.*", "before", "source_size", "target").withColumn("rank", rank).withColumn("due", due))

    def copies(offset):
        return F.floor(F.col("rank") * F.col("due") + offset) - F.floor((F.col("rank") - 1) * F.col("due") + offset)

    drawn = [F.pmod(F.xxhash64("source", F.lit(seed), F.lit(k)), F.lit(1 << 30)) / float(1 << 30) for k in range(OFFSETS)]
    misses = ranked.groupBy("source").agg(*(F.abs(F.sum(F.col("size") * copies(u)) - F.first("target")).alias(f"miss{k}") for k, u in enumerate(drawn)))
    offsets = misses.select("source", F.array_min(F.array(*(F.struct(F.col(f"miss{k}").alias("miss"), u.alias("offset")) for k, u in enumerate(drawn))))["offset"].alias("offset"))
    return (ranked.alias("r").join(offsets.alias("o"), F.expr("r.source <=> o.source")).select("r.*", "offset")
            .withColumn("copies", copies(F.col("offset")))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST, seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as :func:`mix_sources` takes it, with a ``copy`` number from 1.

    Rows that share an id, or have none, are taken as often as the first of them by that order. A column ``copy`` of the documents gives way.
    """
    copies = mix_sources(docs, weights, most, seed).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    return (docs.alias("d").join(copies.alias("c"), F.expr("d.doc_id <=> c.doc_id"))
            .select(*(F.col(f"d.`{c}`") for c in docs.columns if c != "copy"), F.explode(F.sequence(F.lit(1), F.col("c.copies").cast("int"))).alias("copy")))
