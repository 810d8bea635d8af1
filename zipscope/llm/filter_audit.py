"""What each quality filter removes in every order in which a set of filters can run.

Filters overlap, so what one of them removes depends on those before it. The states of a filtering run
are the subsets of filters already applied, and each order is a path through their lattice, from the
empty set to the full one. Applying a filter in a state is an edge; it removes the documents that fail
this filter and none of the state's, whatever their order was. So Spark only counts documents by the set
of filters they fail, and the edges give the rest: as many orders use an edge as there are paths that
reach its start, times those that leave its end. That weighs it for the Shapley value, and each order
reads its own steps from the same edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
#: The filter that removes copies of a text; the others judge each text alone.
COPIES = "E"
SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_filters(text: Column) -> dict[str, Column]:
    """When a text fails: under 100 words, under 80 % of them distinct, over 10 % capitals, or signs of markup."""
    words = F.array_remove(F.split(text, SPACE), "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, filters=text_filters) -> DataFrame:
    """``part, fails, docs, good, toxic``: documents by language and set of filters they fail, one bit for each.

    The last bit stands for copies. They are judged without gathering them: rows alike in text, language
    and labels are counted first, and of each text's few counts the one that holds the smallest id has one
    row that is no copy. A text that a third of all documents share costs no more than any other.
    """
    text = F.coalesce("text", F.lit(""))
    tests = list(filters(text).values())
    fails = reduce(Column.bitwiseOR, [F.when(test, 1 << k).otherwise(0) for k, test in enumerate(tests)])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
                       F.unhex(F.sha2(text, 256)).alias("digest"), fails.alias("fails"))
    judged = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    alike = ["digest", "part", "fails", "good", "toxic"]
    counted = rows.join(judged, "doc_id", "left").groupBy(*alike).agg(F.count("*").alias("docs"), F.min("doc_id").alias("first"))
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.asc_nulls_last("first"), "part", "good", "toxic"))
    copy = F.col("fails").bitwiseOR(F.lit(1 << len(tests)))
    split = F.array(F.struct("fails", F.col("original").alias("docs")), F.struct(copy.alias("fails"), (F.col("docs") - F.col("original")).alias("docs")))
    split = counted.withColumn("original", (place == 1).cast("long")).select("part", "good", "toxic", F.inline(split))
    return split.groupBy("part", "fails").agg(
        F.sum("docs").alias("docs"), *(F.sum(F.when(F.col(c), F.col("docs")).otherwise(0)).alias(c) for c in ("good", "toxic")))


def path_counts(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """For each state, a set of filters as bits: the orders that reach it and those that lead on to the full set."""
    reach, leave = np.zeros((2, 1 << filters), np.int64)
    reach[0] = leave[-1] = 1
    for state in range(1, 1 << filters):
        reach[state] = sum(reach[state ^ 1 << f] for f in range(filters) if state >> f & 1)
        leave[~state] = sum(leave[~state & (1 << filters) - 1 | 1 << f] for f in range(filters) if state >> f & 1)
    return reach, leave


def _read_orders(batches: Iterable[pa.RecordBatch], letters: str) -> Iterator[pa.RecordBatch]:
    n, states = len(letters), np.arange(1 << len(letters))
    bit = 1 << np.arange(n)
    reach, leave = path_counts(n)
    orders = np.array(list(permutations(range(n))))
    after = np.cumsum(bit[orders], axis=1)
    before = after - bit[orders]
    steps = {"filter_order": np.repeat(["".join(letters[f] for f in order) for order in orders], n),
             "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))}
    spared = (states[:, None] & states) == 0
    for batch in batches:
        for part, sets in zip(batch["part"].to_pylist(), batch["sets"].to_pylist()):
            failing = np.zeros((3, len(states)), np.int64)
            for row in sets:
                failing[:, row["fails"]] = row["docs"], row["good"], row["toxic"]
            kept = failing @ spared
            # An edge from a state by one filter; those by a filter already applied lead nowhere and remove nothing.
            removed = kept[:, :, None] - kept[:, states[:, None] | bit]
            weights = reach[:, None] * leave[states[:, None] | bit]
            here = removed[:, before, orders]
            failed = kept[0, 0] - kept[0, bit]
            figures = {"kept": kept[0, after], "removed": here[0], "redundant": failed[orders] - here[0], "unique_fails": failing[0, bit][orders],
                       "good_lost": here[1], "toxic_lost": here[2], "shapley": (removed[0] * weights).sum(0)[orders]}
            yield pa.RecordBatch.from_pydict({"part": [part] * orders.size} | steps | {name: x.ravel() for name, x in figures.items()})


def audit_filters(docs: DataFrame, labels: DataFrame, filters=text_filters) -> DataFrame:
    """Every step of every order of the filters, for each language of ``(doc_id, text, lang)``.

    ``kept`` documents remain after the step and ``removed`` went in it; ``redundant`` ones fail its filter
    but went earlier, and ``unique_fails`` fail no other. ``good_lost`` and ``toxic_lost`` are the removed
    documents that ``labels`` calls good or toxic. ``shapley`` is what the step's filter removes in all orders
    together; divided by their number it is the filter's fair share of all removals. A null text counts as
    empty and a null language as the empty one. Of several rows with the same text all but the one with the
    smallest id are copies, also if they share an id or have none. An id labelled twice has both labels.
    """
    sets = failure_counts(docs, labels, filters).groupBy("part").agg(F.collect_list(F.struct("fails", "docs", "good", "toxic")).alias("sets"))
    letters = "".join(filters(F.lit(""))) + COPIES
    return sets.mapInArrow(lambda batches: _read_orders(batches, letters), SCHEMA)
