"""Preparing the documents of a corpus for training: filter, deduplicate, decontaminate and mix.

Each stage takes a session, the documents its predecessor kept and the folder of input tables, and
returns a DataFrame. Between stages the documents are written, so a stage never repeats another's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipscope.llm.benchmark_leaks import benchmark_leaks
from zipscope.llm.near_duplicates import near_duplicates
from zipscope.llm.repeated_passages import remove_repeated_passages
from zipscope.llm.source_mix import mixed_documents
from zipscope.llm.tables import document_key, stored
from zipscope.llm.toxicity import toxicity
from zipscope.sources.tracker import read_table

#: Hundredths of their shingles that near-duplicates share at least.
ALIKE = 80


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose key is not among those of a table's one column.

    The keys are stored first, so Spark knows their size: while they are few, they go to the documents.
    """
    keys = stored(keys.toDF("key"), "dropped")
    return docs.alias("d").join(keys.alias("k"), document_key("d") == F.col("k.key"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity models don't reject."""
    row = F.struct(*(c for c in docs.columns if c != "text"))
    scored = toxicity(docs.select("doc_id", "text", row.alias("row")), read_table(spark, data_dir, "labels"), carry=("row", "text"))
    return scored.where("NOT rejected").select("row.*", "text").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; rows that share an id are one document."""
    keyed = docs.select(document_key().alias("doc_id"), "text")
    alike = near_duplicates(keyed, ALIKE).where("NOT kept").select("doc_id")
    kept = _without(docs, alike)
    repeated = stored(kept.groupBy(document_key().alias("key")).count().where("count > 1").select("key"), "repeated")
    first = kept.alias("d").join(repeated.alias("k"), document_key("d") == F.col("k.key"), "left_semi").groupBy(document_key().alias("key"))
    first = first.agg(F.first(F.struct(*docs.columns)).alias("row")).select("row.*")
    return _without(kept, repeated).unionByName(first)


def _leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The keys of documents that hold a passage of a benchmark item."""
    leaks = benchmark_leaks(docs.select(document_key().alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id").distinct()


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that repeat earlier ones; those that hold nothing else go.

    A document with a passage of a benchmark item goes too if it repeats anything: with the item cut out,
    the leak would no longer be found, and what surrounds it would stay in the corpus.
    """
    leaked = stored(_leaked(spark, docs, data_dir).toDF("key"), "leaked").alias("k")
    row = F.struct(F.struct(*(c for c in docs.columns if c != "text")).alias("columns"), F.col("text").isNotNull().alias("had_text"), document_key().alias("key"))
    cut = remove_repeated_passages(docs.select("doc_id", "text", row.alias("row")), layout=True, carry=("row",))
    new = {"text": F.when(F.col("row.had_text"), F.col("text")),
           "n_chars": F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("row.columns.n_chars"))}
    cut = cut.where("n_removed = 0 OR n_removed < n_words").join(leaked, (F.col("row.key") == F.col("k.key")) & (F.col("n_removed") > 0), "left_anti")
    return cut.select(*(new.get(c, F.col(f"row.columns.`{c}`")).alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return _without(docs, _leaked(spark, docs, data_dir))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources mixed to their target weights: a row for each copy of a document."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
