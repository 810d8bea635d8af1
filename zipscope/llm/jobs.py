"""The corpus jobs, each over a folder of Parquet tables and with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipscope.llm import (benchmark_leaks, chat_format, filter_audit, language_id, language_model, near_duplicates, repeated_passages, source_mix,
                          token_alignment, token_counts, toxicity, url_rules, vector_search)
from zipscope.llm.vocabularies import Vocabulary
from zipscope.session import run_dir
from zipscope.sources.tracker import read_table


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and return digests read back from the formatted text."""
    return chat_format.conversation_digests(chat_format.format_conversations(conversations))


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document as repeats, and a digest of the words kept."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = vector_search.grid_vectors(read_table(spark, data_dir, "embeddings"))
    return vector_search.top_matches(vectors, vectors.where("vec_id % 50 = 0"))


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return source_mix.mix_sources(read_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, matching address rule and verdict."""
    rules = spark.createDataFrame(url_rules.RULES, "verdict string, host string, path string")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), rules)


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the match's score."""
    return benchmark_leaks.benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's scores along the chain of categories, and whether it is rejected as toxic."""
    return toxicity.toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def _bucket_of(parts: int):
    """A fixed split of the documents by the checksum of their id's digits, or of nothing without an id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning, to measure by."""
    docs = read_table(spark, data_dir, "documents")
    found = language_id.identify_languages(docs, docs.where(_bucket_of(4) != 2))
    return found.select("doc_id", (_bucket_of(4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document; a tenth of them is held out from learning, to measure by."""
    docs = read_table(spark, data_dir, "documents")
    scores = language_model.score_texts(docs, docs.where(_bucket_of(10) != 0))
    return scores.select("doc_id", (_bucket_of(10) == 0).alias("held_out"), *scores.columns[1:])


def tokenizer(name: str) -> Vocabulary:
    """A tokenizer file of the folder that ``TOKENIZER_DIR`` names."""
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two vocabularies' tokens line up in every document, with each link's count in all of them."""
    return token_alignment.align_tokens(read_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))


def document_token_counts(spark: SparkSession, data_dir: str, cache: str | None = None, most: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``most`` tokens.

    Runs that name the same ``cache`` folder count each text once between them; without one, a run starts its own.
    """
    cache = cache or run_dir(spark, "token-counts")
    counts = token_counts.token_counts(read_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > most)


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five quality filters removes per language, in every order in which they can run."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
