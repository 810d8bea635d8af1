"""Token counts of whole documents, kept in a cache so that a text is encoded once, however often it recurs.

The cache is a Parquet folder of ``(version, digest, n_tokens)``: the digest of a text and that of the
tokenizer it was counted with. A run looks its texts up there, encodes one copy of each that is missing
and appends the new counts, so runs over a growing corpus only pay for what is new. Each row of the cache
is true by itself: runs that were stopped or ran side by side leave at most the same count twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipscope.llm.tables import stored
from zipscope.llm.vocabularies import Encoder, Learned, Vocabulary
from zipscope.sources.files import read_or_empty

CACHE = "version string, digest binary, n_tokens long"
#: Characters of text encoded at once.
CHUNK = 500_000
#: A text with more copies than one in this many documents is frequent; so there are at most this many of them.
FREQUENT = 10_000


def runs(texts: list[str], chunk: int = CHUNK) -> Iterator[list[str]]:
    """Texts in runs of about ``chunk`` characters."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= chunk:
            yield run
            run, size = [], 0
    yield run


def _encode(batches: Iterable[pa.RecordBatch], content: bytes, library: str) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(content, library)
    first = Learned(lambda words: map(len, encoder.first(words)))
    later = Learned(lambda words: map(len, encoder.later(words)))
    for batch in batches:
        counts = []
        for texts in runs(batch["text"].to_pylist()):
            cut = [encoder.cut(text) for text in texts]
            first.of(words[0] for words in cut)
            later.of(chain.from_iterable(words[1:] for words in cut))
            counts += [first[words[0]] + sum(map(later.__getitem__, words[1:])) for words in cut]
        yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(counts, pa.int64())], ["digest", "n_tokens"])


def token_counts(docs: DataFrame, vocabulary: Vocabulary, cache: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``(doc_id, text)``, repeated rows and rows without an id included.

    Counts are those of the tokenizer's own library, without begin and end tokens and with special tokens
    written in a text read as that library does by default. A null text counts as empty. Texts are compared
    byte by byte, since case, white space and the composition of letters all change a text's tokens.
    """
    spark, version = docs.sparkSession, vocabulary.digest
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    rows = stored(docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest), "text-digests")

    known = read_or_empty(spark, cache, CACHE).where(F.col("version") == version)
    missing = docs.select(digest, text.alias("text")).groupBy("digest").agg(F.first("text").alias("text")).join(known, "digest", "left_anti")
    content, library = spark.sparkContext.broadcast(vocabulary.content), vocabulary.library
    counted = missing.mapInArrow(lambda batches: _encode(batches, content.value, library), "digest binary, n_tokens long")
    counted.select(F.lit(version).alias("version"), "digest", "n_tokens").write.mode("append").parquet(cache)

    counts = spark.read.schema(CACHE).parquet(cache).where(F.col("version") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    # Copies of a frequent text find its count in a small table and are then spread by their own ids.
    copies = rows.groupBy("digest").agg(F.count("*").alias("copies")).where(F.col("copies") > rows.count() / FREQUENT + 1)
    frequent = stored(copies.join(counts, "digest").select("digest", F.col("n_tokens").alias("often")), "frequent-texts")
    placed = rows.join(F.broadcast(frequent), "digest", "left")
    placed = placed.withColumn("digest", F.when(F.col("often").isNull(), F.col("digest")).otherwise(F.unhex(F.md5(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))))
    return placed.join(counts, "digest", "left").select("doc_id", "n_bytes", F.coalesce("often", "n_tokens").alias("n_tokens"))
