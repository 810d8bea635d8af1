"""The stages of the corpus pipeline on small made-up documents."""

import random
import tracemalloc

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline as P
from zipscope.llm.benchmark_leaks import benchmark_leaks
from zipscope.llm.language_model import score_texts
from zipscope.llm.repeated_passages import remove_repeated_passages
from zipscope.llm.words import chunks

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 100) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", f"s{i}", len(text or "")) for i, text in rows], DOCS)


def test_documents_four_fifths_alike_are_near_duplicates(spark, sf001):
    rows = []
    for k in range(20):
        text = prose(k)
        # 96 shingles each, 86 of them shared: a similarity of 86 / 106 = 0.81.
        rows += [(2 * k, " ".join(text)), (2 * k + 1, " ".join([*text[:30], "new", *text[31:60], "new", *text[61:]]))]
    kept = P.drop_near_duplicates(spark, table(spark, rows), sf001).collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 40, 2))


def test_repeated_rows_are_one_document(spark, sf001):
    docs = table(spark, [(1, " ".join(prose(1)))] * 5 + [(2, " ".join(prose(2)))])
    assert sorted(r.doc_id for r in P.drop_near_duplicates(spark, docs, sf001).collect()) == [1, 2]
    assert sorted(map(tuple, P.cut_repeated_passages(spark, docs, sf001).collect())) == sorted(map(tuple, docs.collect()))


def test_rows_without_an_id(spark, sf001):
    passage = " ".join(prose(9, 30))
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").where("text IS NOT NULL").orderBy("item_id").first()
    docs = table(spark, [(1, f"{' '.join(prose(1))} {passage}"), (None, f"{' '.join(prose(2))} {passage}"), (None, " ".join(prose(3))), (None, item.text)])
    assert {(r.doc_id, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).where("n_words > 99").collect()} == {(1, 130, 0), (None, 130, 30), (None, 100, 0)}
    assert sorted(r.n_tokens for r in score_texts(docs, docs).where("doc_id IS NULL").collect())[-2:] == [101, 131]
    assert (None, item.item_id) in {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, spark.read.parquet(f"{sf001}/benchmark.parquet")).collect()}
    for stage, n in ((P.drop_toxic, 4), (P.drop_near_duplicates, 4), (P.cut_repeated_passages, 4), (P.drop_benchmark_leaks, 3)):
        assert stage(spark, docs, sf001).count() == n, stage


def test_columns_of_any_name_stay(spark, sf001):
    names = ["_key", "key", "had_text", "row", "rejected", "copies", "_copies", "columns", "slot", "_id", "d", "k"]
    docs = table(spark, [(i, " ".join(prose(i))) for i in range(4)] + [(4, None), (5, "")]).selectExpr("*", *(f"doc_id AS {name}" for name in names))
    expected = sorted(map(tuple, docs.collect()), key=str)
    for stage in (P.drop_toxic, P.drop_near_duplicates, P.cut_repeated_passages, P.drop_benchmark_leaks):
        assert sorted(map(tuple, stage(spark, docs, sf001).collect()), key=str) == expected, stage
    mixed = P.mix(spark, docs.withColumn("copy", F.lit("old")), sf001)
    assert mixed.columns == [*docs.columns, "copy"] and all(len({r[name] for name in names}) == 1 for r in mixed.collect())


def test_no_repeated_passage_stays_beside_a_benchmark_item(spark, sf001):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").where("size(split(text, ' ')) > 30")
    item, passage = items.orderBy("item_id").first().text, " ".join(prose(9, 60))
    docs = table(spark, [(1, f"{' '.join(prose(1))} {item}"), (2, f"{' '.join(prose(2))} {item}"), (3, f"{' '.join(prose(3))} {passage}"),
                         (4, f"{' '.join(prose(4))} {passage} {item[:-1]}"), (5, f"{' '.join(prose(5))} {passage}")])
    cut = P.cut_repeated_passages(spark, docs, sf001)
    assert remove_repeated_passages(cut).where("n_removed > 0").count() == 0
    assert {r.doc_id: len(r.text.split()) for r in P.drop_benchmark_leaks(spark, cut, sf001).collect()} == {3: 160, 5: 100}
    assert 1 in {r.doc_id for r in cut.collect()}


def test_all_stages_one_after_another(spark, sf001):
    labels, items = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("labels", "benchmark"))
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = P.run(spark, sf001)
    kept = {r.doc_id for r in out.collect()}
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    leaks = {r.doc_id for r in benchmark_leaks(docs, items).where("score > 0.99").collect()}
    assert out.columns == [*docs.columns, "copy"] and len(kept & toxic) <= 0.1 * len(toxic) and not kept & leaks
    assert len(kept) > 0.5 * docs.count()


def test_functions_sent_to_tasks_stay_small():
    """Hashing words on the driver must not make every later task carry the tables used for it."""
    next(chunks(pa.array(["some words"])))[2].hashes()
    assert len(cloudpickle.dumps(lambda texts: [words.hashes() for *_, words in chunks(texts)])) < 100_000


def test_large_batches_need_little_working_memory():
    texts = pa.array([" ".join(prose(1))] * 10_000)
    tracemalloc.start()
    try:
        for *_, words in chunks(texts):
            words.hashes()
        assert tracemalloc.get_traced_memory()[1] < 40_000_000
    finally:
        tracemalloc.stop()
