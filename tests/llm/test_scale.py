"""Cases that only larger tables show: long conversations, rare languages, many blocks of vectors, and counts beyond the frequent tokens."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from zipscope.llm import jobs, language_model, vector_search
from zipscope.llm.chat_format import format_conversations, render_turns, tagged_turns
from zipscope.llm.language_model import score_texts
from zipscope.llm.tables import labelled_sample
from zipscope.llm.url_rules import judge_urls
from zipscope.llm.vector_search import top_matches


@pytest.mark.parametrize("turns", [9, 10, 11, 12, 14, 40])
def test_a_template_that_rewrites_history_once_is_reported(spark, turns):
    def shortens_at_ten(messages):
        return "".join(f"{m['role']}: {m['text']}\n" for m in (messages[5:] if len(messages) == 10 else messages))

    rows = spark.createDataFrame([(1, t, "user", f"made up {t}") for t in range(turns)], "conv_id long, turn long, role string, text string")
    found = [r.turn for r in format_conversations(rows, shortens_at_ten).where("rewrites").orderBy("turn").collect()]
    assert found == [t for t in (9, 10) if t < turns]


def test_turns_out_of_a_templates_reach_change_nothing():
    turns = [{"role": "user", "text": f"made up {t}"} for t in range(30)]
    assert render_turns(turns, tagged_turns) == render_turns(turns, tagged_turns, 0) == render_turns(turns, tagged_turns, 4)


def test_every_turn_is_rendered_after_its_whole_history():
    """A template that numbers turns and rewrites all of them once looks further back than it was said to."""
    def numbered(messages):
        return "".join(f"{'*' * (len(messages) > 20)}{i} {m['text']}\n" for i, m in enumerate(messages))

    turns = [{"role": "user", "text": f"made up {t}"} for t in range(20)]
    assert "".join(p["piece"] for p in render_turns(turns, numbered, 3)) == numbered(turns)
    assert [p["rewrites"] for p in render_turns([*turns, *turns], numbered, 3)] == [t == 20 for t in range(40)]


def test_the_conversation_job_renders_whole_histories(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(jobs.chat_format, "format_conversations", lambda rows, *settings, **named: seen.append((settings, named)) or format_conversations(rows, *settings, **named))
    rows = spark.createDataFrame([(1, t, "assistant", f"made up {t}") for t in range(30)], "conv_id long, turn long, role string, text string")
    assert jobs.conversation_digests(rows).first().n_turns == 30 and seen == [((), {})]


def test_vectors_are_searched_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARE", 50)
    monkeypatch.setattr(vector_search, "BLOCK", 20)
    monkeypatch.setattr(vector_search, "QUERIES", 7)
    rng = np.random.default_rng(4)
    x = rng.integers(-9, 9, (400, 6)).astype(float)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>")
    expected = [(q, k + 1, i, -s) for q in range(0, 400, 20)
                for k, (s, i) in enumerate(sorted((-int(x[q] @ x[i]), i) for i in range(400) if i != q)[:5])]
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    for k, v in zip(old, ("-1", "false")):
        spark.conf.set(k, v)
    try:
        found = top_matches(vectors, vectors.where("vec_id % 20 = 0"))
        assert sorted(map(tuple, found.collect())) == expected
        assert "SortMergeJoin [block" in (plan := found._jdf.queryExecution().executedPlan().toString()) and "share" in plan
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_packed_vectors_are_small_and_never_gathered_on_the_driver(spark):
    vectors = spark.range(3000).selectExpr("id AS vec_id", "transform(sequence(1, 64), i -> CAST(hash(id, i) % 900 AS DOUBLE)) AS vector")
    found = top_matches(vectors, vectors.where("vec_id % 50 = 0"))
    assert found.count() == 300 and "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    batch = pa.RecordBatch.from_pydict({"block": [0] * 100, "vec_id": range(100), "vector": [[900.0] * 64] * 100})
    rows = list(vector_search._pack([batch], 64, 100))
    assert len(rows) == 1 and rows[0].nbytes < 100 * 140


def test_numbers_of_any_size_are_packed_whole():
    for top in (32_767, 32_768, 2.0**31, 2.0**52):
        batch = pa.RecordBatch.from_pydict({"block": [0, 0], "vec_id": [5, 6], "vector": [[top, -1.0], [-top]]})
        row = next(vector_search._pack([batch], 2, 9))
        ids, x = vector_search._unpack(row["ids"][0].as_buffer(), row["vectors"][0].as_buffer(), 2)
        assert ids.tolist() == [5, 6] and x.tolist() == [[top, -1.0], [-top, 0.0]]


def test_rare_languages_are_among_the_labelled_documents(spark):
    rows = [(i, "x", "rare" if i % 1000 == 7 else ("one", "two")[i % 2]) for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    drawn = Counter(r.lang for r in labelled_sample(docs.select("doc_id", "lang"), docs, 60, "lang").collect())
    assert drawn["rare"] == 5 and sum(drawn.values()) == 60 and min(drawn["one"], drawn["two"]) >= 10


@pytest.mark.parametrize("frequent", [1 << 16, 40])
def test_scores_by_counts_alone(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    rng = random.Random(8)
    texts = {i: " ".join("".join(rng.choices("abAB", k=rng.randint(1, 5))) for _ in range(rng.randint(0, 60))) for i in range(80)} | {90: None, 91: "", 92: "É new\tab"}
    train = {i for i in texts if zlib.crc32(str(i).encode()) % 10}
    tokens = {i: [*(x or "").encode().lower().split(), None] for i, x in texts.items()}
    counts = Counter(t for i in train for t in tokens[i])
    total = sum(counts.values())
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, docs.where("crc32(cast(doc_id as string)) % 10 <> 0")).collect()}
    for i, here in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in here)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(here), sum(t in counts for t in here), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0


def test_url_rules_against_trying_every_rule(spark):
    rng = random.Random(12)
    rules = {(".".join(rng.choices("abc", k=rng.randint(1, 3))), "/" + "".join(rng.choices("xy/", k=rng.randint(0, 3)))): rng.choice(("allow", "block")) for _ in range(60)}
    pages = [(i, ".".join(rng.choices("abc", k=rng.randint(1, 4))), "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))) for i in range(600)]
    table = spark.createDataFrame([(v, h, p) for (h, p), v in rules.items()], "verdict string, host string, path string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(spark.createDataFrame([(i, f"http://{h}{p}?q") for i, h, p in pages], "page_id long, url string"), table).collect()}
    for i, host, path in pages:
        fits = [(h, p) for h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(((len(h + p), rules[h, p] == "block") for h, p in fits), default=None)
        rule, verdict = got[i]
        assert (best is None and (rule, verdict) == (None, "allow")) or (len(rule), verdict == "block") == best, (host, path)
        assert best is None or rule in {h + p for h, p in fits if rules[h, p] == verdict}
