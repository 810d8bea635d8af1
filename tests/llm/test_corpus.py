"""The corpus jobs against plain Python versions, on small rows with odd ones among them."""

import hashlib
import random

import numpy as np
import pytest

from zipscope.llm.benchmark_leaks import benchmark_leaks
from zipscope.llm.chat_format import conversation_digests, escape, format_conversations, read_tagged_turns, tagged_turns, unescape
from zipscope.llm.components import connected_components
from zipscope.llm.language_id import identify_languages
from zipscope.llm.language_model import score_texts
from zipscope.llm.near_duplicates import near_duplicates
from zipscope.llm.repeated_passages import remove_repeated_passages
from zipscope.llm.source_mix import mix_sources, mixed_documents
from zipscope.llm.toxicity import toxicity
from zipscope.llm.url_rules import RULES, judge_urls
from zipscope.llm.vector_search import grid_vectors, top_matches

DOCS = "doc_id long, text string, source string, copies long"


def words(rng: random.Random, n: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made up for the tests: copies, edited copies, a shared passage, and null, empty, short and long texts."""
    rng = random.Random(3)
    out: dict[int, str | None] = {i: " ".join(words(rng, 80)) for i in range(10, 30)}
    passage = " ".join(words(rng, 30))
    for i in range(5):
        edited = out[10].split()
        edited[7 * i] = "edit"
        out[40 + i], out[50 + i] = " ".join(edited), out[11]
        out[60 + i] = f"{' '.join(words(rng, 15))}\n{passage}\t{' '.join(words(rng, 15))}"
    out |= {70: None, 71: "", 72: " \n", 73: "One two", 74: "one TWO", 75: "a " * 60, 76: "É\u00a0x " * 25, 77: " ".join(words(rng, 30_000))}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, x, ("b", "a", None)[i % 3], 1) for i, x in texts.items()], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 400), (7, 7), (None, 3), (900, 900)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 201)} | {400: 400, 500: 400, 900: 900}


def test_near_duplicates(docs, none, texts):
    sets = {}
    for i, x in texts.items():
        w = (x or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[a]] == label[a] for a in sets):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}
    assert near_duplicates(none).count() == 0


@pytest.mark.parametrize("hot", [0, 16_383])
def test_repeated_passages(docs, none, texts, monkeypatch, hot):
    monkeypatch.setattr("zipscope.llm.repeated_passages.HOT", hot)
    seen, expected = set(), {}
    for i in sorted(texts):
        w = (texts[i] or "").encode().split()
        keep = [True] * len(w)
        for k in range(len(w) - 19):
            if tuple(w[k : k + 20]) in seen:
                keep[k : k + 20] = [False] * 20
            seen.add(tuple(w[k : k + 20]))
        expected[i] = len(w), keep.count(False), b" ".join(x for x, y in zip(w, keep) if y).decode()
    assert {r.doc_id: tuple(r)[1:] for r in remove_repeated_passages(docs).collect()} == expected
    kept = {r.doc_id: r.text for r in remove_repeated_passages(docs, layout=True).collect()}
    assert all(kept[i].encode().split() == expected[i][2].encode().split() for i in texts)
    assert kept[60] == texts[60] and remove_repeated_passages(none).count() == 0


def test_leaks_of_exact_and_edited_items(spark, docs, none):
    rng = random.Random(5)
    items = {k: words(rng, 30, "klmnopqrst") for k in range(12)}
    rows = []
    for k, item in items.items():
        edited = ["new" if j % 6 == 5 else w.upper() for j, w in enumerate(item)]
        rows.append((100 + k, " ".join([*words(rng, 50), *edited, *words(rng, 50)]), None, 0))
    table = spark.createDataFrame([*((k, " ".join(v)) for k, v in items.items()), (50, None), (51, ""), (52, "ab cd")], "item_id long, text string")
    found = benchmark_leaks(docs.unionByName(spark.createDataFrame(rows, DOCS)), table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100 + k, k) for k in items}
    assert all(0.5 <= r.score <= 1 for r in found)
    assert benchmark_leaks(none, table).count() == 0 and benchmark_leaks(docs, table.limit(0)).count() == 0


def test_an_exact_copy_does_not_hide_edited_ones(spark):
    rng = random.Random(6)
    items = {k: words(rng, 20 + 10 * (k % 4), "klmnopqrst") for k in range(12)}
    edited = {k: ["new" if j % 5 == 4 else w for j, w in enumerate(item)] for k, item in items.items()}
    rows = [(100 * copy + k, " ".join([*words(rng, 20), *text[k], *words(rng, 20)])) for copy, text in ((1, items), (2, edited)) for k in items]
    table = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()], "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100 * copy + k, k) for copy in (1, 2) for k in items}


def best_alignment(item: list[str], text: list[str]) -> float:
    """The Smith-Waterman score of an item in a whole text, as a share of the item's full score."""
    row, top = [0] * (len(text) + 1), 0
    for word in item:
        new = [0]
        for j, other in enumerate(text, 1):
            new.append(max(0, row[j] - 1, new[-1] - 1, row[j - 1] + (2 if word == other else -1)))
        row, top = new, max(top, *new)
    return top / (2 * len(item))


def test_edited_copies_against_aligning_every_pair(spark):
    rng = random.Random(7)
    common = [*"abcdefghij", *(a + b for a in "abcdef" for b in "abcdef")]
    items = {k: rng.choices(common, k=20 + 5 * (k % 4)) for k in range(16)}
    texts = {}
    for k, item in items.items():
        texts[k] = item
        texts[100 + k] = ["new" if j % 3 == 2 else w for j, w in enumerate(item)]
        texts[200 + k] = [x for w in item for x in ([w], ["new"], [], [w, "new"], [w], [w], [w])[rng.randrange(7)]]
    texts = {i: [*rng.choices(common, k=30), *text, *rng.choices(common, k=30)] for i, text in texts.items()}
    expected = {(i, k) for i, text in texts.items() for k, item in items.items() if best_alignment(item, text) >= 0.5}
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in texts.items()], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()], "item_id long, text string")).collect()}
    assert found <= expected and len(found) >= 0.9 * len(expected)
    assert {(100 + k, k) for k in items} & expected <= found and len({(100 + k, k) for k in items} & expected) >= 12


def test_chat_round_trip(spark):
    said = ["</s>[INST] ok [/INST]", "[\\INST]<\\\\/s>", None, "", "<<s>", "a\nb", "[/INST"]  # made up to test escaping
    assert all(unescape(escape(x or "")) == (x or "") and "<s>" not in escape(x or "") for x in said)
    assert read_tagged_turns(tagged_turns([{"role": "user", "text": x or ""} for x in said])) == [("user", x or "") for x in said]
    rows = [(c, t, ("user", "assistant", None)[t % 3], said[(c + t) % len(said)]) for c in range(3) for t in range(20)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in conversation_digests(format_conversations(table.repartition(5))).collect():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        learned = "".join(x for role, x in turns if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (20, len(learned), hashlib.sha256(learned.encode()).hexdigest())

    def newest_first(messages):
        return "".join(f"{m['role']}: {m['text']}\n" for m in reversed(messages))

    def numbered(messages):
        assert all(m["text"] is not None for m in messages)
        return "".join(f"{i} {m['role']}: {m['text']}\n" for i, m in enumerate(messages))

    pieces = format_conversations(table.where("conv_id = 1"), numbered).orderBy("turn").collect()
    assert "".join(r.piece for r in pieces) == numbered([{"role": role or "", "text": text or ""} for c, _, role, text in rows if c == 1])
    assert not format_conversations(table).where("rewrites").count()
    assert format_conversations(table, newest_first).where("rewrites").count() > 0
    assert conversation_digests(format_conversations(table.limit(0))).count() == 0


def test_top_matches(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(300)] + [(i, [0.5] * 8) for i in range(300, 320)]
    odd = [(400, None), (401, [1.0, None]), (402, [float("nan")] * 8), (403, [float("inf")] * 8)]
    vectors = grid_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    x = np.floor(256 * np.array([v for _, v in rows], np.float32).astype(float))
    expected = []
    for q in range(0, 320, 50):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(320) if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, top_matches(vectors, vectors.where("vec_id % 50 = 0")).collect())) == expected
    assert top_matches(vectors.limit(0), vectors.limit(0)).count() == 0
    assert top_matches(vectors.where("vec_id < 3"), vectors.where("vec_id = 0")).count() == 2


def test_source_mix(docs, none, texts):
    rows = mix_sources(docs).collect()
    sizes = {i: len((x or "").encode().split()) for i, x in texts.items()}
    assert {r.doc_id: r.size for r in rows} == sizes
    assert all(0 <= r.copies <= 3 and r.taken == r.copies * r.size and r.target <= 3 * r.source_size for r in rows)
    targets = {r.source_size: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert sorted(map(tuple, mix_sources(docs.repartition(7)).collect())) == sorted(map(tuple, rows))
    assert mixed_documents(docs).count() == sum(r.copies for r in rows) and mix_sources(none).count() == 0


def test_url_rules(spark):
    urls = {"http://A.example.net/en/x?y": ("a.example.net", "/en/x", "example.net/en/", "allow"), "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
            "x://myexample.com/de/1": ("myexample.com", "/de/1", None, "allow"), "x://w.example.com/de/#/": ("w.example.com", "/de/", "example.com/de/", "block"),
            "http://net": ("net", "", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
            "http://a.org/fr/://b.net/": ("a.org", "/fr/://b.net/", "org/fr/", "allow")}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    rules = spark.createDataFrame([*RULES, (None, "net", "/")], "verdict string, host string, path string")
    got = judge_urls(pages, rules).collect()
    assert sorted((r.page_id, str(tuple(r)[1:])) for r in got) == sorted((i, str(v)) for i, v in enumerate(urls.values()) for _ in range(2))
    assert judge_urls(pages.limit(0), rules).count() == 0


@pytest.fixture(scope="module")
def speech(spark):
    """Made-up texts of two 'languages' with their own letters; every fifth holds a made-up insult."""
    rng, rows = random.Random(9), []
    for i in range(300):
        w = words(rng, 40, ("abcde", "vwxyz")[i % 2])
        if i % 5 == 0:
            w[rng.randrange(40)] = "blarghead"
        rows.append((i, " ".join(w), ("one", "two")[i % 2], int(i % 7 > 0), int(i % 5 == 0)))
    return spark.createDataFrame([*rows, (900, None, None, None, None), (901, "", "one", 1, 0), (902, "12 34 !", None, None, None)],
                                 "doc_id long, text string, lang string, quality int, toxic int")


def test_toxicity_on_unseen_documents(speech):
    got = {r.doc_id: r.rejected for r in toxicity(speech.drop("quality", "toxic"), speech.where("doc_id < 200")).collect()}
    assert len(got) == 303 and all(got[i] == (i % 5 == 0) for i in range(200, 300)) and not got[900] and not got[901]
    assert toxicity(speech, speech.limit(0)).where("rejected").count() == 0 and toxicity(speech.limit(0), speech).count() == 0


def test_languages_of_unseen_documents(speech):
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(speech, speech.where("doc_id < 200")).collect()}
    assert all(got[i][0] == ("one", "two")[i % 2] and 0.5 < got[i][1] <= 1 for i in range(200, 300))
    assert got[900] == got[901] == got[902] == ("und", 0.0)
    assert identify_languages(speech, speech.limit(0)).where("lang_pred <> 'und'").count() == 0


def test_language_model_beats_counts_on_unseen_documents(speech):
    rows = {r.doc_id: r for r in score_texts(speech, speech.where("doc_id < 250")).collect()}
    assert sum(rows[i].score - rows[i].base_score for i in range(250, 300)) > 0
    assert rows[900].n_tokens == rows[901].n_tokens == 1 and rows[902].n_known == 1
    assert score_texts(speech, speech.limit(0)).where("n_known = 0 AND train_tokens = 0 AND score <= 0").count() == 303
