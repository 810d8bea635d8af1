"""Token counts and alignments against the tokenizers' own libraries, and the filter audit against running every order."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
import sentencepiece
import tokenizers

from zipscope.llm.filter_audit import audit_filters, path_counts
from zipscope.llm.token_alignment import align_tokens
from zipscope.llm.token_counts import token_counts
from zipscope.llm.vocabularies import Vocabulary
from zipscope.session import run_dir

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json")
#: Made up to hold what tokenizers treat apart: white space of all kinds, special tokens, rare letters and long words.
TEXTS = [None, "", " ", "  a", " a b ", "a  b", "a   b c", "a\n b", "a \n b", "a  b 　c", "x <|endoftext|> y", "a<|endoftext|> b", "don't we're_x 'sa",
         "é ü, ß!", "a\x1c b \x1cc", "a ▁b", "12 34,5", "日本 語!", "a </s> <s> <unk> <0x0A> b", "a\tb  c\t d", "_a b_c __", "ab" * 50_000, "the cat, " * 9000, "the cat"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, ("en", None, "")[i % 3], "extra") for i, text in enumerate(TEXTS * 2)] + [(None, "the cat", "de", None)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, digest string").repartition(3)


def vocabulary(name: str) -> Vocabulary:
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def library(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return sentencepiece.SentencePieceProcessor(model_file=path) if name.endswith(".model") else tokenizers.Tokenizer.from_file(path)


@pytest.mark.parametrize("name", FILES)
def test_counts_are_those_of_the_library(spark, docs, name):
    own = library(name)
    count = (lambda text: len(own.encode(text))) if name.endswith(".model") else lambda text: len(own.encode(text, add_special_tokens=False))
    expected = sorted((-1 if r.doc_id is None else r.doc_id, len((r.text or "").encode()), count(r.text or "")) for r in docs.collect())
    cache = run_dir(spark, "counts")
    for _ in range(2):
        got = token_counts(docs, vocabulary(name), cache).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, *tuple(r)[1:]) for r in got) == expected
    assert spark.read.parquet(cache).count() == len({text or "" for text in TEXTS})


def test_a_cache_serves_several_tokenizers_and_no_documents(spark, docs):
    cache = run_dir(spark, "counts")
    counts = [token_counts(docs.where("doc_id = 12"), vocabulary(name), cache).first().n_tokens for name in FILES]
    assert counts == [token_counts(docs.where("doc_id = 12"), vocabulary(name), cache).first().n_tokens for name in FILES]
    assert spark.read.parquet(cache).count() == 3 and token_counts(docs.limit(0), vocabulary(FILES[0]), cache).count() == 0


def test_alignment_of_whole_texts(spark, docs):
    a, b = library(FILES[0]), library(FILES[1])
    a.encode_special_tokens = True
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in printable)}

    def spelt_a(i):
        return bytes(byte[c] for c in a.id_to_token(i))

    def spelt_b(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    def ends(ids, spelt):
        out, at = {}, 0
        for i in ids:
            at += len(spelt(i))
            out[at] = i
        return out

    found, links = [], Counter()
    for r in docs.collect():
        ids_a, ids_b = a.encode(f" {r.text}", add_special_tokens=False).ids, b.encode(r.text or "")
        if not r.text or not b"".join(map(spelt_a, ids_a)) == b"".join(map(spelt_b, ids_b)) == f" {r.text}".encode():
            found.append((r.doc_id, 0, 0, [], ""))
            continue
        ends_a, ends_b = ends(ids_a, spelt_a), ends(ids_b, spelt_b)
        both = sorted(ends_a.keys() & ends_b.keys())
        groups = ["|".join(",".join(str(i) for end, i in side.items() if low < end <= high) for side in (ends_a, ends_b)) for low, high in zip([0, *both], both)] if len(r.text) < 1000 else None
        pairs = [(ends_a[end], ends_b[end]) for end in both]
        links.update(pairs)
        found.append((r.doc_id, len(ids_a), len(ids_b), pairs, groups and hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = Counter()
    for (_, i), n in links.items():
        most[i] = max(most[i], n)
    expected = [(i, n_a, n_b, len(pairs), len(pairs), sum(links[p] == most[p[1]] for p in pairs), sum(links[p] for p in pairs), digest) for i, n_a, n_b, pairs, digest in found]
    got = {(r.doc_id, r.n_a): tuple(r) for r in align_tokens(docs, vocabulary(FILES[0]), vocabulary(FILES[1])).collect()}
    for row in expected:
        assert got[row[:2]][: 7 if row[7] is None else 8] == row[: 7 if row[7] is None else 8]
    assert align_tokens(docs.limit(0), vocabulary(FILES[0]), vocabulary(FILES[1])).count() == 0


def test_every_order_of_the_filters(spark):
    # Made up to fail each filter alone and together.
    plain, short = " ".join(f"w{i}" for i in range(120)), "ab cd"
    texts = [plain, plain, plain + " #", plain.upper(), "a " * 150, short, short, short, "AB CD &", None, "", "Ä" * 9]
    rows = [(i, text, ("en", "de", None, "")[i % 4], i) for i, text in enumerate(texts)]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(9)] + [(3, None, None), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, docs long")
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    judged, first, parts = {i: (q == 1, t == 1) for i, q, t in labels[:9]}, {}, defaultdict(list)
    for i, text, lang, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {letter for letter, failed in {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                                               "D": re.search(r"[#$%&*|]", text), "E": first.setdefault(text, i) < i}.items() if failed}
        parts[lang or ""].append((fails, *judged.get(i, (False, False))))
    expected = set()
    for part, all_rows in parts.items():
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            left = all_rows
            for step, letter in enumerate(order, 1):
                gone, left = [r for r in left if letter in r[0]], [r for r in left if letter not in r[0]]
                shapley[letter] += len(gone)
                steps.append((letter, part, "".join(order), step, len(left), len(gone), sum(letter in r[0] for r in all_rows) - len(gone),
                              sum(r[0] == {letter} for r in all_rows), sum(r[1] for r in gone), sum(r[2] for r in gone)))
        expected |= {(*step[1:], shapley[step[0]]) for step in steps}
    got = audit_filters(docs, table).collect()
    assert len(got) == 600 * len(parts) and set(map(tuple, got)) == expected
    repeated = audit_filters(docs.union(docs), table).where("filter_order = 'EABCD' AND step = 1").groupBy().sum("kept").first()[0]
    assert repeated == len({text or "" for text in texts}) and audit_filters(docs.limit(0), table).count() == 0
    assert path_counts(3)[0].tolist() == [1, 1, 1, 2, 1, 2, 2, 6] and path_counts(3)[1].tolist() == [6, 2, 2, 1, 2, 1, 1, 1]
