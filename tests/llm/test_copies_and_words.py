"""Repeated passages, token alignment and spelling variants against brute-force versions; all texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from kg_audit.llm import alignment, packing, passages, spelling
from kg_audit.llm.tokens import encoder, tokenizer_dir
from tokenizers import Tokenizer

DOCS = "doc_id long, text string, n_removed int, `key` int"


def prose(seed: int, n: int, letters: str = "abcdefghij") -> str:
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list(letters), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Shared passages, whole copies, a text that repeats itself, nulls, repeated ids and rows, and clashing columns."""
    shared = prose(1, 70)
    texts = [
        (1, prose(2, 30) + "\n\t " + shared + " " + prose(3, 10)),
        (2, shared + " " + prose(4, 200)),
        (3, prose(5, 20) + " " + shared[:-1] + "Z " + prose(6, 3)),
        (4, " ".join(shared.split()[:49]) + " " + prose(7, 5)),
        (5, prose(4, 200)),
        (6, prose(4, 200)),
        (6, prose(4, 200)),
        (7, "a " * 300),
        (8, "a " * 120),
        (9, None),
        (10, ""),
        (11, " \n "),
        (None, shared),
        (None, None),
        (12, prose(8, 30_000)),
        (13, "Own words. " + prose(8, 30_000)),
        (14, "short copy"),
        (15, "short copy"),
    ]
    return spark.createDataFrame([(i, t, 7, 1) for i, t in texts], DOCS).repartition(3)


@pytest.mark.parametrize("length", [1, 7, 50, 64, 101])
def test_passages_of_smaller_ids_are_removed(docs, length):
    rows = docs.collect()
    first: dict[tuple, int] = {}
    words = [re.findall("[^\x20\x09-\x0d]+", r["text"] or "") for r in rows]
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in rows]
    for i, w in zip(ids, words):
        for k in range(len(w) - length + 1):
            window = tuple(w[k : k + length])
            first[window] = min(first.get(window, i), i)
    expected = []
    for i, w in zip(ids, words):
        hit = [k for k in range(len(w) - length + 1) if first[tuple(w[k : k + length])] < i]
        covered = {k + j for k in hit for j in range(length)}
        expected.append((i, len(covered), [x for k, x in enumerate(w) if k not in covered]))
    found = passages.remove_repeated_passages(docs, length, removed="lost")
    assert found.columns == [*docs.columns, "lost"]
    got = [(-1 if r["doc_id"] is None else r["doc_id"], r["lost"], (r["text"] or "").split()) for r in found.collect()]
    assert sorted(got) == sorted(expected)


def test_texts_that_lose_nothing_are_unchanged(docs):
    found = {r["doc_id"]: r["text"] for r in passages.remove_repeated_passages(docs.filter("doc_id in (9, 11, 14, 15)")).collect()}
    assert found == {9: None, 11: " \n ", 14: "short copy", 15: "short copy"}


def test_alignment_matches_a_direct_count(spark):
    texts = [prose(i % 30, 40, "aeioutrs") for i in range(90)] + ["It's odd: naïve 日本語 ", "a<s>b <|endoftext|>", "sign ▁ lost", " " * 200_000 + "x", "", None]
    rows = [(i % 80, t) for i, t in enumerate(texts)]
    align = alignment.aligner(tokenizer_dir())
    known = Tokenizer.from_file(f"{tokenizer_dir()}/byte_bpe_50k.json")
    known.encode_special_tokens = True

    def ends(pieces):
        return np.cumsum([len(p) for p in pieces]).tolist()

    linked, counts = [], Counter()
    for _, text in rows:
        second = align.second.encode(text) if text else []
        whole = b"".join(align.pieces[i] for i in second).decode()
        first = known.encode(" " + text, add_special_tokens=False).ids if text and whole == " " + text else []
        second = second if first else []
        at = dict(zip(ends([align.first.encoding.decode_single_token_bytes(i) for i in first]), first))
        links = [(at[e], b) for e, b in zip(ends([align.pieces[i] for i in second]), second) if e in at]
        counts.update(links)
        linked.append((len(first), len(second), links))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = [
        (i, a, b, len(links), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links))
        for (i, _), (a, b, links) in zip(rows, linked)
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = alignment.alignment(table).collect()
    assert sorted(tuple(r)[:7] for r in got) == sorted(expected)
    pairs = {r["pair"]: (r["n_documents"], r["n_links"]) for r in alignment.pair_counts(alignment.build_index(table)).collect()}
    holders = Counter(p for _, _, links in linked for p in set(links))
    assert pairs == {a << 16 | b: (holders[a, b], n) for (a, b), n in counts.items()}


def test_groups_are_written_in_order():
    align = alignment.aligner(tokenizer_dir())
    tokens = first, second, _, _ = align.tokens("misaligned tokenizations")
    groups = [g.split("|") for g in align.groups(*tokens).split(";")]
    assert ",".join(g[0] for g in groups) == ",".join(map(str, first))
    assert ",".join(g[1] for g in groups) == ",".join(map(str, second))


def test_full_bitmaps_hold_the_same_places():
    for n in (3, 5000):
        places = np.arange(0, 10 * n, 10)
        held = alignment._bitmap(places)
        assert alignment._places(alignment.pa.array([held]))[0].tolist() == places.tolist()
        assert len(held) == (2 * n if n == 3 else alignment.BITMAP_BYTES)


@pytest.mark.parametrize("limit", [4000, 5])
def test_spelling_variants_match_all_comparisons(spark, limit):
    def near(a, b):
        if len(a) < len(b):
            a, b = b, a
        cut = [a[:i] + a[i + 1 :] for i in range(len(a))]
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(a) == len(b) + 1 and b in cut

    random = np.random.default_rng(3)
    words = sorted({"".join(random.choice(list("abé"), n)) for n in random.integers(5, 9, 400)})
    counts = {w: int(n) for w, n in zip(words, random.integers(3, 60, len(words)))}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [("rarewords",), ("abc",), (None,)]
    expected = {}
    for word, n in counts.items():
        others = [w for w in words if near(word, w)]
        form = min(others, key=lambda w: (-counts[w], w), default=None)
        expected[word] = (form if form and counts[form] >= 2 * n else None, len(others))

    def root(word):
        return root(expected[word][0]) if expected[word][0] else word

    table = spark.createDataFrame(rows, "word string")
    if limit < 4000:
        got = {r["word"]: r["n_near"] for r in spelling.near_words(spelling.vocabulary(table), limit).collect()}
        assert got == {w: n for w, (_, n) in expected.items() if n}
        return
    for r in spelling.group_variants(table).collect():
        form, n_near = expected.pop(r["word"])
        assert (r["form"], r["n"], r["n_near"], r["form_n"]) == (form, counts[r["word"]], n_near, counts.get(form))
        expected[r["word"]] = (form, n_near)
        assert r["root"] == root(r["word"])


def test_letter_runs_keep_accented_capitals(spark):
    text = spark.createDataFrame([("Größe ÉCLAIR_x2 don't",), (None,)], "text string")
    runs = text.select(spelling.letter_runs(text["text"]).alias("runs")).collect()
    assert [r["runs"] for r in runs] == [["größe", "Éclair", "x", "don", "t"], []]
    assert spelling.text_variants(text).count() == 0


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_texts_with_very_long_runs_of_blanks_are_packed_whole(spark, blank):
    text = blank * 2_000_000 + "end"
    found = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in sorted(found, key=lambda r: r["start"])])
    assert encoder(tokenizer_dir()).encoding.decode(ids[:-1].tolist()) == text and ids[-1] == 0


@pytest.mark.parametrize("job", [passages.remove_repeated_passages, alignment.alignment, spelling.text_variants])
def test_empty_tables_have_empty_results(docs, job):
    assert job(docs.filter("false")).count() == 0
