"""Corpus operations against brute-force versions and written-out rows; every text here is made up for the tests."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from kg_audit.llm import language_model, lines, mixing, neighbours, packing, pages, quality, secrets, simhash, training_order
from kg_audit.llm.components import components
from kg_audit.llm.tokens import encoder, tokenizer_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, failed string, `key` int"


def prose(seed: int, n: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("abcdefghij"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, repeated rows and ids, an empty and a very long text, and extra columns whose names operators use."""
    long = prose(1, 30_000)
    copied = ". ".join(prose(i, 9) for i in range(20, 30))
    texts = [(1, prose(2, 80)), (1, prose(2, 80)), (1, "other text"), (2, copied), (3, "Own start. " + copied), (4, long)]
    texts += [(5, None), (6, ""), (None, prose(3, 60)), (None, None), (7, "a a a a a"), (8, prose(4, 60) + " ### $$$ %%%" * 9)]
    rows = [(i, t, None if i == 2 else "en", "s" if i != 3 else None, 0, "x", 1) for i, t in texts]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_quality_measures_match_a_direct_count(spark, docs):
    def direct(text):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(covered)

    texts = [(i, r["text"]) for i, r in enumerate(docs.collect())]
    found = quality.ledger(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    got = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_repeat_words"]) for r in found}
    assert got == {i: direct(t) for i, t in texts}


def test_quality_policy_and_ablation(docs):
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 1, 2, 3, 4]
    found = {r["rule"]: (r["n_failed"], r["n_only_this"]) for r in quality.ablation(quality.ledger(docs), quality.PROSE).collect()}
    assert found["symbols"] == (1, 1)
    assert found["too_short"][0] == 5


def test_repeated_lines_stay_once(docs):
    cleaned = lines.remove_repeated_lines(docs, removed="n_removed")
    assert cleaned.columns == [*docs.columns, "n_removed"]
    got = {(r["doc_id"], r["n_removed"]): r["text"] for r in cleaned.collect() if r["doc_id"] in (2, 3)}
    assert got[3, 10] == "Own start. "
    assert len(got[2, 0].split(". ")) == 10
    assert cleaned.count() == docs.count()


def test_a_shared_passage_holds_three_whole_pieces_wherever_it_stands():
    def windows(text):
        hashes = lines.text_windows(text)[0]
        return set(zip(hashes, hashes[1:], hashes[2:]))

    missed = 0
    for i in range(300):
        passage = prose(1000 + i, 50)
        one, two = (f"{prose(k + i, 20)} {passage} {prose(k + i + 400, 20)}" for k in (2000, 3000))
        missed += not windows(one) & windows(two)
        assert b"".join(lines.text_pieces(one)[0]).decode() == one
    assert missed <= 6


def test_short_texts_are_cut_together_as_if_alone(monkeypatch):
    random = np.random.default_rng(12)
    texts = [" ".join(random.choice(["a", "b.", "cé", "d", "e.", "\n", "", "f"], random.integers(40))) for _ in range(500)]
    texts = [None, "", *texts, "ends with a line feed\n", " ", "ends with a stop.", " starts with a blank", None]
    cut, calls = lines.text_pieces, []
    monkeypatch.setattr(lines, "text_pieces", lambda *some: calls.append(len(some)) or cut(*some))
    batch = pd.DataFrame({"id": range(len(texts)), "hash": 0, "text": texts})
    found = pd.concat(lines._windows(iter([batch])))
    assert calls == [len(texts)]
    alone = []
    for i, text in enumerate(texts):
        pieces = cut(text)[0]
        assert b"".join(pieces).decode() == (text or "")
        at = [k for k, piece in enumerate(pieces) if piece.strip(lines.ENDS)]
        alone += [(i, a, b) for a, b in zip(at, at[2:])]
    assert list(zip(found["id"], found["start"], found["end"])) == alone


def test_near_duplicates_match_all_comparisons(spark):
    texts = [(i, prose(i % 40, 60 + i // 40)) for i in range(200)] + [(200, None), (201, ""), (None, "")]
    found = simhash.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    prints = np.array([r["fingerprint"] for r in found]).view(np.uint64)
    root = np.arange(len(found))
    for _ in found:
        root = np.array([root[np.bitwise_count(prints ^ p) <= 4].min() for p in prints])
    ids = [r["doc_id"] if r["doc_id"] is not None else 10**9 for r in found]
    first = {r: min(i for i, s in zip(ids, root) if s == r) for r in set(root)}
    assert [r["component_id"] for r in found] == [first[r] for r in root]


def test_anchors_meet_for_up_to_four_bits():
    random = np.random.default_rng(5)
    one = random.integers(0, 1 << 63, 3000, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in random.choice(64, 4, replace=False)) for _ in one], np.uint64)
    met = set(zip(*map(np.ndarray.tolist, simhash.anchors(one)))) & set(zip(*map(np.ndarray.tolist, simhash.anchors(one ^ flips))))
    assert {i for _, i in met} == set(range(3000))


def test_one_document_stays_per_group(docs):
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect())[1] == 2  # two different texts share this id


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([*pairwise(range(50)), (70, 60), (60, 70)], "a long, b long")
    got = {r["node"]: r["root"] for r in components(links).collect()}
    assert got == {**dict.fromkeys(range(50), 0), 60: 60, 70: 60}
    assert components(links.filter("a < 0")).count() == 0


def test_mixing_reaches_the_targets(spark):
    rows = [(i, "word " * 50, "en" if i % 3 else "de", f"s{i % 2}") for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    targets = {"source": {"s0": 0.8, "s1": 0.2}, "lang": {"en": 0.5, "de": 0.5}}
    chosen = mixing.sampling_rates(table, targets).filter("selected").select("row.*").collect()
    assert abs(sum(r["source"] == "s0" for r in chosen) / len(chosen) - 0.8) < 0.05
    assert abs(sum(r["lang"] == "de" for r in chosen) / len(chosen) - 0.5) < 0.05


def test_a_tiny_cell_does_not_set_how_much_is_sampled(spark):
    rows = [("a", "en", 5e8), ("b", "de", 2.5e8), ("c", "de", 2.5e8 - 1000), ("c", "en", 1000.0)]
    cells = pd.DataFrame(rows, columns=["source", "lang", "tokens"])
    sampled = (lambda c: c["tokens"] * c["probability"])(mixing.calibrate(cells, ("source", "lang")))
    assert sampled.sum() > 0.95e9
    assert abs(sampled[0] / sampled.sum() - 0.483) < 0.02 and abs(sampled[1] / sampled.sum() - 0.259) < 0.01

    docs = [(i, "word " * 50, "en" if i % 2 or i == 2 else "de", "a" if i % 2 else "bc"[i // 2 % 2]) for i in range(4000)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    assert mixing.sample_to_targets(table).count() > 0.9 * 4000


def test_secrets_with_checksums(spark):
    body = "A1b2C3d4E5" * 3  # an invented token, not a real credential
    good, bad = f"ghp_{body}{secrets.checksum(body)}", f"ghp_{body}000000"
    text = f'İ password = "abcdef" token=abc:zz {good} {bad} AKIA{"Q" * 16} {"0f" * 12}'
    found = [(secrets.KINDS[k], text[a:b]) for a, k, b in secrets.find_secrets(text)]
    assert found == [("assign", 'password = "abcdef'), ("checked", good), ("access", "AKIA" + "Q" * 16), ("hex", "0f" * 12)]
    assert secrets.find_secrets(None) == []


def test_packing_is_an_exact_cover_without_padding(docs):
    found = packing.pack_documents(docs).collect()
    by_sequence: dict[int, list] = {}
    for r in found:
        assert len(r["ids"]) == 4 * r["length"]
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for parts in by_sequence.values():
        parts.sort(key=lambda r: r["offset"])
        ends = np.cumsum([r["length"] for r in parts])
        assert [r["offset"] for r in parts] == [0, *ends[:-1]]
        assert ends[-1] <= 1024 and int(ends[-1]).bit_count() == 1
    four = sorted((r["start"], bytes(r["ids"])) for r in found if r["doc_id"] == 4)
    text = next(r["text"] for r in docs.collect() if r["doc_id"] == 4)
    assert b"".join(ids for _, ids in four) == encoder(tokenizer_dir()).ids(text).astype("<u4").tobytes()


def test_ids_equal_the_reference_tokenizer():
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(f"{tokenizer_dir()}/byte_bpe_50k.json")
    for text in ("It's  odd:\n\n tabs\t and 123 naïve 日本語 ", "", "a <|endoftext|> b", prose(1, 500)):
        assert encoder(tokenizer_dir()).ids(text).tolist() == [*reference.encode(text, add_special_tokens=False).ids, 0]


def test_pages_lose_what_neighbours_share(spark):
    rows = [
        (1, "http://h/a/1", "<nav>x</nav><p>Top</p><p>one &amp; <b>on</b>ly</p><p>End</p>"),
        (2, "http://h/a/2", "<p>Top</p><p>two<p>more\n text</p><p>End</p>"),
        (3, "http://h/b", "<p>Top</p><article><h1>T</h1><p>Top</p></article><div class='comments'>hi</div>"),
        (4, None, None),
    ]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {1: "one & only", 2: "two\n\nmore text", 3: "T\n\nTop", 4: ""}


def test_text_outside_an_article_is_compared_too():
    page = pages.text_blocks("<p>Top</p><div>The story</div><article>Top</article><p>End</p>")
    other = pages.text_blocks("<p>Top</p><div>Another</div><article>The story</article><p>End</p>")
    assert pages.main_text(page, pages.outline(other)) == "The story\n\nTop"


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ('<div style="overflow:hidden"><p>Story</p></div>', ["Story"]),
        ('<div class="overflow-hidden content has-sidebar"><p>Story</p></div>', ["Story"]),
        ('<div class="sidebar"><article>Story</article></div><div class="site-footer">x</div>', ["Story"]),
        ('<article>A long story</article><aside><article>Other</article></aside>', ["A long story"]),
        ('<div><p class="ad">x<p>Story<ul><li class="ad">x<li>Item</ul></div>', ["Story", "Item"]),
        ('<div hidden>x</div><p style="display: none">x</p><i aria-hidden="true">x</i><b class=menu>x</b>Story', ["Story"]),
    ],
)
def test_only_side_parts_are_left_out(html, texts):
    assert [text for text, _ in pages.text_blocks(html)] == texts


def test_neighbours_recall_and_odd_vectors(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(2000, 24)).astype(np.float32)
    vectors[::2] = vectors[::200].repeat(100, axis=0) + vectors[::2] * np.float32(0.3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2100, [0.0] * 24), (2200, [float("nan")] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(table, every=100).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in range(0, 2000, 100):
        distance = np.linalg.norm(vectors.astype(float) - vectors[q].astype(float), axis=1)
        distance[q] = np.inf
        hits += len({*np.argsort(distance)[:10].tolist()} & {*got[q]})
    assert set(got) == set(range(0, 2000, 100)) and hits >= 0.9 * 200
    few = neighbours.nearest_neighbours(table.filter("vec_id < 5"), every=100).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2, 3, 4]


def test_an_overlong_vector_leaves_the_others_their_neighbours(spark):
    rows = [(i, [1.0, float(i)]) for i in range(5)] + [(100, [1.0, 2.0, 3.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), every=100).collect()
    assert sorted((r["query_id"], r["vec_id"]) for r in found) == [(0, 1), (0, 2), (0, 3), (0, 4)]


def test_recall_holds_for_vectors_of_mixed_lengths():
    random = np.random.default_rng(8)
    vectors = random.normal(size=(2000, 64))
    vectors *= random.lognormal(0, 0.5, (2000, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    batch = pd.DataFrame({"vec_id": range(2000), "embedding": list(vectors.astype(np.float32))})
    filed = pd.concat(neighbours._file(50, neighbours.TABLES, neighbours.PROBES, neighbours.SEED)([batch])).drop(columns="vector")
    filed = filed.explode("second").astype({"second": int, "is_row": bool})
    met = filed[~filed["is_row"]].merge(filed[filed["is_row"]], on=["place", "second"])
    got = met.groupby("id_x")["id_y"].agg(set)
    hits = 0
    for q in range(0, 2000, 50):
        distance = np.linalg.norm(vectors - vectors[q], axis=1)
        distance[q] = np.inf
        hits += len({*np.argsort(distance)[:10].tolist()} & got.get(q, set()))
    assert hits >= 0.9 * 400


def test_slots_are_a_permutation_and_shards_can_be_read_from_anywhere(docs, tmp_path):
    for n in (1, 2, 3, 17, 1000):
        assert sorted(training_order.slots(np.arange(n), n).tolist()) == list(range(n))
    order = training_order.training_order(docs, shard_sequences=5)
    rows = order.collect()
    assert [r["slot"] for r in rows] == list(range(len(rows)))
    training_order.write_shards(order, str(tmp_path / "shards"))
    (file,) = (tmp_path / "shards" / "shard=1").glob("part-*")
    with file.open("rb") as shard:
        assert training_order.read_sequences(shard, 2, 1).tobytes() == bytes(rows[7]["ids"])


def test_forward_recursion_sums_over_all_paths():
    random = np.random.default_rng(4)
    k, m = 3, 5
    start, step, emit = (random.dirichlet(np.ones(n), size) for n, size in ((k, None), (k, k), (m, k)))
    model = language_model.Model(start, step, emit)
    texts = [[0, 3, 1, 4], [2], [1, 1, 0]]

    def likelihood(text):
        ways = {(s,): start[s] * emit[s, text[0]] for s in range(k)}
        for c in text[1:]:
            ways = {(*w, s): p * step[w[-1], s] * emit[s, c] for w, p in ways.items() for s in range(k)}
        return np.log10(sum(ways.values()))

    lengths = np.array([len(t) for t in texts])
    got = language_model.log_likelihoods(np.concatenate(texts), lengths, model)
    assert np.allclose(got, [likelihood(t) for t in texts])


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    random = np.random.default_rng(6)
    worlds = [[f"w{i}" for i in range(50)], [f"v{i}" for i in range(50)]]
    rows = [(i, " ".join(random.choice(worlds[i % 2], 40))) for i in range(400)] + [(None, None), (401, "")]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    held = [r for r in found if r["held_out"]]
    assert len(found) == 402
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) + 5 * len(held)


@pytest.mark.parametrize(
    "job",
    [
        quality.ledger,
        lines.remove_repeated_lines,
        simhash.near_duplicates,
        mixing.sampling_rates,
        packing.pack_documents,
        secrets.scan_secrets,
        training_order.training_order,
        language_model.score_texts,
    ],
)
def test_empty_tables_have_empty_results(spark, docs, job):
    assert job(docs.filter("false")).count() == 0
    assert job(docs).count() > 0
