"""Page text against plain versions, and the stored results of the training order and the pipeline; all texts are made up."""

from __future__ import annotations

import os
import random
import time
import zlib
from functools import cache

import corpus_pipeline
import numpy as np
import pytest
from kg_audit.llm import pages, training_order
from kg_audit.llm.tokens import encoder, tokenizer_dir


@pytest.mark.parametrize("part", ["<div>x", "<a ", '<a "', "<script ", "<article>x", "<li>x<div>", "</div>", "<!"])
def test_time_grows_with_the_page(part):
    start = time.process_time()
    pages.text_blocks(part * 100_000)
    assert time.process_time() - start < 20


def test_shared_lines_are_a_longest_common_subsequence():
    draw = random.Random(3)
    for _ in range(300):
        one, two = (["abcd"[draw.randrange(4)] for _ in range(draw.randrange(12))] for _ in range(2))

        @cache
        def longest(i, j, one=tuple(one), two=tuple(two)):
            if i == len(one) or j == len(two):
                return 0
            return max(longest(i + 1, j), longest(i, j + 1), (one[i] == two[j]) + longest(i + 1, j + 1))

        shared = sorted(pages.shared_lines(one, two))
        rest = iter(two)
        assert len(shared) == longest(0, 0) and all(one[i] in rest for i in shared)


def test_headers_of_an_article_stay():
    html = '<header class="header">Site</header><article><header class="entry-header"><h1 class="header">Title</h1></header><p>Story</article>'
    assert [text for text, _ in pages.text_blocks(html)] == ["Title", "Story"]


@pytest.mark.parametrize("first", ["/a", "/z"])
def test_pages_with_equal_urls_all_lose_the_menu(spark, first):
    rows = [(i, f"http://h{first}", f"<p>Menu</p><p>Story {i}</p>") for i in range(3)] + [(9, "http://h/m", "<p>Menu</p><p>Other</p>")]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    assert {r["page_id"]: r["text"] for r in found} == {0: "Story 0", 1: "Story 1", 2: "Story 2", 9: "Other"}


def test_page_text_does_not_depend_on_partitions(spark):
    rows = [(2 * i + j, f"http://host{i}/{j}", f"<p>Menu {i}</p><p>Story {i} {j}</p>") for i in range(40) for j in range(2)]
    rows += [(100 + i, "http://busy/same", "<p>Menu</p><p>Copy</p>") for i in range(30)] + [(200, "http://busy/other", "<p>Menu</p><p>End</p>")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    expected = {2 * i + j: f"Story {i} {j}" for i in range(40) for j in range(2)} | {100 + i: "Copy" for i in range(30)} | {200: "End"}
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for partitions in (1, 40):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            assert {r["page_id"]: r["text"] for r in pages.extract_text(df.repartition(partitions)).collect()} == expected
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@pytest.fixture
def tables(spark, tmp_path):
    draw = np.random.default_rng(5)
    words = ["".join(draw.choice(list("abcdefgh"), 6)) for _ in range(500)]
    rows = [(i, " ".join(draw.choice(words, 80)) + ".", "en", "s", 0) for i in range(60)]
    rows += [(60, rows[0][1], "en", "s", 0), (61, None, "en", "s", 0), (62, "too short", "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_pipeline_ends_in_token_ids_of_what_it_kept(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    kept = {r["doc_id"] for r in pieces}
    assert kept and not kept & {60, 61, 62}
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    for doc in kept:
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in sorted(pieces, key=lambda r: r["start"]) if r["doc_id"] == doc])
        assert encoder(tokenizer_dir()).encoding.decode(ids[:-1].tolist()) == texts[doc]


def test_training_order_writes_the_shards_it_names(spark, tables):
    folder = os.path.join(spark.conf.get("spark.checkpoint.dir"), "kg-audit")
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    rows = training_order.training_order_job(spark, tables).collect()
    (shards,) = (name for name in set(os.listdir(folder)) - before if name.startswith("training-shards"))
    order = {r["slot"]: r for r in training_order.training_order(spark.read.parquet(f"{tables}/documents.parquet")).collect()}
    for r in rows:
        part = os.path.join(folder, shards, f"shard={r['shard']}")
        (name,) = (n for n in os.listdir(part) if n.startswith("part-"))
        with open(os.path.join(part, name), "rb") as shard:
            read = training_order.read_sequences(shard, r["place"], 1).tobytes()
        assert zlib.crc32(read) == zlib.crc32(bytes(order[r["slot"]]["ids"]))
