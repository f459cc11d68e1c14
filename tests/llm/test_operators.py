"""Corpus operators against brute force, exact round trips and odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import tempfile
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from epitrace.llm import chat_format, decontamination, exact_dedup, html_extraction, packing, sharding
from epitrace.llm import simhash_dedup, substring_dedup, toxicity
from epitrace.llm.components import connected_components
from epitrace.llm.jobs import TOXIC_FROM

SCHEMA = "doc_id long, text string, lang string, component_id int"  # one more column whose name clashes


def _words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = [_words(60, i) for i in range(12)]
    texts = [None, "", " \t ", "one", *base, base[0], base[0], base[1] + " end", base[2][:200] + " " + _words(30, 99), "x" * 50_000, _words(6000, 5)]
    return spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)


def _texts(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_shards_are_even_and_keep_copies_together(docs):
    texts = _texts(docs.where("length(text) < 1000 or text is null"))
    rows = sharding.shard_by_bytes(docs.where("length(text) < 1000 or text is null"), shards=3).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(3)]
    assert max(sizes) - min(sizes) <= 2 * max(len(t) * 3 for t in texts.values())
    for s in range(3):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    by_text = {}
    for r in rows:
        by_text.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert all(len(s) == 1 for s in by_text.values())


def test_text_with_most_bytes_gets_its_own_shard(spark):
    rows = [(i, "copy" * 50, None, None) for i in range(40)] + [(100 + i, _words(20, i), None, None) for i in range(30)]
    got = sharding.shard_by_bytes(spark.createDataFrame(rows, SCHEMA), shards=4).collect()
    assert len({r.shard for r in got if r.doc_id < 100}) == 1
    assert {r.shard for r in got} == {0, 1, 2, 3}


def test_exact_dedup_continues_an_index(spark, docs):
    index = exact_dedup.DigestIndex(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/index", buckets=4)
    texts = _texts(docs)
    largest = {t: max(i for i, x in texts.items() if x == t) for t in texts.values()}
    got = {r.doc_id: r for r in exact_dedup.dedup_exact(docs, index).collect()}
    assert {i: r.keep_id for i, r in got.items()} == {i: largest[t] for i, t in texts.items()}
    later = spark.createDataFrame([(500, texts[5], None, None), (501, "new", None, None)], SCHEMA)
    assert [r.doc_id for r in exact_dedup.drop_copies(later, index).collect()] == [501]


def test_dropping_a_copy_leaves_other_texts_of_its_id(spark):
    rows = [(1, "a", "x"), (1, "b", "x"), (2, "a", "x"), (None, "c", "x"), (None, None, "x"), (3, "", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, text_sha256 string")  # one name clashes
    assert {tuple(r)[:2] for r in exact_dedup.drop_copies(frame).collect()} == {(1, "b"), (2, "a"), (None, "c"), (3, "")}


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert all(got[i] == 0 for i in range(1, 41)) and all(got[100 + i] == 100 for i in range(1, 50))


def test_close_fingerprints_match_brute_force(spark):
    rng = np.random.default_rng(3)
    seeds = rng.integers(-(2**63), 2**63 - 1, 40)
    values = {int(s) for s in seeds}
    for s in seeds[:20]:
        for _ in range(6):
            flips = rng.choice(64, rng.integers(1, 7), replace=False)
            values.add(int(np.int64(s) ^ np.bitwise_xor.reduce(np.left_shift(np.uint64(1), flips.astype(np.uint64))).astype(np.int64)))
    ids = np.array(sorted(values))
    near = np.bitwise_count((ids[:, None] ^ ids[None, :]).view(np.uint64)) <= 4
    label = ids.copy()
    while True:
        smaller = np.array([label[row].min() for row in near])
        if (smaller == label).all():
            break
        label = smaller
    frame = spark.createDataFrame([(int(i),) for i in ids], "fingerprint long")
    links = simhash_dedup.close_links(frame, 4, block=8)
    got = dict(map(tuple, connected_components(links).collect()))
    assert {int(i): got.get(int(i), int(i)) for i in ids} == dict(zip(ids.tolist(), label.tolist(), strict=True))


def test_near_duplicates_take_odd_texts(docs):
    rows = {r.doc_id: r for r in simhash_dedup.near_duplicates(docs).collect()}
    assert len(rows) == docs.count()
    assert rows[0].fingerprint == rows[1].fingerprint == "0" * 16 and rows[2].component_id == 0
    assert rows[16].component_id == rows[17].component_id == 4


def test_repeats_match_brute_force(docs):
    seen, expected = set(), {}
    for doc_id, text in sorted(_texts(docs).items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        gone = np.zeros(len(words), bool)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone[at : at + 20] |= window in seen
            seen.add(window)
        expected[doc_id] = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
    assert {r.doc_id: r.kept_text for r in substring_dedup.remove_repeats(docs, parts=3).collect()} == expected


def test_rows_that_repeat_an_id_keep_their_text(spark):
    one, two = _words(40, 1), _words(50, 2)
    rows = [(1, one), (1, one), (1, two), (2, one + " end")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 4):  # copies in one batch, and in several
        got = substring_dedup.remove_repeats(frame.repartition(parts), parts=3).collect()
        assert sorted((r.doc_id, r.kept_text) for r in got) == sorted([(1, one), (1, one), (1, two), (2, "end")])


def test_packing_gives_every_token_back(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    encoder, texts = Tokenizer.from_file(path), _texts(docs)
    rows = sorted(packing.pack(docs, path, window=256, shard_docs=8).collect(), key=lambda r: (r.doc_id, r.start))
    for doc_id, text in texts.items():
        ids = np.array([*encoder.encode(text, add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in (r for r in rows if r.doc_id == doc_id):
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, packing.crc32(ids[at : at + r.length].tobytes()), len(ids))
            at += r.length
        assert at == len(ids)
    filled = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) == 256


def test_disguised_words_are_restored_and_scored(spark):
    rows = [(i, f"{_words(30, i)} {'gormless idiot' if i % 3 == 0 else 'gentle person'} {_words(5, 900 + i)}") for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.train_toxicity(docs, labels)
    assert toxicity.restore("1d10t", model.characters) == "idiot"
    asked = ["you idiot", "you 1d1ot", "you i d i o t", "you idiiiiot", "you gentle person", "", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(asked)], "n int, text string")
    scores = [r[0] for r in frame.orderBy("n").select(model.score(F.col("text"))).collect()]
    assert min(scores[:4]) >= TOXIC_FROM > max(scores[4:])
    attached = ["idiot!", "IDIOT!!", "idiot$$$", "idi07", "\u201cidiot\u201d", "idiot\u2026", "(i d i o t!)", f"gentle{'-gentle' * 8}-idiot"]
    frame = spark.createDataFrame([(t,) for t in [*attached, "gentle!", "$100"]], "text string")
    scores = {r.text: r.score for r in frame.select("text", model.score(F.col("text")).alias("score")).collect()}
    assert {t for t, score in scores.items() if score >= TOXIC_FROM} == set(attached)
    assert "ass" in toxicity._word_features("a$$", model.characters)


def test_reworded_benchmark_items_are_found(spark):
    items = [(i, _words(30, 2000 + i)) for i in range(5)]
    reworded = items[1][1].split()
    reworded[3], reworded[11], reworded[20] = "other", "words", "here"
    docs = [(i, _words(400, i)) for i in range(60)]
    docs += [(100, f"{_words(90, 71)} {items[0][1]} {_words(80, 72)}"), (101, f"{_words(50, 73)} {' '.join(reworded)}"), (102, None), (103, "")]
    found = decontamination.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items + [(9, None)], "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100, 0), (101, 1)}


def test_latent_vectors_come_from_every_document(spark):
    # Made-up texts: each of the 3,500 documents has a word of its own.
    docs = spark.range(3500).selectExpr("id AS doc_id", "concat('w', id, ' common words of all') AS text")
    latent = decontamination.fit_latent(docs)
    own = [crc32(f"w{i}".encode()) % len(latent.idf) for i in range(3500)]
    assert (np.linalg.norm(latent.vectors[own], axis=1) > 0).all()


def test_latent_vectors_equal_a_plain_decomposition(spark):
    # Made-up texts of 20 kinds: fewer than the random columns, so the decomposition is exact.
    rng = random.Random(3)
    texts = [" ".join(rng.choices([f"v{i}" for i in range(80)], k=16)) for _ in range(20)]
    texts = [text for i, text in enumerate(texts) for _ in range(5 + i)]
    latent = decontamination.fit_latent(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    numbers = np.array([[crc32(w.encode()) % len(latent.idf) for w in text.split()] for text in texts])
    passages = np.zeros((len(texts), len(latent.idf)))
    np.add.at(passages, (np.arange(len(texts))[:, None], numbers), latent.idf[numbers])
    passages /= np.sqrt((latent.idf[numbers] ** 2).sum(axis=1, keepdims=True))
    used = np.unique(numbers)
    values, vectors = np.linalg.eigh(passages[:, used].T @ passages[:, used])
    plain = latent.idf[used, None] * vectors[:, -20:] / np.sqrt(values[-20:])
    assert np.allclose(latent.vectors[used] @ latent.vectors[used].T, plain @ plain.T, rtol=0.01, atol=1e-3)


def test_article_is_taken_out_of_its_page(spark):
    page = (
        '<html><head><title>t</title><script>var a="</p>";</script></head><body><header>Site</header><nav><a>Menu</a></nav>'
        '<div class="cookie-notice">Accept</div><article><h1>Head &amp; line</h1><p>First <b>bo</b>ld.<p>Second\n line'
        '<div class="ad">Buy</div></article><section id="comments"><p>Nice!</p></section><aside>Side</aside><footer>End</footer>'
    )
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", page.replace("Second", "Other")), (3, None, None), (4, "x", "plain")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_extraction.extract_main_text(frame).collect()}
    assert got == {1: "Head & line First bold. Second line", 2: "Head & line First bold. Other line", 3: "", 4: "plain"}


def test_every_layout_of_a_host_keeps_its_text(spark):
    new = "<html><body><nav>Menu</nav><main><p>New {}</p></main><footer>End</footer></body></html>"
    old = "<html><body><div class='top'>Site</div><div class='story'><p>Old {}</p></div><div id='comments'><article>Nice</article></div></body></html>"
    rows = [(i, url, (old if i % 2 else new).format(i)) for i, url in enumerate(["http://a.example/"] * 8 + [None] * 8)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_extraction.extract_main_text(frame).collect()}
    assert got == {i: f"{'Old' if i % 2 else 'New'} {i}" for i in range(16)}


def test_chat_round_trip_with_attachments(spark):
    text = "a <|end|> \\ <\\| b"
    parts = [("text", text, None, 0), ("image", None, "cat.png", 256), ("text", "?", None, 0)]
    rows = [(1, 1, "assistant", [("text", text, None, 0)]), (1, 0, "user", parts), (2, None, None, None)]
    frame = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts {chat_format.PARTS_TYPE}")
    out = chat_format.format_conversations(frame)
    read = out.select("*", chat_format.read_turns(F.col("formatted")).alias("said"), chat_format.learned_texts(F.col("formatted"), F.col("turns")).alias("learned"))
    one, two = sorted(read.collect(), key=lambda r: r.conv_id)
    assert [t.text for t in one.said] == [text + "<|image|>?", text] and one.learned == [text]
    assert [tuple(a) for a in one.attachments] == [(1, "image", "cat.png", 256)] and one.attachment_tokens == 256
    span = one.turns[1]
    assert one.formatted[span.text_start : span.text_start + span.text_chars] == "a <\\|end|> \\\\ <\\\\| b"
    assert [tuple(t) for t in two.said] == [("", "")]
