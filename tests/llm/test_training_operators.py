"""Operators against brute force and exact round trips, on small rows with nulls, empty texts, ties and repeats."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pizarra.llm import (byte_bpe, exact_dedup, language, links, mixing, simhash, token_files, toxicity, url_rules,
                         vector_dedup, warc)

FOX = "The quick brown fox jumps over the lazy dog near the river bank"
TEXTS = [FOX, f"{FOX} today", FOX.upper(), "  " + FOX.replace(" ", "\n"), None, "", " \t", "it's 42 naïve cafés, ét\xa0　!",
         "x" * 3000, "日本語 текст 🙂🙂", FOX, "日本語" * 400 + "Donaudampfschiff" * 50,
         "<|ENDOFTEXT|> <|endoftext|>. a\x1c\x1fb \x85\u2028 T\u0308est, J\u030cx. \u0308a.b,c ΣΑΣ. İI"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, text, "a") for k, text in enumerate(TEXTS)], "doc_id long, text string, score string")


def test_byte_tokens_equal_the_library_and_decode(docs):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN.replace("(?U)", ""), mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.encode_documents(docs, "text", ranks)
    for row in rows.withColumn("back", byte_bpe.decode_ids(rows.token_ids, ranks)).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert bytes(row.back) == text.encode() and row.score == "a"


def test_encoder_rows_stay_small():
    # Made-up words: one block of 200,000, half of them distinct.
    texts = pa.array([[f"w{(k * 50 + i) % 100_000}" for i in range(50)] for k in range(4000)])
    parts = list(byte_bpe._number_blocks(iter([pa.RecordBatch.from_arrays([pa.array(range(4000)), texts], ["doc_id", "words"])])))
    assert max(part.nbytes for part in parts) < 1 << 19
    words = [word for part in parts for word in part["words"][0].as_py()]
    rows = [row for part in parts for row in part["rows"][0].as_py()]
    assert len(words) == 100_000
    assert [(row["doc_id"], [words[k] for k in row["words"]]) for row in rows] == list(enumerate(texts.to_pylist()))


def test_corpus_holds_token_ids(spark, docs):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN.replace("(?U)", ""), mergeable_ranks=ranks, special_tokens={})
    for row in corpus_pipeline.encode_texts(spark, docs.withColumnRenamed("score", "source"), "").collect():
        assert row.token_ids == library.encode_ordinary(TEXTS[row.doc_id] or "") and row.n_tokens == len(row.token_ids)


def test_corpus_keeps_one_copy_of_each_text(spark):
    # Made-up documents: id 7 belongs to a copy and to a text of its own, one row repeats, and two copies have no id.
    rows = [(3, FOX), (7, FOX), (7, "a text of its own"), (7, "a text of its own"), (None, "no id here"), (None, "no  id here"),
            (9, "no id there at all in these words")]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, block string, target int")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        docs = stage(spark, docs, "")
        found = sorted(((row.doc_id, (row.text or "").replace(" ", "")) for row in docs.collect()), key=str)
        assert found == sorted(((k, text.replace(" ", "")) for k, text in (rows[0], rows[2], rows[4], rows[6])), key=str)
    mixed = mixing.Mix(docs.withColumn("source", F.lit("s")), "doc_id", "source", "text", lambda names: [1])
    assert mixed.draw(docs.withColumn("source", F.lit("s"))).columns == [*docs.columns, "source"]


def test_token_files_round_trip(docs, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    files = token_files.write_tokens(docs, "doc_id", "text", tokenizer, 1, f"file://{tmp_path}")
    library, start = Tokenizer.from_str(tokenizer), 0
    for row in sorted(token_files.read_tokens(files).collect()):
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.tokens) == (start, ids)
        start += len(ids)


def test_exact_copies_ignore_white_space(docs):
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs, "doc_id", "text").collect()}
    groups = {}
    for k, text in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]", "", text or ""), []).append(k)
    for members in groups.values():
        keep = min(members, key=lambda k: (-len(TEXTS[k] or ""), k))
        assert all((found[k].keep_id, found[k].group_size, found[k].kept) == (keep, len(members), k == keep) for k in members)


def test_bit_sliced_distances_equal_brute_force():
    draw = np.random.default_rng(3)
    values = draw.integers(0, 2**63, 300, dtype=np.uint64)
    values[100:200] = values[:100] ^ (np.uint64(1) << draw.integers(0, 64, 100, dtype=np.uint64))
    for radius in (0, 1, 4, 7):
        found = {pair for q, v in simhash.within_radius(values, values, radius) for pair in zip(q.tolist(), v.tolist())}
        assert found == set(zip(*(x.tolist() for x in np.nonzero(np.bitwise_count(values[:, None] ^ values) <= radius))))


def test_near_copies_form_groups(docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs, "doc_id", "text").collect()}
    assert {found[k].component_id for k in (0, 2, 3, 10)} == {0}
    assert [found[k].fingerprint for k in (4, 5, 6)] == [0, 0, 0] and found[6].component_id == 4


def test_vectors_link_within_groups_only(spark):
    draw, rows = np.random.default_rng(5), []
    for k in range(200):
        rows.append((k, (rows[k - 3][1] if k % 3 == 0 and k else draw.normal(size=16)) + draw.normal(size=16) * 0.1, k % 2))
    table = [(k, vector.tolist(), group) for k, vector, group in rows] + [
        (200, None, 0), (201, [0.0] * 16, 0), (202, [None] * 16, 0), (203, [float("nan")] * 16, 1), (204, rows[0][1].tolist(), None),
        (None, [1.0] * 16, 5), (None, [1.0] * 16, 5), (206, [1.01] * 16, 5), (None, [0.5] * 16, 6)]
    found = {r.id: r for r in vector_dedup.near_vectors(spark.createDataFrame(table, "id long, v array<double>, g int"),
                                                        "id", "v", "g", 0.93).collect()}
    # One entry stands for all rows without an id: the last one read, so these are judged apart.
    assert (found[206].n_links, found[206].component_id, found[206].kept) == (2, 206, True)
    units = np.array([v / np.linalg.norm(v) for _, v, _ in rows])
    linked = (units @ units.T >= 0.93) & (np.arange(200)[:, None] % 2 == np.arange(200) % 2)
    assert [found[k].n_links for k in range(205)] == [*(linked.sum(axis=1) - 1).tolist(), 0, 0, 0, 0, 0]
    root = links.join_roots(np.arange(200), *np.nonzero(linked))
    assert [found[k].component_id for k in range(205)] == [*root.tolist(), *range(200, 205)]


def test_mix_reaches_targets_and_repeats(spark):
    rows = [(k, "abc"[k % 3] if k % 10 else None, "w " * (k % 17)) for k in range(600)]
    docs = spark.createDataFrame(rows, "id long, source string, text string")
    taken = []
    for _ in range(2):
        mix = mixing.Mix(docs, "id", "source", "text", lambda names: [5, 2, 1, 1][:len(names)], block_words=200, shard_words=500)
        taken.append({r.id: (r.size * len(r.shards), r.target, r.source) for r in mix.place(mix.sizes).collect()})
    assert taken[0] == taken[1]
    for source in ("a", "b", "c", None):
        own = [row for row in taken[0].values() if row[2] == source]
        assert abs(sum(row[0] for row in own) - own[0][1]) <= 17
    assert mix.draw(docs).count() >= 600 and mix.draw(docs).columns == docs.columns


def test_mix_passes_over_a_document_longer_than_a_block(spark):
    docs = spark.createDataFrame([(k, "a", "w " * (1500 if k == 0 else 10)) for k in range(151)], "id long, source string, text string")
    mix = mixing.Mix(docs, "id", "source", "text", lambda names: [1], share=1400 / 3000, seed=2, block_words=250)
    rows = mix.place(mix.sizes).collect()
    assert sum(row.size * len(row.shards) for row in rows) == 1400 and max(len(row.shards) for row in rows) == 1


def test_shard_quotas_add_up():
    blocks = np.array([100, 7, 0, 31])
    assert (mixing.shard_quotas(blocks, 9, 1).sum(axis=0) == blocks).all()


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a/\r\nx", "p" * 2000), (2, None, "p" * 2000), (3, "http://b/", None), (4, "", "short"), (5, "", "short")]
    index = warc.write_archive(spark.createDataFrame(pages, "id long, url string, html string"), "id", "url", "html", f"file://{tmp_path}")
    found = {r.id: (r.record_type, r.payload_bytes, r.refers_to, r.payload and bytes(r.payload)) for r in warc.read_archive(index).collect()}
    assert found == {1: ("revisit", 2000, 2, None), 2: ("response", 2000, None, b"p" * 2000), 3: ("response", 0, None, b""),
                     4: ("response", 5, None, b"short"), 5: ("response", 5, None, b"short")}


def test_longest_url_rule_wins(spark):
    rules = [url_rules.site_rule("net/", "block"), url_rules.site_rule("example.net/en/", "allow")]
    urls = ["http://A.example.NET/en/1?q", "https://x.net/de/", "http://notnet/", "http://x.net", None, "no scheme"]
    rows = url_rules.judge_urls(spark.createDataFrame([(u, "old") for u in urls], "url string, rule string"), "url", rules).collect()
    assert [(r.rule, r.verdict) for r in rows] == [("example.net/en/", "allow"), ("net/", "block"), *[(None, "allow")] * 4]
    assert (rows[0].host, rows[0].path, rows[4].host) == ("a.example.net", "/en/1", "")


def test_nearest_examples_equal_brute_force():
    draw = np.random.default_rng(9)
    dense = draw.random((300, 20)) * (draw.random((300, 20)) < 0.3) + np.eye(20)[np.arange(300) % 20]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = toxicity.BlockMaxIndex([(np.flatnonzero(row), row[row > 0]) for row in dense], 20)
    for row in dense[:40]:
        _, cosines = index.nearest(np.flatnonzero(row), row[row > 0], 10)
        assert np.allclose(cosines, np.sort(dense @ row)[::-1][:10])


def test_models_on_made_up_texts(spark):
    # Invented texts: two "languages" by letters, and an insult that marks the toxic ones.
    rows = [(k, ("ala bana " if k % 2 else "ödü kürün ") * (k % 5 + 1) + ("dolt" if k % 4 == 0 else "fine"), "xy"[k % 2],
             int(k % 4 == 0)) for k in range(200)] + [(200, None, None, 0), (201, "123", None, 0)]
    docs = spark.createDataFrame(rows, "id long, text string, lang string, toxic int")
    told = {r.id: r for r in language.identify(docs, "text", language.train(docs.where("id < 100"), "id", "text", "lang")).collect()}
    assert all(told[k].lang_pred == "xy"[k % 2] for k in range(200)) and told[200].lang_pred == told[201].lang_pred == "und"
    model = toxicity.train(docs.select("id", "text"), docs.where("id < 100").select("id", "toxic"), "id", "text", "toxic")
    scored = {r.id: r.score for r in toxicity.score(docs.select("id", "text"), "text", model).collect()}
    assert min(scored[k] for k in range(0, 200, 4)) > 0.7 > max(scored[k] for k in range(202) if k % 4 or k >= 200)


def test_every_insult_counts(spark):
    # Invented texts: in the examples "lout" and "oaf" always come with "dolt", in the last two texts alone.
    rows = [(k, f"some words {k % 7} " + ("dolt lout oaf" if k % 4 == 0 else "fine day"), int(k % 4 == 0)) for k in range(100)]
    docs = spark.createDataFrame([*rows, (100, "some words lout", None), (101, "an oaf", None)], "id long, text string, toxic int")
    model = toxicity.train(docs, docs, "id", "text", "toxic")
    scored = {r.id: r.score for r in toxicity.score(docs, "text", model).collect()}
    assert min(scored[100], scored[101]) > 0.7 > max(scored[k] for k in range(100) if k % 4)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "id long, text string, lang string")
    assert exact_dedup.exact_duplicates(none, "id", "text").count() == 0
    assert simhash.near_duplicates(none, "id", "text").count() == 0
    assert language.identify(none, "text", language.train(none, "id", "text", "lang")).count() == 0
    mix = mixing.Mix(none, "id", "lang", "text", lambda names: [1] * len(names))
    assert mix.place(mix.sizes).count() == 0
