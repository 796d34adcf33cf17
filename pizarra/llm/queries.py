"""The operators applied to whole tables with the parameters used in production.

Each function takes (spark, tables folder) and returns one row per document,
page or vector. Tokenizer files come from the folder in TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pizarra.llm import (byte_bpe, exact_dedup, language, mixing, passages, phrases, simhash, token_files, toxicity, url_rules,
                         vector_dedup, warc)
from pizarra.sources.tables import read_table, run_dir

SITE_RULES = (url_rules.site_rule("net/", "block"), url_rules.site_rule("example.net/en/", "allow"),
              url_rules.site_rule("example.com/de/", "block"), url_rules.site_rule("org/fr/", "allow"))


def held_out(id_column: str) -> Column:
    """A fixed third of the ids, on which nothing is learned."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % 3 == 1


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the site rules block or allow."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, "url", SITE_RULES).select("page_id", "host", "path", "rule", "verdict")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal text apart from white space, and the one of each that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"), "doc_id", "text")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents, written and read back: position, length and checksum of each document."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        files = token_files.write_tokens(read_table(spark, tables_dir, "documents"), "doc_id", "text", file.read(), 1,
                                         run_dir(spark, "tokens"))
    return token_files.read_tokens(files, packed=True).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def repeating_weights(names: list) -> list[float]:
    """Weights 5, 2 and 1 in turn."""
    return [(5.0, 2.0, 1.0)[k % 3] for k in range(len(names))]


def mixed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    mix = mixing.Mix(read_table(spark, tables_dir, "documents"), "doc_id", "source", "text", repeating_weights)
    return mix.place(mix.sizes).select("doc_id", "size", "source_size", "target",
                                       (F.col("size") * F.size("shards")).alias("taken"), "shards")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is toxic, with the nearest labelled examples."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels").where(~held_out("doc_id")), "doc_id", "text", "toxic")
    return toxicity.score(docs, "text", model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "evidence")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups that they link."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), "doc_id", "text", 4, 4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC bundles and read back."""
    index = warc.write_archive(read_table(spark, tables_dir, "pages"), "page_id", "url", "html", run_dir(spark, "warc"))
    return warc.read_archive(index).select(
        F.col("id").alias("page_id"), "payload_bytes", F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type", "refers_to")


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level token ids of all documents and the bytes decoded from them, as digests."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return byte_bpe.encode_documents(docs, "text", ranks).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids(F.col("token_ids"), ranks), 256).alias("decoded_sha256"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between embeddings of the same label, and the groups that they form."""
    return vector_dedup.near_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", "label", 0.93)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~held_out("doc_id")), "doc_id", "text", "lang")
    return language.identify(docs, "text", model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def word_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words keep together best."""
    found = phrases.collocations(read_table(spark, tables_dir, "documents").select("text", "lang"), "text", "lang")
    return found.withColumnRenamed("language", "lang")


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 words that an earlier one has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(docs, "doc_id", "text").select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
