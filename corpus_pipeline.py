"""A training corpus from raw documents: known language, no copies, weighted sources, token ids.

``run(spark, tables_dir)`` applies the stages in order to the documents table.
Each stage is written as Parquet to the shared folder and read by the next, so a
lost executor repeats one stage's tasks at most.

Defined results: null and empty texts are in no known language and go; an empty
table gives an empty corpus; further columns of the documents stay until the
last stage, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pizarra.llm import byte_bpe, exact_dedup, language, mixing, queries, simhash
from pizarra.sources.tables import read_table, run_dir

#: Below this chance a text is taken to be in none of the known languages.
LEAST_LANGUAGE_SCORE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised; texts without letters go, repeated rows stay."""
    model = language.train(docs.where(~queries.held_out("doc_id")), "doc_id", "text", "lang")
    told = language.identify(docs, "text", model)
    return told.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(docs.columns)


def _row_key(text: Column) -> Column:
    """A text that tells a document by its id and text, in order of ids, null ones last."""
    shifted = F.col("doc_id").cast("decimal(20,0)") + F.lit(str(2**63)).cast("decimal(20,0)")
    return F.concat(F.coalesce(F.lpad(shifted.cast("string"), 20, "0"), F.lit("~")), F.lit(":"),
                    F.hex(F.xxhash64(F.coalesce(text, F.lit("")))))


def _keep(docs: DataFrame, text: Column, kept: DataFrame) -> DataFrame:
    """The documents with a key in ``kept``, one for each key."""
    return (docs.withColumn("_key", _row_key(text)).join(kept.select("_key").distinct(), "_key", "left_semi")
            .dropDuplicates(["_key"]).select(docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal text.

    Ids may be null or repeat: a document is told by id and text, so a text
    whose id belongs to a copy as well stays.
    """
    bare = exact_dedup.bare_text(F.col("text"))
    found = exact_dedup.exact_duplicates(docs.select("doc_id", "text"), "doc_id", "text")
    # Equal digests mean equal texts, so the digest stands for the text in the key.
    return _keep(docs, F.sha2(bare, 256), found.where("kept").withColumn("_key", _row_key(F.col("text_sha256"))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near copies, by id; documents are told as among exact copies."""
    keyed = docs.select(_row_key(F.col("text")).alias("_key"), "text")
    found = simhash.near_duplicates(keyed, "_key", "text", 4, 4)
    return _keep(docs, F.col("text"), found.where(F.col("_key") == F.col("component_id")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn so that sources have their target weights; some are drawn twice.

    A null source is one of its own; documents without an id are drawn with their block.
    """
    return mixing.Mix(docs, "doc_id", "source", "text", queries.repeating_weights).draw(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' byte-level token ids and their number, in place of the text; an empty text has none."""
    ranks = byte_bpe.read_ranks(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode_documents(docs.select("doc_id", "source", "text"), "text", ranks)
    return encoded.select("doc_id", "source", "token_ids", F.size("token_ids").cast("bigint").alias("n_tokens"))


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
