"""Streaming jobs over the submission and post event streams.

Each job reads a folder of Parquet files as a stream (files are taken in
arrival order), drops redelivered events by their id, and merges each
micro-batch's aggregates into a stored state table (see
``pizarra.streaming.upserts``). The stream's checkpoint and the state table
live in folders the caller names, normally under the cluster's shared folder,
so a stopped job resumes where it left off. Aggregates are merged by key, so
the result depends neither on arrival order nor on batch boundaries.
``files_per_batch`` bounds what a micro-batch reads; without it, one takes all
files that have arrived.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pizarra.plans.posts import remove_stopwords, tokenize
from pizarra.streaming.upserts import compact, read_state, upsert_batch

# How the ids that a stream has seen are kept, unless the session chose otherwise: on local disk, with only
# the ids that a batch adds written to the checkpoint, and without a lookup per id just to count them.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Event ids that one task keeps, about, of those that are there when a stream first starts.
EVENTS_PER_TASK = 1_000_000


def event_stream(spark: SparkSession, source: str, id_column: str, columns: Sequence[str],
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream ``columns`` of a folder of Parquet files, one copy per event id.

    The de-duplication keeps every id it has seen in the stream's state, so
    a copy is dropped however late it arrives and no event is ever dropped
    for being late. That state grows with the number of distinct ids; see
    ``STATE_STORE`` for how it is kept. Only the named columns are read,
    because whole events would be shuffled to find their copies.
    """
    for key, value in STATE_STORE.items():
        if not spark.conf.get(key, None):
            spark.conf.set(key, value)
    reader = spark.readStream.schema(spark.read.parquet(source).select(id_column, *columns).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source).dropDuplicates([id_column])


def final_state(spark: SparkSession, state: str, keys: list[str], combine: dict[str, str],
                schema: str) -> DataFrame:
    """Compact the state table to one row per key and read it; empty when nothing arrived."""
    compact(spark, state, keys, combine)
    latest = read_state(spark, state, keys, combine)
    return spark.createDataFrame([], schema) if latest is None else latest


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               name: str, source: str) -> None:
    """Process everything available now, micro-batch by micro-batch, then stop.

    Every batch opens and commits the state of every partition, which costs
    far more than a few events do. So a stream starts with as many partitions
    as there are cores, or more if ``source`` holds many events, and keeps
    that number when it is resumed.
    """
    spark = stream.sparkSession
    events = spark.read.parquet(source).count()
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", max(spark.sparkContext.defaultParallelism, -(-events // EVENTS_PER_TASK)))
    try:
        query = (stream.writeStream.queryName(name).option("checkpointLocation", checkpoint)
                 .foreachBatch(handler).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    if query.exception() is not None:
        raise query.exception()


def ingest_submissions(spark: SparkSession, source: str, state: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Distinct submissions and first and last submission time per (user, activity)."""
    stream = event_stream(spark, source, "resolution_id", ["user_id", "activity_id", "date_resolution"], files_per_batch)
    keys = ["user_id", "activity_id"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        agg = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_submissions"),
                                       F.min("date_resolution").alias("first_submitted_at"),
                                       F.max("date_resolution").alias("last_submitted_at"))
        upsert_batch(agg, batch_id, state, keys, combine)

    combine = {"n_submissions": "sum", "first_submitted_at": "min", "last_submitted_at": "max"}
    run_to_end(stream, handle, checkpoint, "ingest_submissions", source)
    return final_state(spark, state, keys, combine, "user_id bigint, activity_id bigint, n_submissions bigint, "
                       "first_submitted_at timestamp_ntz, last_submitted_at timestamp_ntz").select(
        *keys, "n_submissions", "first_submitted_at", "last_submitted_at")


def submissions_per_hour(spark: SparkSession, source: str, state: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Distinct submissions per activity and hour of submission (event time)."""
    stream = event_stream(spark, source, "resolution_id", ["activity_id", "date_resolution"], files_per_batch)
    keys = ["activity_id", "window_start"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        agg = (batch.withColumn("window_start", F.window("date_resolution", "1 hour").start)
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))
        upsert_batch(agg, batch_id, state, keys, {"n": "sum"})

    run_to_end(stream, handle, checkpoint, "submissions_per_hour", source)
    return final_state(spark, state, keys, {"n": "sum"}, "activity_id bigint, window_start timestamp_ntz, n bigint").select(
        *keys, "n")


def late_arrivals(spark: SparkSession, source: str, state: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Per arrival day: arrivals, arrivals more than a day after the event, greatest delay."""
    stream = event_stream(spark, source, "resolution_id", ["date_resolution", "received_at"], files_per_batch)
    keys = ["day"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        delay = F.timestamp_diff("SECOND", F.col("date_resolution"), F.col("received_at"))
        late = F.col("received_at") > F.col("date_resolution") + F.expr("INTERVAL 24 HOURS")
        agg = (batch.withColumn("day", F.to_date("received_at")).groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(late).alias("n_late"),
                    F.max(delay).alias("max_delay_seconds")))
        upsert_batch(agg, batch_id, state, keys, combine)

    combine = {"n": "sum", "n_late": "sum", "max_delay_seconds": "max"}
    run_to_end(stream, handle, checkpoint, "late_arrivals", source)
    return final_state(spark, state, keys, combine, "day date, n bigint, n_late bigint, max_delay_seconds bigint").select(
        "day", "n", "n_late", "max_delay_seconds")


def daily_word_counts(spark: SparkSession, source: str, state: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Content-word occurrences per day of posting, late arrivals counted on their day."""
    stream = event_stream(spark, source, "post_id", ["created_at", "lang", "is_repost", "full_text"], files_per_batch)
    keys = ["day", "word"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = batch.where((F.col("lang") == "es") & ~F.col("is_repost") & F.col("full_text").isNotNull())
        # The day goes along with the words: a join back to the posts would de-duplicate the batch twice.
        tokens = remove_stopwords(tokenize(docs.withColumn("day", F.to_date("created_at")), keep=("day",)))
        agg = tokens.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        upsert_batch(agg, batch_id, state, keys, {"n": "sum"})

    run_to_end(stream, handle, checkpoint, "daily_word_counts", source)
    return final_state(spark, state, keys, {"n": "sum"}, "day date, word string, n bigint").select(*keys, "n")
