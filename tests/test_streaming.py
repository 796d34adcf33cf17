"""Streaming jobs: redeliveries count once and a resumed stream loses and repeats nothing."""

from __future__ import annotations

import datetime
import tempfile

from pizarra.streaming import jobs


def _submission(rid, user, activity, made, arrived):
    base = datetime.datetime(2025, 5, 1, 10, 0, 0)
    return (rid, user, activity, base + datetime.timedelta(hours=made), "plotter", None,
            base + datetime.timedelta(hours=arrived))


SCHEMA = ("resolution_id long, user_id long, activity_id long, date_resolution timestamp_ntz, "
          "resolution_type string, commentary string, received_at timestamp_ntz")


def test_resume_without_loss_or_double_counting(spark):
    root = tempfile.mkdtemp(prefix="pizarra-stream-test-")
    first = [_submission(1, 7, 3, 0, 1), _submission(1, 7, 3, 0, 1), _submission(2, 7, 3, 2, 2)]
    second = [_submission(3, 7, 3, 5, 80), _submission(3, 7, 3, 5, 80), _submission(4, 8, 3, 1, 81)]
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(f"{root}/source", mode="append")
    run = (spark, f"{root}/source", f"{root}/state", f"{root}/checkpoint", 1)  # one file to a batch
    after_first = {tuple(r)[:3] for r in jobs.ingest_submissions(*run).collect()}
    assert after_first == {(7, 3, 2)}
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.parquet(f"{root}/source", mode="append")
    rows = {(r.user_id, r.activity_id): r for r in jobs.ingest_submissions(*run).collect()}
    assert rows[(7, 3)].n_submissions == 3
    assert rows[(8, 3)].n_submissions == 1
    assert rows[(7, 3)].last_submitted_at == datetime.datetime(2025, 5, 1, 15, 0)
    again = {(r.user_id, r.activity_id, r.n_submissions) for r in jobs.ingest_submissions(*run).collect()}
    assert again == {(7, 3, 3), (8, 3, 1)}


def test_late_arrivals_per_day(spark):
    root = tempfile.mkdtemp(prefix="pizarra-stream-test-")
    rows = [_submission(1, 1, 1, 0, 30), _submission(2, 1, 1, 0, 1), _submission(2, 1, 1, 0, 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/source")
    got = jobs.late_arrivals(spark, f"{root}/source", f"{root}/state", f"{root}/checkpoint").collect()
    by_day = {r.day: (r.n, r.n_late, r.max_delay_seconds) for r in got}
    assert by_day == {datetime.date(2025, 5, 1): (1, 0, 3600), datetime.date(2025, 5, 2): (1, 1, 30 * 3600)}


def test_batches_of_only_redeliveries_and_snapshots(spark):
    from pizarra.streaming import upserts

    root = tempfile.mkdtemp(prefix="pizarra-stream-test-")
    original = upserts.SNAPSHOT_EVERY
    upserts.SNAPSHOT_EVERY = 2
    try:
        batches = [[_submission(1, 1, 1, 0, 1)], [_submission(1, 1, 1, 0, 1)],
                   [_submission(2, 1, 1, 3, 4)], [_submission(3, 2, 1, 3, 5)], [_submission(3, 2, 1, 3, 5)]]
        for rows in batches:
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{root}/source", mode="append")
        got = jobs.ingest_submissions(spark, f"{root}/source", f"{root}/state", f"{root}/checkpoint", files_per_batch=1)
    finally:
        upserts.SNAPSHOT_EVERY = original
    assert {(r.user_id, r.activity_id, r.n_submissions) for r in got.collect()} == {(1, 1, 2), (2, 1, 1)}


def test_state_partitions_follow_the_events_not_the_session(spark, tmp_path):
    spark.createDataFrame([_submission(1, 7, 3, 0, 1), _submission(1, 7, 3, 0, 1)], SCHEMA).write.parquet(f"{tmp_path}/source")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        got = jobs.submissions_per_hour(spark, f"{tmp_path}/source", f"{tmp_path}/state", f"{tmp_path}/checkpoint").collect()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [(r.activity_id, r.n) for r in got] == [(3, 1)]
    kept = [folder for folder in (tmp_path / "checkpoint/state/0").iterdir() if folder.name.isdigit()]
    assert len(kept) == spark.sparkContext.defaultParallelism
    assert all(list(folder.glob("*.changelog")) for folder in kept)
