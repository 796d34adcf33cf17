"""Editions of the school register: a new one replaces the stored one, and known schools keep their ids.

Schools that a new edition leaves out stay stored, marked as closed. The next
state of the register is written beside the stored one and takes its place in
one step, so a load that fails leaves the stored register as it was. The register
lists a country's schools and does not grow with the platform's data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pizarra.operators.ids import number_rows
from pizarra.plans.schools import REGISTER_COLUMNS
from pizarra.sources.appends import append_delivery, read_latest

_RECORDS = "array<struct<" + ",".join(f"{name}:string" for name in REGISTER_COLUMNS) + ">>"
REGISTER_SCHEMA = f"cue_anexo string, school_id bigint, status string, records {_RECORDS}"


def stored_register(spark: SparkSession, store: str) -> DataFrame:
    """Each school ever listed with its id, its last known records, and what the last load did to it."""
    return read_latest(spark, store, REGISTER_SCHEMA)


def refresh_register(edition: DataFrame, store: str) -> DataFrame:
    """Load an edition over the stored register and return the new state.

    ``status`` is new, closed, unchanged or changed; a closed school that is
    listed again is changed. A school is unchanged when its distinct records are
    the same, nulls being equal; their order and repeats don't matter. Records
    without a school code are left out. New schools are numbered after the
    greatest id in the order of their codes.
    """
    spark = edition.sparkSession
    stored = stored_register(spark, store)
    listed = edition.where("cue_anexo IS NOT NULL").groupBy("cue_anexo").agg(
        F.sort_array(F.collect_set(F.struct(*REGISTER_COLUMNS))).alias("listed"))
    both = stored.withColumnRenamed("status", "before").join(listed, "cue_anexo", "full_outer")
    last = stored.agg(F.max("school_id")).first()[0] or 0
    added = number_rows(both.where("school_id IS NULL").select("cue_anexo"), [], ["cue_anexo"], name="place")
    status = (F.when(F.col("listed").isNull(), "closed").when(F.col("school_id").isNull(), "new")
              .when((F.col("before") != "closed") & (F.col("records") == F.col("listed")), "unchanged").otherwise("changed"))
    append_delivery(both.join(added, "cue_anexo", "left").select(
        "cue_anexo", F.coalesce("school_id", F.col("place") + last).alias("school_id"), status.alias("status"),
        F.coalesce("listed", "records").alias("records")), store)
    return stored_register(spark, store)


def touched_by_changes(register: DataFrame, users: DataFrame, courses: DataFrame) -> DataFrame:
    """Each school's id and status with the accounts and courses that name it."""
    rows = register.select("cue_anexo", "school_id", "status")
    for name, table in (("n_users", users), ("n_courses", courses)):
        counts = table.groupBy(F.col("cue").alias("cue_anexo")).agg(F.count(F.lit(1)).alias(name))
        rows = rows.join(counts, "cue_anexo", "left").fillna(0, [name])
    return rows
