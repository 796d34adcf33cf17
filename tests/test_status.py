"""Activity and grading status rules, with null, 0 and -1 grades and a deadline on the report day."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from pizarra.plans.classes import deadline_status, grading_status

AS_OF = datetime.date(2026, 6, 30)


def test_deadline_status_first_match_wins(spark):
    rows = [  # graded, submitted, end_date, late allowed -> status
        (True, False, datetime.date(2026, 1, 1), False, "corrected"),
        (False, True, datetime.date(2026, 1, 1), False, "undelivered"),
        (False, True, datetime.date(2026, 1, 1), True, "finished"),
        (False, False, datetime.date(2026, 1, 1), True, "overdue"),
        (False, False, AS_OF, False, "current"),
        (False, True, AS_OF, False, "finished"),
        (False, False, datetime.date(2026, 7, 1), False, "current"),
    ]
    df = spark.createDataFrame(rows, "graded boolean, submitted boolean, end_date date, late boolean, want string")
    got = df.select(deadline_status(F.col("graded"), F.col("submitted"), F.col("end_date"), F.col("late"),
                                    AS_OF).alias("status"), "want").collect()
    assert [r.status for r in got] == [r.want for r in got]


def test_grading_status_counts_zero_and_minus_one_as_graded(spark):
    rows = [(None, False, "not_submitted"), (7, False, "not_submitted"), (None, True, "ungraded"),
            (0, True, "graded"), (-1, True, "graded"), (10, True, "graded")]
    df = spark.createDataFrame(rows, "grade int, submitted boolean, want string")
    got = df.select(grading_status(F.col("grade"), F.col("submitted")).alias("status"), "want").collect()
    assert [r.status for r in got] == [r.want for r in got]
