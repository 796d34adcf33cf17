"""Classroom reports: assignments, submissions, grades, rosters and validations.

Submissions are an event stream with redeliveries, so every report starts
from one row per ``resolution_id``. Per-pair facts (latest submission,
greatest grade) are aggregated before they are joined, so each join meets
one row per key on its small side.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pizarra.operators.graph import bipartite_components
from pizarra.sources.tables import read_table, source_tag, store_dir

PAIR = ["user_id", "activity_id"]
# Day on which the activity status report is taken.
STATUS_AS_OF = datetime.date(2026, 6, 30)
# Shape of a valid e-mail address, matched against the whole text.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"
# Youngest age at which an account may be registered, in years.
MIN_AGE_YEARS = 8
#: The day on which the forms of new activities and courses are checked.
FORM_DAY = "2026-03-10"


def distinct_submissions(submissions: DataFrame, *columns: str) -> DataFrame:
    """One row per resolution_id, with ``columns`` (all columns when none are named).

    Redelivered resolutions are exact copies, so a distinct over the id and
    the needed columns removes them while the scan reads only those columns.
    Hash-partitioning on the id first is the shuffle the distinct needs and
    skips a partial aggregation that would shrink nothing.
    """
    narrow = submissions.select("resolution_id", *columns) if columns else submissions
    return narrow.repartition("resolution_id").distinct()


def submitted_pairs(submissions: DataFrame) -> DataFrame:
    """The (user_id, activity_id) pairs with at least one submission, flagged ``submitted``."""
    return submissions.select(*PAIR).distinct().withColumn("submitted", F.lit(True))


def assigned_pairs(assignments: DataFrame) -> DataFrame:
    """One row per (user_id, activity_id) with the greatest non-null grade and whether any grade is set."""
    return assignments.groupBy(*PAIR).agg(
        F.max("calification").alias("grade"),
        F.max(F.col("calification").isNotNull()).alias("graded"))


def submission_facts(submissions: DataFrame) -> DataFrame:
    """Per (user_id, activity_id): distinct submissions, first and last submission time."""
    return distinct_submissions(submissions, *PAIR, "date_resolution").groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_submissions"),
        F.min("date_resolution").alias("first_submitted_at"),
        F.max("date_resolution").alias("last_submitted_at"))


def latest_event(pairs: DataFrame, facts: DataFrame) -> DataFrame:
    """Left-join per-pair submission facts to assigned pairs; no submission gives null and 0."""
    joined = pairs.join(facts, PAIR, "left")
    return joined.withColumn("n_submissions", F.coalesce(F.col("n_submissions"), F.lit(0)).cast("bigint"))


def latest_submission_per_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every assigned pair, the latest submission time (null if none) and distinct submissions."""
    pairs = read_table(spark, base_dir, "assignments").select(*PAIR).distinct()
    facts = submission_facts(read_table(spark, base_dir, "submissions"))
    return latest_event(pairs, facts).select(*PAIR, F.col("last_submitted_at").cast("timestamp_ntz"),
                                             "n_submissions")


def deadline_status(graded: Column, submitted: Column, end_date: Column, late_allowed: Column,
                    as_of: datetime.date) -> Column:
    """First match wins: corrected, undelivered, finished, overdue, current."""
    past_due = end_date < F.lit(as_of)
    return (F.when(graded, "corrected")
            .when(past_due & ~late_allowed, "undelivered")
            .when(submitted, "finished")
            .when(past_due, "overdue")
            .otherwise("current"))


def status_rows(spark: SparkSession, base_dir: str, as_of: datetime.date) -> DataFrame:
    """Each assigned pair of an existing activity with its deadline status on ``as_of``."""
    pairs = assigned_pairs(read_table(spark, base_dir, "assignments"))
    activities = read_table(spark, base_dir, "activities").select(
        "activity_id", "course_id", "end_date", "enable_expired_date")
    submitted = submitted_pairs(read_table(spark, base_dir, "submissions"))
    rows = pairs.join(activities, "activity_id").join(submitted, PAIR, "left")
    status = deadline_status(F.col("graded"), F.coalesce(F.col("submitted"), F.lit(False)),
                             F.col("end_date"), F.col("enable_expired_date"), as_of)
    return rows.select("user_id", "activity_id", "course_id", "end_date", status.alias("status"))


def activity_status_report(spark: SparkSession, base_dir: str, as_of: datetime.date = STATUS_AS_OF,
                           store: str | None = None) -> DataFrame:
    """Every assigned activity's status on ``as_of``, stored per day, replacing that day's table."""
    store = store or store_dir(spark, f"activity-status-{source_tag(base_dir)}")
    path = f"{store}/as_of={as_of.isoformat()}"
    status_rows(spark, base_dir, as_of).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def grading_status(grade: Column, submitted: Column) -> Column:
    """not_submitted without a submission; else graded (any grade, 0 and -1 included) or ungraded."""
    return F.when(~submitted, "not_submitted").when(grade.isNotNull(), "graded").otherwise("ungraded")


def grading_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each assignment as not submitted, submitted but ungraded, or graded, with its grade."""
    pairs = assigned_pairs(read_table(spark, base_dir, "assignments"))
    submitted = submitted_pairs(read_table(spark, base_dir, "submissions"))
    rows = pairs.join(submitted, PAIR, "left")
    status = grading_status(F.col("grade"), F.coalesce(F.col("submitted"), F.lit(False)))
    return rows.select(*PAIR, F.col("grade").cast("int"), status.alias("status"))


def class_activity_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per course: activities, students, assignments, submitted and graded ones, mean grade."""
    courses = read_table(spark, base_dir, "courses").select("course_id")
    activities = read_table(spark, base_dir, "activities").select("activity_id", "course_id")
    students = (read_table(spark, base_dir, "enrolments").groupBy("course_id")
                .agg(F.count_distinct("user_id").alias("n_students")))
    n_activities = activities.groupBy("course_id").agg(F.count(F.lit(1)).alias("n_activities"))
    submitted = submitted_pairs(read_table(spark, base_dir, "submissions"))
    pairs = (assigned_pairs(read_table(spark, base_dir, "assignments"))
             .join(activities, "activity_id").join(submitted, PAIR, "left"))
    is_graded = F.col("grade").between(0, 10)
    per_course = pairs.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("n_assigned"),
        F.count_if(F.col("submitted").isNotNull()).alias("n_submitted"),
        F.count_if(is_graded).alias("n_graded"),
        F.avg(F.when(is_graded, F.col("grade"))).alias("mean_grade"))
    out = (courses.join(n_activities, "course_id", "left").join(students, "course_id", "left")
           .join(per_course, "course_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select("course_id",
                      *[F.coalesce(F.col(c), zero).alias(c) for c in
                        ("n_activities", "n_students", "n_assigned", "n_submitted", "n_graded")],
                      "mean_grade")


def late_submission_rate_by_course(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per course, the share of distinct submissions made after the activity's deadline."""
    subs = distinct_submissions(read_table(spark, base_dir, "submissions"), "activity_id", "date_resolution")
    activities = read_table(spark, base_dir, "activities").select("activity_id", "course_id", "end_date")
    joined = subs.join(activities, "activity_id")
    late = F.to_date("date_resolution") > F.col("end_date")
    per_course = joined.groupBy("course_id").agg(F.count(F.lit(1)).alias("n_submissions"),
                                                 F.count_if(late).alias("n_late"))
    return per_course.withColumn("late_share", F.col("n_late") / F.col("n_submissions"))


def course_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each course's enrolled students with their names, by surname within a course."""
    enrolled = read_table(spark, base_dir, "enrolments").select("course_id", "user_id").distinct()
    courses = read_table(spark, base_dir, "courses").select("course_id")
    users = read_table(spark, base_dir, "app_users").select("user_id", "name", "surname")
    roster = enrolled.join(courses, "course_id", "left_semi").join(users, "user_id")
    return roster.select("course_id", "user_id", "name", "surname").orderBy("course_id", "surname", "user_id")


def not_yet_assigned(candidates: DataFrame, assigned: DataFrame, keys: list[str]) -> DataFrame:
    """Candidate pairs with no link yet; an anti-join, so a null key never excludes anyone."""
    return candidates.join(assigned.select(*keys), keys, "left_anti")


def students_not_in_course(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each course, the students of its school who are not enrolled in it."""
    courses = read_table(spark, base_dir, "courses").select("course_id", "cue")
    students = (read_table(spark, base_dir, "app_users").where(F.col("role_id") == 3)
                .select("user_id", "cue"))
    candidates = courses.join(students, "cue").select("course_id", "user_id")
    enrolled = read_table(spark, base_dir, "enrolments").select("course_id", "user_id")
    return not_yet_assigned(candidates, enrolled, ["course_id", "user_id"])


def collect_memberships(entities: DataFrame, memberships: DataFrame, key: str, value: str,
                        name: str) -> DataFrame:
    """Each entity's sorted distinct member values, an empty array when it has none."""
    lists = (memberships.where(F.col(value).isNotNull()).select(key, value).distinct()
             .groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(name)))
    joined = entities.join(lists, key, "left")
    empty = F.array().cast(lists.schema[name].dataType)
    return joined.withColumn(name, F.coalesce(F.col(name), empty))


def user_course_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every account's sorted list of enrolled courses and its length."""
    users = read_table(spark, base_dir, "app_users").select("user_id")
    enrolments = read_table(spark, base_dir, "enrolments")
    lists = collect_memberships(users, enrolments, "user_id", "course_id", "course_ids")
    return lists.select("user_id", "course_ids", F.size("course_ids").cast("int").alias("n_courses"))


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c.cast("string")) == "")


def _taken(column: str) -> Column:
    """True when a user with a smaller user_id has the same value, ignoring case and spaces."""
    return F.col(f"_pz_first_{column}") < F.col("user_id")


def validate_user_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag accounts that break the registration rules, listing the rules in a fixed order."""
    users = read_table(spark, base_dir, "app_users")
    for column in ("email", "username"):
        norm = F.lower(F.trim(F.col(column)))
        firsts = (users.select(norm.alias(f"_pz_{column}"), "user_id")
                  .groupBy(f"_pz_{column}").agg(F.min("user_id").alias(f"_pz_first_{column}")))
        users = users.withColumn(f"_pz_{column}", norm).join(firsts, f"_pz_{column}", "left")
    required = (_blank(F.col("username")) | _blank(F.col("email")) | _blank(F.col("name"))
                | _blank(F.col("surname")) | F.col("birthday").isNull())
    bad_email = ~F.coalesce(F.col("email").rlike(EMAIL_PATTERN), F.lit(False))
    too_young = F.coalesce(
        F.col("birthday") > F.add_months(F.to_date("created_at"), -12 * MIN_AGE_YEARS), F.lit(False))
    checks = [(required, "required"), (bad_email, "email_shape"), (too_young, "min_age"),
              (F.coalesce(_taken("email"), F.lit(False)), "email_taken"),
              (F.coalesce(_taken("username"), F.lit(False)), "username_taken")]
    failures = F.array_compact(F.array(*[F.when(c, F.lit(label)) for c, label in checks]))
    return users.select("user_id", failures.alias("failures")).withColumn(
        "is_valid", F.size("failures") == 0)


def _failures(checks: dict[str, Column]) -> Column:
    """The names of the checks that hold, in their order."""
    return F.array_compact(F.array(*[F.when(check, F.lit(name)) for name, check in checks.items()]))


def _course_checks() -> dict[str, Column]:
    required = (_blank(F.col("name")) | F.col("start_date").isNull() | F.col("end_date").isNull()
                | _blank(F.col("cicle")) | _blank(F.col("curricular_scope")) | _blank(F.col("cue")))
    return {"required": required, "end_before_start": F.col("end_date") < F.col("start_date")}


def validate_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag courses with missing required fields or an end before the start."""
    courses = read_table(spark, base_dir, "courses")
    return courses.select("course_id", _failures(_course_checks()).alias("failures")).withColumn(
        "is_valid", F.size("failures") == 0)


#: Fields that the form for a new activity requires.
ACTIVITY_FIELDS = ("start_date", "end_date", "dataset_id", "description", "objective", "statement_title", "statement")


def class_form_check(spark: SparkSession, base_dir: str, as_of: str = FORM_DAY) -> DataFrame:
    """Every activity and course with the rules of its creation form that it breaks on the day ``as_of``.

    An activity whose form texts are missing breaks the rules about them.
    """
    activities = (read_table(spark, base_dir, "activities").select("activity_id", "start_date", "end_date", "dataset_id")
                  .join(read_table(spark, base_dir, "activity_forms"), "activity_id", "left"))
    checks = {"required": reduce(lambda a, b: a | b, [_blank(F.col(name)) for name in ACTIVITY_FIELDS]),
              "no_graph": ~F.coalesce(F.exists("graphs", lambda graph: graph.isNotNull()), F.lit(False)),
              "end_before_start": F.col("end_date") < F.col("start_date")}
    courses = _course_checks() | {"start_in_past": F.col("start_date") < F.lit(as_of).cast("date")}
    return (activities.select(F.lit("activity").alias("kind"), F.col("activity_id").alias("id"), _failures(checks).alias("failures"))
            .unionByName(read_table(spark, base_dir, "courses").select(
                F.lit("course").alias("kind"), F.col("course_id").alias("id"), _failures(courses).alias("failures")))
            .withColumn("is_valid", F.size("failures") == 0))


def approx_distinct_submitters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct students per dataset among submissions to activities using it."""
    activities = (read_table(spark, base_dir, "activities").where(F.col("dataset_id").isNotNull())
                  .select("activity_id", "dataset_id"))
    subs = read_table(spark, base_dir, "submissions").select("activity_id", "user_id")
    joined = subs.join(activities, "activity_id")
    return joined.groupBy("dataset_id").agg(F.approx_count_distinct("user_id", 0.01).alias("n_est"))


def teacher_upload_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset owner: uploads by kind, distinct lines loaded, activities using the datasets."""
    uploads = read_table(spark, base_dir, "uploads").select("dataset_id", "owner_id", "file_kind")
    csv_lines = (read_table(spark, base_dir, "health_readings").select("dataset_id", "row_no").distinct()
                 .groupBy("dataset_id").agg(F.count(F.lit(1)).alias("lines")))
    json_lines = (read_table(spark, base_dir, "person_docs").select("dataset_id", "record_no").distinct()
                  .groupBy("dataset_id").agg(F.count(F.lit(1)).alias("lines")))
    lines = csv_lines.unionByName(json_lines).groupBy("dataset_id").agg(F.sum("lines").alias("lines"))
    used = (read_table(spark, base_dir, "activities").where(F.col("dataset_id").isNotNull())
            .groupBy("dataset_id").agg(F.count(F.lit(1)).alias("activities")))
    per_dataset = uploads.join(lines, "dataset_id", "left").join(used, "dataset_id", "left")
    return per_dataset.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("n_datasets"),
        F.count_if(F.col("file_kind") == "csv").alias("n_csv"),
        F.count_if(F.col("file_kind") == "json").alias("n_json"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum("activities"), F.lit(0)).cast("bigint").alias("n_activities"))


_PAIRS_SQL = """pairs AS (SELECT user_id, activity_id, max(calification) AS grade,
                      bool_or(calification IS NOT NULL) AS graded FROM assignments GROUP BY 1, 2),
subs AS (SELECT DISTINCT * FROM submissions),
sub_pairs AS (SELECT DISTINCT user_id, activity_id FROM subs)"""

LATEST_SUBMISSION_PER_ASSIGNMENT_SQL = f"""
WITH {_PAIRS_SQL}
SELECT p.user_id, p.activity_id, max(s.date_resolution) AS last_submitted_at,
       count(DISTINCT s.resolution_id) AS n_submissions
FROM pairs p LEFT JOIN subs s ON s.user_id = p.user_id AND s.activity_id = p.activity_id
GROUP BY 1, 2
"""

ACTIVITY_STATUS_REPORT_SQL = f"""
WITH {_PAIRS_SQL}
SELECT p.user_id, p.activity_id, a.course_id, a.end_date,
       CASE WHEN p.graded THEN 'corrected'
            WHEN a.end_date < DATE '2026-06-30' AND NOT a.enable_expired_date THEN 'undelivered'
            WHEN sp.user_id IS NOT NULL THEN 'finished'
            WHEN a.end_date < DATE '2026-06-30' THEN 'overdue'
            ELSE 'current' END AS status
FROM pairs p JOIN activities a ON a.activity_id = p.activity_id
LEFT JOIN sub_pairs sp ON sp.user_id = p.user_id AND sp.activity_id = p.activity_id
"""

GRADING_STATUS_REPORT_SQL = f"""
WITH {_PAIRS_SQL}
SELECT p.user_id, p.activity_id, p.grade,
       CASE WHEN sp.user_id IS NULL THEN 'not_submitted' WHEN p.grade IS NOT NULL THEN 'graded'
            ELSE 'ungraded' END AS status
FROM pairs p LEFT JOIN sub_pairs sp ON sp.user_id = p.user_id AND sp.activity_id = p.activity_id
"""

CLASS_ACTIVITY_DASHBOARD_SQL = f"""
WITH {_PAIRS_SQL},
ap AS (SELECT a.course_id, p.*, sp.user_id IS NOT NULL AS submitted FROM pairs p
       JOIN activities a ON a.activity_id = p.activity_id
       LEFT JOIN sub_pairs sp ON sp.user_id = p.user_id AND sp.activity_id = p.activity_id),
agg AS (SELECT course_id, count(*) AS n_assigned, count(*) FILTER (WHERE submitted) AS n_submitted,
               count(*) FILTER (WHERE grade BETWEEN 0 AND 10) AS n_graded,
               avg(grade) FILTER (WHERE grade BETWEEN 0 AND 10) AS mean_grade FROM ap GROUP BY 1)
SELECT c.course_id,
       coalesce((SELECT count(*) FROM activities a WHERE a.course_id = c.course_id), 0) AS n_activities,
       coalesce((SELECT count(DISTINCT user_id) FROM enrolments e WHERE e.course_id = c.course_id), 0)
         AS n_students,
       coalesce(agg.n_assigned, 0) AS n_assigned, coalesce(agg.n_submitted, 0) AS n_submitted,
       coalesce(agg.n_graded, 0) AS n_graded, agg.mean_grade
FROM courses c LEFT JOIN agg ON agg.course_id = c.course_id
"""

LATE_SUBMISSION_RATE_BY_COURSE_SQL = """
SELECT a.course_id, count(*) AS n_submissions,
       count(*) FILTER (WHERE CAST(s.date_resolution AS DATE) > a.end_date) AS n_late,
       count(*) FILTER (WHERE CAST(s.date_resolution AS DATE) > a.end_date) / count(*) AS late_share
FROM (SELECT DISTINCT * FROM submissions) s JOIN activities a ON a.activity_id = s.activity_id
GROUP BY 1
"""

COURSE_ROSTER_SQL = """
SELECT e.course_id, e.user_id, u.name, u.surname
FROM (SELECT DISTINCT course_id, user_id FROM enrolments) e
JOIN app_users u ON u.user_id = e.user_id
WHERE e.course_id IN (SELECT course_id FROM courses)
"""

STUDENTS_NOT_IN_COURSE_SQL = """
SELECT c.course_id, u.user_id FROM courses c JOIN app_users u ON u.cue = c.cue AND u.role_id = 3
WHERE NOT EXISTS (SELECT 1 FROM enrolments e WHERE e.course_id = c.course_id AND e.user_id = u.user_id)
"""

USER_COURSE_LISTS_SQL = """
SELECT u.user_id,
       coalesce(list(DISTINCT e.course_id ORDER BY e.course_id) FILTER (WHERE e.course_id IS NOT NULL),
                []::BIGINT[]) AS course_ids,
       count(DISTINCT e.course_id)::INTEGER AS n_courses
FROM app_users u LEFT JOIN enrolments e ON e.user_id = u.user_id
GROUP BY 1
"""

VALIDATE_USER_REGISTRATIONS_SQL = r"""
SELECT user_id, failures, len(failures) = 0 AS is_valid FROM (
  SELECT u.user_id, list_filter([
    CASE WHEN coalesce(trim(username), '') = '' OR coalesce(trim(email), '') = '' OR coalesce(trim(name), '') = ''
           OR coalesce(trim(surname), '') = '' OR birthday IS NULL THEN 'required' END,
    CASE WHEN NOT coalesce(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), false)
         THEN 'email_shape' END,
    CASE WHEN birthday > CAST(created_at AS DATE) - INTERVAL 8 YEAR THEN 'min_age' END,
    CASE WHEN EXISTS (SELECT 1 FROM app_users o WHERE o.user_id < u.user_id
                      AND lower(trim(o.email)) = lower(trim(u.email))) THEN 'email_taken' END,
    CASE WHEN EXISTS (SELECT 1 FROM app_users o WHERE o.user_id < u.user_id
                      AND lower(trim(o.username)) = lower(trim(u.username))) THEN 'username_taken' END
  ], lambda x: x IS NOT NULL) AS failures
  FROM app_users u)
"""

VALIDATE_COURSES_SQL = """
SELECT course_id, failures, len(failures) = 0 AS is_valid FROM (
  SELECT course_id, list_filter([
    CASE WHEN coalesce(trim(name), '') = '' OR start_date IS NULL OR end_date IS NULL
           OR coalesce(trim(cicle), '') = '' OR coalesce(trim(curricular_scope), '') = ''
           OR coalesce(trim(cue), '') = '' THEN 'required' END,
    CASE WHEN end_date < start_date THEN 'end_before_start' END], lambda x: x IS NOT NULL) AS failures
  FROM courses)
"""

CLASS_FORM_CHECK_SQL = """
SELECT *, len(failures) = 0 AS is_valid FROM (
  SELECT 'activity' AS kind, activity_id AS id, list_filter([
    CASE WHEN start_date IS NULL OR end_date IS NULL OR dataset_id IS NULL OR coalesce(trim(description), '') = ''
           OR coalesce(trim(objective), '') = '' OR coalesce(trim(statement_title), '') = ''
           OR coalesce(trim(statement), '') = '' THEN 'required' END,
    CASE WHEN coalesce(len(list_filter(graphs, lambda x: x IS NOT NULL)), 0) = 0 THEN 'no_graph' END,
    CASE WHEN end_date < start_date THEN 'end_before_start' END], lambda x: x IS NOT NULL) AS failures
  FROM activities LEFT JOIN activity_forms USING (activity_id)
  UNION ALL
  SELECT 'course', course_id, list_filter([
    CASE WHEN coalesce(trim(name), '') = '' OR start_date IS NULL OR end_date IS NULL
           OR coalesce(trim(cicle), '') = '' OR coalesce(trim(curricular_scope), '') = ''
           OR coalesce(trim(cue), '') = '' THEN 'required' END,
    CASE WHEN end_date < start_date THEN 'end_before_start' END,
    CASE WHEN start_date < DATE '2026-03-10' THEN 'start_in_past' END], lambda x: x IS NOT NULL)
  FROM courses)
"""

TEACHER_UPLOAD_SUMMARY_SQL = """
WITH lines AS (
  SELECT dataset_id, count(*) AS lines FROM (SELECT DISTINCT dataset_id, row_no FROM health_readings) GROUP BY 1
  UNION ALL
  SELECT dataset_id, count(*) FROM (SELECT DISTINCT dataset_id, record_no FROM person_docs) GROUP BY 1),
l AS (SELECT dataset_id, sum(lines) AS lines FROM lines GROUP BY 1),
a AS (SELECT dataset_id, count(*) AS n FROM activities WHERE dataset_id IS NOT NULL GROUP BY 1)
SELECT u.owner_id, count(*) AS n_datasets, count(*) FILTER (WHERE file_kind = 'csv') AS n_csv,
       count(*) FILTER (WHERE file_kind = 'json') AS n_json,
       coalesce(sum(l.lines), 0)::BIGINT AS n_lines, coalesce(sum(a.n), 0)::BIGINT AS n_activities
FROM uploads u LEFT JOIN l USING (dataset_id) LEFT JOIN a USING (dataset_id)
GROUP BY 1
"""


def student_course_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of students linked through shared courses, labelled by their least user_id.

    Labels travel student → course → student, so a course with many students
    is one aggregate row per round, never all pairs of its students.
    """
    enrolments = read_table(spark, base_dir, "enrolments").select("user_id", "course_id")
    return bipartite_components(enrolments, "user_id", "course_id")


def dataset_usage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded dataset: activities that chart it, students assigned to them, distinct submissions.

    Lets a teacher see which datasets classes actually work with. Every
    uploads row gets a row; counts are 0 when nothing uses the dataset.
    """
    uploads = read_table(spark, base_dir, "uploads").select("dataset_id")
    activities = (read_table(spark, base_dir, "activities").where(F.col("dataset_id").isNotNull())
                  .select("activity_id", "dataset_id"))
    n_activities = activities.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_activities"))
    assigned = (read_table(spark, base_dir, "assignments").select(*PAIR).distinct()
                .join(activities, "activity_id").groupBy("dataset_id")
                .agg(F.count_distinct("user_id").alias("n_students")))
    submitted = (distinct_submissions(read_table(spark, base_dir, "submissions"), "activity_id")
                 .join(activities, "activity_id").groupBy("dataset_id")
                 .agg(F.count(F.lit(1)).alias("n_submissions")))
    out = uploads.join(n_activities, "dataset_id", "left").join(assigned, "dataset_id", "left") \
        .join(submitted, "dataset_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("dataset_id", *[F.coalesce(F.col(c), zero).alias(c)
                                      for c in ("n_activities", "n_students", "n_submissions")])


def course_grade_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per course, how many graded assignments got each grade from 0 to 10 (their greatest grade)."""
    activities = read_table(spark, base_dir, "activities").select("activity_id", "course_id")
    pairs = assigned_pairs(read_table(spark, base_dir, "assignments")).where(F.col("grade").between(0, 10))
    return (pairs.join(activities, "activity_id").groupBy("course_id", F.col("grade").cast("int").alias("grade"))
            .agg(F.count(F.lit(1)).alias("n")))


DATASET_USAGE_REPORT_SQL = """
WITH a AS (SELECT activity_id, dataset_id FROM activities WHERE dataset_id IS NOT NULL)
SELECT u.dataset_id,
       (SELECT count(*) FROM a WHERE a.dataset_id = u.dataset_id) AS n_activities,
       (SELECT count(DISTINCT s.user_id) FROM assignments s JOIN a ON a.activity_id = s.activity_id
        WHERE a.dataset_id = u.dataset_id) AS n_students,
       (SELECT count(DISTINCT r.resolution_id) FROM submissions r JOIN a ON a.activity_id = r.activity_id
        WHERE a.dataset_id = u.dataset_id) AS n_submissions
FROM uploads u
"""

COURSE_GRADE_DISTRIBUTION_SQL = """
SELECT a.course_id, p.grade::INTEGER AS grade, count(*) AS n
FROM (SELECT user_id, activity_id, max(calification) AS grade FROM assignments GROUP BY 1, 2) p
JOIN activities a ON a.activity_id = p.activity_id
WHERE p.grade BETWEEN 0 AND 10
GROUP BY 1, 2
"""
