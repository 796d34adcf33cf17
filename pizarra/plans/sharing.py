"""Dataset sharing: who may see which dataset, reach per dataset, course attachments, search.

A dataset is visible to a user when it is public, owned by the user, shared
with the user's school (protected datasets), or attached to a course the user
is enrolled in or owns. Each reason is one equi-join; the reasons are united
and de-duplicated. Public datasets are listed once with a null user rather
than once per user, which would be a cross join of users and datasets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pizarra.operators.filters import search_names
from pizarra.operators.ids import number_rows
from pizarra.sources.tables import read_table

# Public datasets searched for by the search page, and the page shown.
SEARCH_TEXT = "temperaturas"
SEARCH_PAGE = 2
PAGE_SIZE = 10


def visible_items(uploads: DataFrame, users: DataFrame, grants: DataFrame, enrolments: DataFrame,
                  courses: DataFrame) -> DataFrame:
    """Distinct (user_id, dataset_id, reason) rows: public, owner, school or course.

    A grant naming a course missing from ``courses``, or a school that no
    user has, reaches nobody.
    """
    users = users.select("user_id", "cue")
    public = uploads.where(F.col("share") == "publico").select(
        F.lit(None).cast("bigint").alias("user_id"), "dataset_id", F.lit("public").alias("reason"))
    owner = (uploads.join(users.select("user_id"), uploads.owner_id == users.user_id)
             .select("user_id", "dataset_id", F.lit("owner").alias("reason")))
    protected = uploads.where(F.col("share") == "protegido").select("dataset_id")
    school_grants = grants.where(F.col("grant_kind") == "establishment").select("dataset_id", "cue")
    school = (school_grants.join(protected, "dataset_id").join(users, "cue")
              .select("user_id", "dataset_id", F.lit("school").alias("reason")))
    course_grants = grants.where(F.col("grant_kind") == "course").select("dataset_id", "course_id")
    members = (enrolments.select("course_id", "user_id")
               .unionByName(courses.select("course_id", F.col("owner_id").alias("user_id")))
               .join(users.select("user_id"), "user_id")
               .join(courses.select("course_id"), "course_id").distinct())
    course = (course_grants.join(members, "course_id")
              .select("user_id", "dataset_id", F.lit("course").alias("reason")))
    return public.unionByName(owner).unionByName(school).unionByName(course).distinct()


def _visibility(spark: SparkSession, base_dir: str) -> DataFrame:
    return visible_items(read_table(spark, base_dir, "uploads"), read_table(spark, base_dir, "app_users"),
                         read_table(spark, base_dir, "dataset_grants"),
                         read_table(spark, base_dir, "enrolments"), read_table(spark, base_dir, "courses"))


def dataset_visibility_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which user may see which dataset and why; public datasets once, with a null user."""
    return _visibility(spark, base_dir)


def dataset_reach_by_school(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per non-public dataset, distinct users reached in all and through school or course sharing."""
    rows = _visibility(spark, base_dir).where(F.col("user_id").isNotNull())
    non_public = read_table(spark, base_dir, "uploads").where(F.col("share") != "publico").select("dataset_id")
    kept = rows.join(non_public, "dataset_id", "left_semi")
    return kept.groupBy("dataset_id").agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct(F.when(F.col("reason") == "school", F.col("user_id"))).alias("n_by_school"),
        F.count_distinct(F.when(F.col("reason") == "course", F.col("user_id"))).alias("n_by_course"))


def course_dataset_choices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per course, the datasets attached to it and those its teacher may attach, with their owners.

    A public dataset is open to every course, so it is listed once, with a
    null course, instead of once for each course.
    """
    courses = read_table(spark, base_dir, "courses").select("course_id", F.col("owner_id").alias("teacher_id"), "cue")
    uploads = read_table(spark, base_dir, "uploads").select("dataset_id", "owner_id", "share", "name")
    grants = read_table(spark, base_dir, "dataset_grants")
    pair = ["course_id", "dataset_id"]
    attached = (grants.where(F.col("grant_kind") == "course").select(*pair).distinct()
                .join(courses.select("course_id"), "course_id"))
    closed = uploads.where(F.col("share") != "publico")
    owned = courses.join(closed, F.col("teacher_id") == F.col("owner_id")).select(*pair)
    shared = (grants.where(F.col("grant_kind") == "establishment").select("dataset_id", "cue").distinct()
              .join(closed.where(F.col("share") == "protegido").select("dataset_id"), "dataset_id")
              .join(courses, "cue").select(*pair))
    public = uploads.where(F.col("share") == "publico").select(F.lit(None).cast("bigint").alias("course_id"), "dataset_id")
    available = owned.unionByName(shared).distinct().join(attached, pair, "left_anti").unionByName(public)
    owners = read_table(spark, base_dir, "app_users").select(
        F.col("user_id").alias("owner_id"), F.col("name").alias("owner_name"), F.col("surname").alias("owner_surname"))
    return (attached.withColumn("status", F.lit("attached"))
            .unionByName(available.withColumn("status", F.lit("available")))
            .join(uploads, "dataset_id").join(owners, "owner_id", "left")
            .select(*pair, "status", "name", "owner_name", "owner_surname"))


def user_dataset_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's own datasets ('private') and those shared with them ('protected'), in pages by name.

    Positions come from ranges of rows and their offsets, so a list of any
    length is ordered by many tasks. Datasets of unknown owners are left out.
    """
    shared = (_visibility(spark, base_dir).where(F.col("reason").isin("school", "course"))
              .select("user_id", "dataset_id", F.lit("protected").alias("list_kind")).distinct())
    owners = read_table(spark, base_dir, "app_users").select(
        F.col("user_id").alias("owner_id"), F.col("name").alias("owner_name"), F.col("surname").alias("owner_surname"))
    named = read_table(spark, base_dir, "uploads").select("dataset_id", "name", "owner_id").join(owners, "owner_id")
    listed = (named.select(F.col("owner_id").alias("user_id"), F.lit("private").alias("list_kind"), "dataset_id", "name",
                           "owner_name", "owner_surname")
              .unionByName(shared.join(named.drop("owner_id"), "dataset_id")))
    group = ["user_id", "list_kind"]
    placed = number_rows(listed, group, [F.col("name").asc_nulls_last(), F.col("dataset_id")], "position")
    page = F.floor((F.col("position") - 1) / PAGE_SIZE).cast("bigint") + 1
    paged = placed.withColumn("page", page)
    return (paged.join(paged.groupBy(*group).agg(F.max("page").alias("n_pages")), group)
            .select("user_id", "list_kind", "position", "page", "n_pages", "dataset_id", "name", "owner_name", "owner_surname"))


def paginate(df: DataFrame, order: list, page: int, size: int = PAGE_SIZE) -> DataFrame:
    """One 1-based page in ``order`` with its positions and the page count.

    The page is a top-k (offset plus limit) taken map-side; only the row
    count reaches the driver, to compute ``n_pages = floor((rows − 1)/size) + 1``
    (0 for no rows).
    """
    rows = df.count()
    n_pages = (rows - 1) // size + 1 if rows else 0
    first = (page - 1) * size
    window = Window.orderBy(*order)
    taken = df.orderBy(*order).offset(first).limit(size)
    return (taken.withColumn("position", (F.row_number().over(window) + first).cast("int"))
            .withColumn("n_pages", F.lit(n_pages).cast("bigint")))


def dataset_search_page(spark: SparkSession, base_dir: str, text: str = SEARCH_TEXT,
                        page: int = SEARCH_PAGE) -> DataFrame:
    """One page of the public datasets whose name contains the search text, ignoring case."""
    uploads = read_table(spark, base_dir, "uploads").where(F.col("share") == "publico")
    owners = read_table(spark, base_dir, "app_users").select(
        F.col("user_id").alias("owner_id"), F.col("name").alias("owner_name"),
        F.col("surname").alias("owner_surname"))
    candidates = search_names(uploads, "name", text).join(owners, "owner_id")
    shown = paginate(candidates, [F.col("name"), F.col("dataset_id")], page)
    return shown.select("position", "dataset_id", "name", "owner_name", "owner_surname", "n_pages")


DATASET_VISIBILITY_REPORT_SQL = """
SELECT NULL::BIGINT AS user_id, dataset_id, 'public' AS reason FROM uploads WHERE share = 'publico'
UNION
SELECT u.owner_id, u.dataset_id, 'owner' FROM uploads u JOIN app_users a ON a.user_id = u.owner_id
UNION
SELECT a.user_id, g.dataset_id, 'school' FROM dataset_grants g
  JOIN uploads u ON u.dataset_id = g.dataset_id AND u.share = 'protegido'
  JOIN app_users a ON a.cue = g.cue
  WHERE g.grant_kind = 'establishment'
UNION
SELECT m.user_id, g.dataset_id, 'course' FROM dataset_grants g
  JOIN (SELECT e.course_id, e.user_id FROM enrolments e JOIN courses c ON c.course_id = e.course_id
        UNION SELECT course_id, owner_id FROM courses) m ON m.course_id = g.course_id
  JOIN app_users a ON a.user_id = m.user_id
  WHERE g.grant_kind = 'course'
"""

DATASET_REACH_BY_SCHOOL_SQL = f"""
SELECT v.dataset_id, count(DISTINCT v.user_id) AS n_users,
       count(DISTINCT v.user_id) FILTER (WHERE reason = 'school') AS n_by_school,
       count(DISTINCT v.user_id) FILTER (WHERE reason = 'course') AS n_by_course
FROM ({DATASET_VISIBILITY_REPORT_SQL}) v JOIN uploads u ON u.dataset_id = v.dataset_id AND u.share <> 'publico'
WHERE v.user_id IS NOT NULL
GROUP BY 1
"""

COURSE_DATASET_CHOICES_SQL = """
WITH attached AS (
  SELECT DISTINCT g.course_id, g.dataset_id FROM dataset_grants g
  JOIN courses USING (course_id) WHERE g.grant_kind = 'course'),
open AS (
  SELECT c.course_id, u.dataset_id FROM courses c JOIN uploads u ON u.owner_id = c.owner_id AND u.share <> 'publico'
  UNION
  SELECT c.course_id, g.dataset_id FROM courses c
    JOIN dataset_grants g ON g.grant_kind = 'establishment' AND g.cue = c.cue
    JOIN uploads u ON u.dataset_id = g.dataset_id AND u.share = 'protegido'),
rows AS (
  SELECT course_id, dataset_id, 'attached' AS status FROM attached
  UNION ALL SELECT course_id, dataset_id, 'available' FROM (SELECT * FROM open EXCEPT SELECT * FROM attached)
  UNION ALL SELECT NULL, dataset_id, 'available' FROM uploads WHERE share = 'publico')
SELECT r.course_id, r.dataset_id, r.status, u.name, a.name AS owner_name, a.surname AS owner_surname
FROM rows r JOIN uploads u USING (dataset_id) LEFT JOIN app_users a ON a.user_id = u.owner_id
"""

DATASET_SEARCH_PAGE_SQL = """
WITH c AS (
  SELECT u.dataset_id, u.name, a.name AS owner_name, a.surname AS owner_surname,
         row_number() OVER (ORDER BY u.name COLLATE "C", u.dataset_id) AS position
  FROM uploads u JOIN app_users a ON a.user_id = u.owner_id
  WHERE u.share = 'publico' AND contains(lower(u.name), 'temperaturas'))
SELECT position::INTEGER AS position, dataset_id, name, owner_name, owner_surname,
       ((SELECT count(*) FROM c) + 9) // 10 AS n_pages
FROM c WHERE position BETWEEN 11 AND 20
"""

USER_DATASET_LISTS_SQL = f"""
WITH listed AS (
  SELECT owner_id AS user_id, 'private' AS list_kind, dataset_id FROM uploads
  UNION ALL
  SELECT DISTINCT user_id, 'protected', dataset_id FROM ({DATASET_VISIBILITY_REPORT_SQL}) WHERE reason IN ('school', 'course')),
placed AS (
  SELECT l.user_id, list_kind,
         row_number() OVER (PARTITION BY l.user_id, list_kind ORDER BY u.name COLLATE "C" NULLS LAST, u.dataset_id) AS position,
         u.dataset_id, u.name, a.name AS owner_name, a.surname AS owner_surname
  FROM listed l JOIN uploads u USING (dataset_id) JOIN app_users a ON a.user_id = u.owner_id)
SELECT user_id, list_kind, position, (position - 1) // 10 + 1 AS page,
       (count(*) OVER (PARTITION BY user_id, list_kind) + 9) // 10 AS n_pages, dataset_id, name, owner_name, owner_surname
FROM placed
"""
