"""Typed ingest of uploaded CSV datasets.

``health_readings`` holds the raw lines of every uploaded CSV file, all text.
These jobs de-duplicate redelivered lines, type each field with the upload's
declared date format, number each dataset's records, infer and audit the
column types, and store the typed table. Downstream chart jobs start from
``typed_readings``.

A third of all lines may belong to one dataset, so nothing here windows over
a whole dataset: record ids come from ``number_by_integer_key`` and every
per-dataset summary is an aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pizarra.functions import casts
from pizarra.functions.sqltext import date_sql, number_sql
from pizarra.operators.ids import number_by_integer_key, number_rows
from pizarra.sources.appends import append_delivery, read_deliveries
from pizarra.sources.csv import read_csv
from pizarra.sources.datasets import describe_datasets, new_dataset_ids, read_stored, write_datasets
from pizarra.sources.tables import read_table, run_dir, source_tag, store_dir

NUMERIC_COLUMNS = ("temperatura", "valor", "latitud", "longitud")
TEXT_COLUMNS = ("financiacion", "resultado")
READING_COLUMNS = ("fecha", "temperatura", "financiacion", "resultado", "valor", "latitud", "longitud")


RAW_LINE_COLUMNS = ("dataset_id", "row_no", *READING_COLUMNS)


def read_uploaded_lines(spark: SparkSession, path: str, quote: str = "'") -> DataFrame:
    """Read raw reading lines from CSV files with a header, columns by position.

    Quoting with ``'`` keeps comma decimals such as '37,5' in one field.
    """
    df = read_csv(spark, path, names=RAW_LINE_COLUMNS, header=True, quote=quote)
    return df.select(F.col("dataset_id").cast("bigint"), F.col("row_no").cast("bigint"), *READING_COLUMNS)


def csv_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The CSV uploads with their declared date formats."""
    return (read_table(spark, base_dir, "uploads")
            .where(F.col("file_kind") == "csv")
            .select("dataset_id", "date_format"))


# Record numbering works on blocks of 2**16 consecutive row numbers.
LINE_BLOCK_BITS = 16
# Lines that one task de-duplicates, about.
LINES_PER_TASK = 250_000


def distinct_lines(readings: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """One row per (dataset_id, row_no), with the line's numbering block ``line_block``.

    Redelivered lines are exact copies, so a whole-row distinct removes them.
    The rows are hash-partitioned on the line key first: that is the one
    shuffle the distinct needs anyway, it spreads a hot dataset evenly, and
    it skips a map-side partial aggregation that would shrink nothing
    (copies are rare).

    A distinct holds all rows of its task in memory, and narrow rows shuffle so
    small that partitions of a fixed size in bytes would hold millions. So the
    number of partitions follows the number of lines, counted in ``counted``
    where a table with at least as many rows is cheaper to count.
    """
    blocked = readings.withColumn("line_block", F.shiftright(F.col("row_no"), LINE_BLOCK_BITS))
    tasks = -(-(readings if counted is None else counted).count() // LINES_PER_TASK)
    return blocked.repartition(max(1, tasks), "dataset_id", "row_no").distinct()


def csv_lines(spark: SparkSession, base_dir: str, columns: tuple[str, ...] = READING_COLUMNS,
              only: DataFrame | None = None) -> DataFrame:
    """Distinct raw lines of CSV uploads with each dataset's date format.

    Only the key and ``columns`` are kept, before the de-duplication: copies
    agree on every column, so de-duplicating the narrow rows is the same and
    shuffles less. ``only`` (a frame of dataset ids) restricts the lines to
    those datasets before any work is done on them.
    """
    readings = read_table(spark, base_dir, "health_readings").select("dataset_id", "row_no", *columns)
    uploads = csv_uploads(spark, base_dir)
    if only is not None:
        uploads = uploads.join(only.select("dataset_id"), "dataset_id", "left_semi")
    return distinct_lines(readings.join(uploads, "dataset_id"), counted=readings)


def type_lines(lines: DataFrame, columns: tuple[str, ...] = READING_COLUMNS) -> DataFrame:
    """Apply the cast rules to raw lines that carry their ``date_format``."""
    def typed(c: str):
        if c == "fecha":
            return casts.parse_date("fecha", "date_format").alias("fecha")
        if c in NUMERIC_COLUMNS:
            return casts.parse_number(c).alias(c)
        return F.col(c)

    return lines.select("dataset_id", "row_no", "line_block",
                        *[typed(c) for c in READING_COLUMNS if c in columns])


def typed_readings(spark: SparkSession, base_dir: str, with_ids: bool = True,
                   columns: tuple[str, ...] = READING_COLUMNS, only: DataFrame | None = None) -> DataFrame:
    """Typed records of every CSV upload; ``record_id`` numbers lines in row order.

    ``columns`` narrows the record to the attributes a job uses; ``only``
    restricts it to some datasets.
    """
    typed = type_lines(csv_lines(spark, base_dir, columns, only), columns)
    if not with_ids:
        return typed.drop("line_block")
    return number_lines(typed).select("dataset_id", "record_id", "row_no", *[c for c in READING_COLUMNS if c in columns])


def number_lines(typed: DataFrame) -> DataFrame:
    """Typed lines with ``record_id``, which numbers each dataset's lines in row order."""
    return number_by_integer_key(typed, ["dataset_id"], "row_no", "record_id",
                                 block_bits=LINE_BLOCK_BITS, block="line_block")


TYPED_SCHEMA = ("dataset_id bigint, record_id bigint, row_no bigint, fecha date, temperatura double, "
                "financiacion string, resultado string, valor double, latitud double, longitud double")


def load_csv_upload(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Load every CSV upload: infer and audit the types, then store the typed records.

    Datasets already stored are refused before any of their lines is read
    twice. For the others the column profile, the structure listing and the
    cast audit are stored beside the records, which are partitioned by dataset id.
    Returns the stored typed records of the datasets in the input, so running
    the job twice gives the same rows.
    """
    store = store or store_dir(spark, f"readings-{source_tag(base_dir)}")
    uploads = csv_uploads(spark, base_dir)
    fresh = new_dataset_ids(spark, uploads, f"{store}/records")
    described = read_deliveries(spark, f"{store}/profile", PROFILE_SCHEMA)
    unfinished = uploads.select("dataset_id").join(described, "dataset_id", "left_anti").unionByName(fresh).distinct()
    # The profile, the numbering and the records all need the distinct lines, so these are found once and kept.
    target = run_dir(spark, "upload-lines")
    csv_lines(spark, base_dir, only=unfinished).write.parquet(target)
    lines = spark.read.parquet(target)
    profile = describe_datasets(spark, uploads, f"{store}/profile", PROFILE_SCHEMA,
                                lambda new: column_profile(lines.join(new, "dataset_id", "left_semi")))
    describe_datasets(spark, uploads, f"{store}/structure", COLUMNS_SCHEMA,
                      lambda new: inferred_types(profile.join(new, "dataset_id", "left_semi")))
    describe_datasets(spark, uploads, f"{store}/audit", AUDIT_SCHEMA,
                      lambda new: cast_audit(profile.join(new, "dataset_id", "left_semi")))
    records = number_lines(type_lines(lines.join(fresh, "dataset_id", "left_semi")))
    write_datasets(records.select("dataset_id", "record_id", "row_no", *READING_COLUMNS), f"{store}/records")
    stored = read_stored(spark, f"{store}/records", uploads, TYPED_SCHEMA)
    return stored.select("dataset_id", "record_id", "row_no", *READING_COLUMNS)


def append_lines(lines: DataFrame, store: str) -> DataFrame:
    """Add raw lines to the datasets in ``store`` and return all that is stored there.

    ``lines`` has a ``date_format`` beside each raw line. A line that is stored
    already stays as it is, so appending twice changes nothing. New lines are
    numbered after the dataset's greatest ``record_id`` in row order. A failed
    append leaves the stored lines untouched.
    """
    spark = lines.sparkSession
    stored = read_deliveries(spark, store, TYPED_SCHEMA)
    fresh = (distinct_lines(lines.select(*RAW_LINE_COLUMNS, "date_format"))
             .join(stored.select("dataset_id", "row_no"), ["dataset_id", "row_no"], "left_anti"))
    numbered = number_lines(type_lines(fresh))
    last = stored.groupBy("dataset_id").agg(F.max("record_id").alias("last"))
    rows = (numbered.join(last, "dataset_id", "left")
            .withColumn("record_id", F.col("record_id") + F.coalesce("last", F.lit(0)))
            .select("dataset_id", "record_id", "row_no", *READING_COLUMNS))
    append_delivery(rows, store)
    return read_deliveries(spark, store, TYPED_SCHEMA)


def _long_fields(lines: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per line and field: (dataset_id, date_format, column_name, text).

    Classifying one field per row keeps each generated expression small
    enough for the JIT compiler; the rows are folded right back by a
    partially aggregated group-by.
    """
    items = [F.struct(F.lit(c).alias("column_name"), casts.trimmed(c).alias("text")) for c in columns]
    return lines.select("dataset_id", "date_format", F.inline(F.array(*items)))


PROFILE_SCHEMA = ("dataset_id bigint, column_name string, n bigint, n_int bigint, n_num bigint, "
                  "n_date bigint, n_ts bigint")
COLUMNS_SCHEMA = "dataset_id bigint, column_name string, inferred_type string, n_present bigint"
AUDIT_SCHEMA = "dataset_id bigint, column_name string, n_present bigint, n_failed bigint"


def type_fits(t: Column, date_format: Column) -> list[Column]:
    """Aggregates over trimmed texts: how many are present, and how many fit each type."""
    is_number = t.rlike(casts.NUMBER_PATTERN)
    is_integer = is_number & ~t.contains(".") & ~t.contains(",")
    is_stamp = t.contains(":") & casts.parse_timestamp(t, date_format).isNotNull()
    return [F.count(t).alias("n"), F.count_if(is_integer).alias("n_int"), F.count_if(is_number).alias("n_num"),
            F.count_if(casts.parse_date(t, date_format).isNotNull()).alias("n_date"), F.count_if(is_stamp).alias("n_ts")]


def fitting_type() -> Column:
    """The first type that fits every present value: int, numeric, date, timestamp, else string."""
    n = F.col("n")
    return (F.when(n == 0, "string").when(F.col("n_int") == n, "int")
            .when(F.col("n_num") == n, "numeric").when(F.col("n_date") == n, "date")
            .when(F.col("n_ts") == n, "timestamp").otherwise("string"))


def column_profile(lines: DataFrame) -> DataFrame:
    """Per dataset and column: present values and how many fit each type, in one pass.

    Feeds both the inferred types and the cast audit. Integer text is number
    text without a decimal mark, and only text with a ':' can be a
    timestamp, so each value costs one number match and at most two parses.
    """
    long = _long_fields(lines, READING_COLUMNS)
    return long.groupBy("dataset_id", "column_name").agg(*type_fits(F.col("text"), F.col("date_format")))


def inferred_types(profile: DataFrame) -> DataFrame:
    """One type per dataset and column, with the number of present values."""
    return profile.select("dataset_id", "column_name", fitting_type().alias("inferred_type"),
                          F.col("n").alias("n_present"))


def cast_audit(profile: DataFrame) -> DataFrame:
    """Present values that fail their intended cast: date for fecha, number for the measures."""
    fits = F.when(F.col("column_name") == "fecha", F.col("n_date")).otherwise(F.col("n_num"))
    return profile.where(F.col("column_name").isin("fecha", *NUMERIC_COLUMNS)).select(
        "dataset_id", "column_name", F.col("n").alias("n_present"), (F.col("n") - fits).alias("n_failed"))


def infer_upload_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """One inferred type per dataset and column, from all present (trimmed, non-blank) values."""
    return inferred_types(column_profile(csv_lines(spark, base_dir)))


def audit_upload_casts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset and column, present values that fail their intended cast."""
    return cast_audit(column_profile(csv_lines(spark, base_dir)))


def parse_upload_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each numeric field of each distinct line, with its value and whether it is an integer."""
    lines = distinct_lines(read_table(spark, base_dir, "health_readings")
                           .select("dataset_id", "row_no", *NUMERIC_COLUMNS))
    items = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in NUMERIC_COLUMNS]
    long = lines.select("dataset_id", "row_no", F.inline(F.array(*items))).where(F.col("raw").isNotNull())
    return long.select("dataset_id", "row_no", "column_name", "raw",
                       casts.parse_number("raw").alias("value"),
                       F.coalesce(casts.is_integer_text("raw"), F.lit(False)).alias("is_integer"))


def parse_upload_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct line's date text parsed with its dataset's declared format."""
    table = read_table(spark, base_dir, "health_readings")
    readings = table.where(F.col("fecha").isNotNull()).select("dataset_id", "row_no", "fecha")
    uploads = read_table(spark, base_dir, "uploads").select("dataset_id", "date_format")
    lines = distinct_lines(readings.join(uploads, "dataset_id"), counted=table)
    return lines.select("dataset_id", "row_no", "date_format", "fecha",
                        casts.parse_date("fecha", "date_format").alias("fecha_date"))


def parse_stamp_texts(stamps: DataFrame) -> DataFrame:
    """Parse ``stamp_text`` ('<date> HH:mm:ss[.fraction]') with each row's ``date_format``."""
    return stamps.select("dataset_id", "row_no", "stamp_text",
                         casts.parse_timestamp("stamp_text", "date_format").alias("stamp"))


def upload_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset: raw rows, distinct lines, lines delivered more than once, last line."""
    per_line = (read_table(spark, base_dir, "health_readings")
                .groupBy("dataset_id", "row_no").agg(F.count(F.lit(1)).alias("copies")))
    return per_line.groupBy("dataset_id").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("copies") > 1).alias("n_repeated_lines"),
        F.max("row_no").alias("max_row_no"))


DICTIONARY_COLUMNS = ("temperatura", "resultado")


def _dictionary_items(typed: DataFrame) -> DataFrame:
    items = [F.struct(F.lit("temperatura").alias("column_name"),
                      F.col("temperatura").alias("value_num"),
                      F.lit(None).cast("string").alias("value_text")),
             F.struct(F.lit("resultado").alias("column_name"),
                      F.lit(None).cast("double").alias("value_num"),
                      F.col("resultado").alias("value_text"))]
    long = typed.select("*", F.inline(F.array(*items)))
    return long.where(F.col("value_num").isNotNull() | F.col("value_text").isNotNull())


def upload_value_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct typed values per dataset and attribute, numbered from 1 in value order."""
    typed = typed_readings(spark, base_dir, with_ids=False, columns=DICTIONARY_COLUMNS)
    values = _dictionary_items(typed.select("dataset_id", *DICTIONARY_COLUMNS)) \
        .select("dataset_id", "column_name", "value_num", "value_text").distinct()
    numbered = number_rows(values, ["dataset_id", "column_name"],
                           [F.col("value_num").asc_nulls_first(), F.col("value_text").asc_nulls_first()],
                           name="value_id")
    return numbered.select("dataset_id", "column_name", "value_id", "value_num", "value_text")


def upload_value_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each typed record's link to its dictionary entry per attribute; nulls get no link."""
    typed = typed_readings(spark, base_dir, columns=DICTIONARY_COLUMNS)
    long = _dictionary_items(typed.select("dataset_id", "record_id", *DICTIONARY_COLUMNS))
    dictionary = upload_value_dictionary(spark, base_dir)
    cond = ((long.dataset_id == dictionary.dataset_id) & (long.column_name == dictionary.column_name)
            & long.value_num.eqNullSafe(dictionary.value_num)
            & long.value_text.eqNullSafe(dictionary.value_text))
    return long.join(dictionary, cond).select(long.dataset_id, long.record_id, long.column_name,
                                              dictionary.value_id)


# Reference SQL (DuckDB) for the typed records: what typed_readings returns.
TYPED_READINGS_SQL = f"""
SELECT dataset_id, row_number() OVER (PARTITION BY dataset_id ORDER BY row_no) AS record_id, row_no,
       {date_sql('fecha', 'date_format')} AS fecha,
       {number_sql('temperatura')} AS temperatura,
       financiacion, resultado,
       {number_sql('valor')} AS valor,
       {number_sql('latitud')} AS latitud,
       {number_sql('longitud')} AS longitud
FROM (SELECT DISTINCT h.*, u.date_format
      FROM health_readings h JOIN uploads u ON u.dataset_id = h.dataset_id AND u.file_kind = 'csv')
"""

LOAD_CSV_UPLOAD_SQL = TYPED_READINGS_SQL

PARSE_UPLOAD_DATES_SQL = f"""
SELECT DISTINCT h.dataset_id, h.row_no, u.date_format, h.fecha,
       {date_sql('h.fecha', 'u.date_format')} AS fecha_date
FROM health_readings h JOIN uploads u ON u.dataset_id = h.dataset_id
WHERE h.fecha IS NOT NULL
"""

PARSE_UPLOAD_NUMBERS_SQL = "\nUNION ALL\n".join(
    f"""SELECT dataset_id, row_no, '{c}' AS column_name, {c} AS raw, {number_sql(c)} AS value,
       coalesce(regexp_full_match(trim({c}), '-?[0-9]+'), false) AS is_integer
FROM (SELECT DISTINCT dataset_id, row_no, {c} FROM health_readings) WHERE {c} IS NOT NULL"""
    for c in NUMERIC_COLUMNS)

UPLOAD_QUALITY_REPORT_SQL = """
SELECT dataset_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_lines,
       count(*) FILTER (WHERE copies > 1) AS n_repeated_lines, max(row_no) AS max_row_no
FROM (SELECT dataset_id, row_no, count(*) AS copies FROM health_readings GROUP BY 1, 2)
GROUP BY dataset_id
"""


def _present_sql(c: str) -> str:
    return f"nullif(trim({c}), '')"


AUDIT_UPLOAD_CASTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT dataset_id, '{c}' AS column_name, count({_present_sql(c)}) AS n_present,
       count(*) FILTER (WHERE {_present_sql(c)} IS NOT NULL AND ({parsed}) IS NULL) AS n_failed
FROM (SELECT DISTINCT h.*, u.date_format FROM health_readings h
      JOIN uploads u ON u.dataset_id = h.dataset_id AND u.file_kind = 'csv')
GROUP BY dataset_id"""
    for c, parsed in [("fecha", date_sql("fecha", "date_format")),
                      *[(c, number_sql(c)) for c in NUMERIC_COLUMNS]])

_DICTIONARY_BODY_SQL = """
SELECT dataset_id, column_name,
       row_number() OVER (PARTITION BY dataset_id, column_name
                          ORDER BY value_num NULLS FIRST, value_text COLLATE "C" NULLS FIRST) AS value_id,
       value_num, value_text
FROM (SELECT DISTINCT dataset_id, 'temperatura' AS column_name, temperatura AS value_num,
             NULL::VARCHAR AS value_text FROM typed WHERE temperatura IS NOT NULL
      UNION ALL
      SELECT DISTINCT dataset_id, 'resultado', NULL::DOUBLE, resultado FROM typed WHERE resultado IS NOT NULL)
"""

UPLOAD_VALUE_DICTIONARY_SQL = f"WITH typed AS ({TYPED_READINGS_SQL}) {_DICTIONARY_BODY_SQL}"

UPLOAD_VALUE_LINKS_SQL = f"""
WITH typed AS ({TYPED_READINGS_SQL}), dict AS ({_DICTIONARY_BODY_SQL})
SELECT t.dataset_id, t.record_id, 'temperatura' AS column_name, d.value_id
FROM typed t JOIN dict d ON d.dataset_id = t.dataset_id AND d.column_name = 'temperatura'
  AND d.value_num = t.temperatura
UNION ALL
SELECT t.dataset_id, t.record_id, 'resultado', d.value_id
FROM typed t JOIN dict d ON d.dataset_id = t.dataset_id AND d.column_name = 'resultado'
  AND d.value_text = t.resultado
"""

_TIME_REGEX = r"\S+ ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def _infer_sql(c: str) -> str:
    t = f"nullif(trim({c}), '')"
    is_date = f"({date_sql(t, 'date_format')}) IS NOT NULL"
    is_ts = (f"(regexp_full_match({t}, '{_TIME_REGEX}') AND "
             f"({date_sql(f'split_part({t}, chr(32), 1)', 'date_format')}) IS NOT NULL)")
    return f"""SELECT dataset_id, '{c}' AS column_name,
       CASE WHEN count({t}) = 0 THEN 'string'
            WHEN count(*) FILTER (WHERE regexp_full_match({t}, '-?[0-9]+')) = count({t}) THEN 'int'
            WHEN count(*) FILTER (WHERE regexp_full_match({t}, '-?[0-9]+([.,][0-9]+)?')) = count({t})
              THEN 'numeric'
            WHEN count(*) FILTER (WHERE {is_date}) = count({t}) THEN 'date'
            WHEN count(*) FILTER (WHERE {is_ts}) = count({t}) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count({t}) AS n_present
FROM (SELECT DISTINCT h.*, u.date_format FROM health_readings h
      JOIN uploads u ON u.dataset_id = h.dataset_id AND u.file_kind = 'csv')
GROUP BY dataset_id"""


INFER_UPLOAD_TYPES_SQL = "\nUNION ALL\n".join(_infer_sql(c) for c in READING_COLUMNS)
