"""Chart data over the typed readings of CSV uploads.

Each job returns the small table a chart is drawn from: bar counts under a
filter set, a date series with a running total, a two-way table, pie slices
with a folded tail, bubbles, scatter and map points, filter menus, and the
records behind a mark. Every job is one lazy plan: typed scan, filter, one
aggregate (map-side partial) and, where needed, a window over the aggregated
keys only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pizarra.functions import projections
from pizarra.operators import drill, filters, summaries
from pizarra.plans.uploads import READING_COLUMNS, TYPED_READINGS_SQL, typed_readings

G = ["dataset_id"]

# Filter set of the bar chart and its drill-down: funding is public
# (inclusion) or the result is not negative (exclusion), facet mode.
BAR_CONDITIONS = (filters.equals("financiacion", "publico"), filters.excludes("resultado", "negativo"))
# Filter set compared under both combination modes.
FACET_CONDITIONS = (filters.equals("financiacion", "publico"),
                    filters.between("temperatura", 38, 40),
                    filters.excludes("resultado", "negativo"))
# Records shown per dataset by an inspection view.
INSPECT_LIMIT = 1000


def bar_chart_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per result value and dataset under the bar chart's facet filter."""
    typed = typed_readings(spark, base_dir, with_ids=False, columns=("financiacion", "resultado"))
    kept = filters.apply_filters(typed, BAR_CONDITIONS, "facet", axes=["resultado"])
    return summaries.count_by(kept, G, ["resultado"]).orderBy("dataset_id", "resultado")


def line_chart_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per observed date and the running total in date order, per dataset."""
    typed = typed_readings(spark, base_dir, with_ids=False, columns=("fecha",)).where(F.col("fecha").isNotNull())
    counts = summaries.count_by(typed, G, ["fecha"])
    return summaries.running_total(counts, G, "fecha").orderBy("dataset_id", "fecha")


def table_chart_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funding by result counts in long form, with zero cells over the result domain."""
    typed = typed_readings(spark, base_dir, with_ids=False, columns=("financiacion", "resultado"))
    kept = typed.where(F.col("financiacion").isNotNull() & F.col("resultado").isNotNull())
    cells = summaries.pivot_long(kept, typed, G, "financiacion", "resultado")
    return cells.select("dataset_id", "financiacion", "resultado", "n")


def pivot_table_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funding by result counts, one row per funding value with a cell for every result of the dataset."""
    return (table_chart_pivot(spark, base_dir).groupBy(*G, "financiacion")
            .agg(F.sort_array(F.collect_list(F.struct("resultado", "n"))).alias("counts")))


def pie_chart_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per date as pie slices; beyond ten dates the nine earliest are kept."""
    typed = typed_readings(spark, base_dir, with_ids=False, columns=("fecha",)).where(F.col("fecha").isNotNull())
    counts = summaries.count_by(typed, G, ["fecha"])
    slices = summaries.fold_tail(counts, G, "fecha", max_groups=10, by="key")
    shared = summaries.shares(slices, G, "slice_order")
    return shared.select("dataset_id", "slice_order", "label", "is_other", "n", "percentage",
                         "angle", "start_angle", "end_angle").orderBy("dataset_id", "slice_order")


def dot_chart_bubbles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per observed (funding, result) pair with bubble sizes per dataset."""
    typed = typed_readings(spark, base_dir, with_ids=False, columns=("financiacion", "resultado"))
    kept = typed.where(F.col("financiacion").isNotNull() & F.col("resultado").isNotNull())
    counts = summaries.count_by(kept, G, ["financiacion", "resultado"])
    return summaries.bubble_sizes(counts, G)


def scatter_chart_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """One point per record, temperature by result, on categorical axes with jitter."""
    typed = typed_readings(spark, base_dir, columns=("temperatura", "resultado")).where(
        F.col("temperatura").isNotNull() & F.col("resultado").isNotNull())
    xs = summaries.dense_positions(typed, G, "temperatura", "x_pos")
    ys = summaries.dense_positions(typed, G, "resultado", "y_pos")
    placed = typed.join(xs, [*G, "temperatura"]).join(ys, [*G, "resultado"])
    key = F.concat_ws(":", F.col("dataset_id").cast("string"), F.col("record_id").cast("string"))
    return placed.select(
        "dataset_id", "record_id", "temperatura", "resultado",
        projections.jitter(F.col("x_pos"), 0.5, F.concat(key, F.lit(":x"))).alias("x"),
        projections.jitter(F.col("y_pos"), 0.3, F.concat(key, F.lit(":y"))).alias("y"))


def scatter_chart_single_axis(spark: SparkSession, base_dir: str) -> DataFrame:
    """One point per record along temperature, all in one category of the other axis, with jitter."""
    typed = typed_readings(spark, base_dir, columns=("temperatura",)).where(F.col("temperatura").isNotNull())
    placed = typed.join(summaries.dense_positions(typed, G, "temperatura", "x_pos"), [*G, "temperatura"])
    key = F.concat_ws(":", F.col("dataset_id").cast("string"), F.col("record_id").cast("string"))
    return placed.select(
        "dataset_id", "record_id", "temperatura", F.lit("unico valor").alias("y_category"),
        projections.jitter(F.col("x_pos"), 0.5, F.concat(key, F.lit(":x"))).alias("x"),
        projections.jitter(F.lit(0), 0.3, F.concat(key, F.lit(":y"))).alias("y"))


def map_chart_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """One point per record with coordinates, in Web Mercator metres."""
    typed = typed_readings(spark, base_dir, columns=("latitud", "longitud")).where(
        F.col("latitud").isNotNull() & F.col("longitud").isNotNull())
    ok = projections.valid_latitude(F.col("latitud"))
    return typed.select(
        "dataset_id", "record_id", "latitud", "longitud",
        F.when(ok, projections.mercator_x(F.col("longitud"))).alias("x"),
        F.when(ok, projections.mercator_y(F.col("latitud"))).alias("y"))


#: Deepest zoom level of the density map, and the latitude where its square ends.
DEEPEST_ZOOM = 8
MAP_EDGE = 85.0511


def map_density_tiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records in each map tile at every zoom level, per dataset.

    Records are counted once, in the tiles of the deepest level. A tile of a
    level above holds four of the next one, so its counts are sums of those.
    """
    placed = typed_readings(spark, base_dir, with_ids=False, columns=("latitud", "longitud")).where(
        (F.col("latitud") > -MAP_EDGE) & (F.col("latitud") < MAP_EDGE) & (F.col("longitud") >= -180) & (F.col("longitud") < 180))
    x, y = projections.tile(F.col("longitud"), F.col("latitud"), DEEPEST_ZOOM)
    deepest = placed.groupBy("dataset_id", x.alias("x"), y.alias("y")).agg(F.count(F.lit(1)).alias("n"))
    up = F.lit(DEEPEST_ZOOM) - F.col("zoom")
    return (deepest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(DEEPEST_ZOOM))))
            .groupBy("dataset_id", "zoom", F.call_function("shiftright", "x", up).alias("tile_x"),
                     F.call_function("shiftright", "y", up).alias("tile_y")).agg(F.sum("n").alias("n")))


def column_value_facets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each attribute's distinct values with unfiltered record counts, for filter menus."""
    typed = typed_readings(spark, base_dir, with_ids=False)
    return summaries.value_facets(typed, G, text=["financiacion", "resultado"],
                                  numbers=["temperatura", "valor", "latitud", "longitud"],
                                  dates=["fecha"])


def inspect_chart_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole records behind the bar chart's 'positivo' bar, first 1000 per dataset.

    The mark is AND-ed with the chart's filter, so every record returned lies
    inside the bar.
    """
    typed = typed_readings(spark, base_dir)
    marked = drill.mark_records(typed, BAR_CONDITIONS, "facet", ["resultado"],
                                F.col("resultado") == "positivo")
    top = drill.inspect_rows(marked, G, ["record_id"], INSPECT_LIMIT)
    return top.select("dataset_id", "record_id", *READING_COLUMNS)


def pie_tail_drill_down(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records on the dates folded into the date pie's remainder slice, first 1000 per dataset."""
    typed = typed_readings(spark, base_dir, columns=("fecha",)).where(F.col("fecha").isNotNull())
    dates = typed.select(*G, "fecha").distinct()
    w = Window.partitionBy(*G)
    ranked = (dates.withColumn("_rank", F.row_number().over(w.orderBy("fecha")))
              .withColumn("_dates", F.count(F.lit(1)).over(w)))
    folded = ranked.where(F.col("_dates") > 10)
    kept = folded.where(F.col("_rank") <= 9)
    records = typed.join(folded.select(*G).distinct(), G, "left_semi")
    tail = drill.outside_kept_keys(records, kept, [*G, "fecha"])
    top = drill.inspect_rows(tail, G, ["record_id"], INSPECT_LIMIT)
    return top.select("dataset_id", "record_id", "fecha")


def facet_filter_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records kept per dataset by one filter set under the facet and the all modes.

    Both counts come from one pass; a record with a null in any condition
    attribute counts in neither.
    """
    typed = typed_readings(spark, base_dir, with_ids=False,
                           columns=("temperatura", "financiacion", "resultado"))
    complete = F.lit(True)
    for p in filters.condition_paths(FACET_CONDITIONS):
        complete = complete & F.col(p).isNotNull()
    facet = filters.filter_predicate(FACET_CONDITIONS, "facet")
    every = filters.filter_predicate(FACET_CONDITIONS, "all")
    stats = typed.groupBy(*G).agg(F.count_if(complete & facet).alias("facet"),
                                  F.count_if(complete & every).alias("all"))
    return stats.select(*G, F.inline(F.array(
        F.struct(F.lit("facet").alias("mode"), F.col("facet").alias("n")),
        F.struct(F.lit("all").alias("mode"), F.col("all").alias("n")))))


def range_like_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with temperature from 37 to 39 and a result matching '%ivo' (case-sensitive)."""
    typed = typed_readings(spark, base_dir, columns=("temperatura", "resultado"))
    conditions = (filters.between("temperatura", 37, 39), filters.like("resultado", "%ivo"))
    kept = filters.apply_filters(typed, conditions, "all")
    return kept.select("dataset_id", "record_id", "temperatura", "resultado")


def daily_result_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each result's count and share of the day's records, per dataset and date."""
    typed = typed_readings(spark, base_dir, with_ids=False, columns=("fecha", "resultado")).where(
        F.col("fecha").isNotNull() & F.col("resultado").isNotNull())
    counts = summaries.count_by(typed, G, ["fecha", "resultado"])
    day = Window.partitionBy(*G, "fecha")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(day))


def approx_temperature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th percentile temperature per dataset, within a small rank error."""
    typed = typed_readings(spark, base_dir, with_ids=False, columns=("temperatura",)).where(
        F.col("temperatura").isNotNull())
    q = F.percentile_approx("temperatura", [0.5, 0.9], 10000)
    stats = typed.groupBy(*G).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return stats.select(*G, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


_T = f"typed AS ({TYPED_READINGS_SQL})"

BAR_CHART_COUNTS_SQL = f"""
WITH {_T}
SELECT dataset_id, resultado, count(*) AS n FROM typed
WHERE resultado IS NOT NULL AND financiacion IS NOT NULL
  AND (resultado <> 'negativo' OR financiacion = 'publico')
GROUP BY 1, 2
"""

LINE_CHART_SERIES_SQL = f"""
WITH {_T}, c AS (SELECT dataset_id, fecha, count(*) AS n FROM typed WHERE fecha IS NOT NULL GROUP BY 1, 2)
SELECT dataset_id, fecha, n, sum(n) OVER (PARTITION BY dataset_id ORDER BY fecha)::BIGINT AS n_cumulative
FROM c
"""

TABLE_CHART_PIVOT_SQL = f"""
WITH {_T},
kept AS (SELECT * FROM typed WHERE financiacion IS NOT NULL AND resultado IS NOT NULL),
r AS (SELECT DISTINCT dataset_id, financiacion FROM kept),
c AS (SELECT DISTINCT dataset_id, resultado FROM typed WHERE resultado IS NOT NULL),
cells AS (SELECT dataset_id, financiacion, resultado, count(*) AS n FROM kept GROUP BY 1, 2, 3)
SELECT r.dataset_id, r.financiacion, c.resultado, coalesce(cells.n, 0) AS n
FROM r JOIN c USING (dataset_id)
LEFT JOIN cells ON cells.dataset_id = r.dataset_id AND cells.financiacion = r.financiacion
  AND cells.resultado = c.resultado
"""

PIE_CHART_SHARES_SQL = f"""
WITH {_T},
c AS (SELECT dataset_id, fecha, count(*) AS n FROM typed WHERE fecha IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY fecha) AS rk,
             count(*) OVER (PARTITION BY dataset_id) AS groups FROM c),
s AS (SELECT dataset_id,
             CASE WHEN groups > 10 AND rk >= 10 THEN 10 ELSE rk END::INTEGER AS slice_order,
             CASE WHEN groups > 10 AND rk >= 10 THEN 'otros' ELSE strftime(fecha, '%Y-%m-%d') END AS label,
             (groups > 10 AND rk >= 10) AS is_other, n FROM r),
f AS (SELECT dataset_id, slice_order, label, is_other, sum(n)::BIGINT AS n FROM s GROUP BY 1, 2, 3, 4)
SELECT dataset_id, slice_order, label, is_other, n,
       100.0 * n / sum(n) OVER (PARTITION BY dataset_id) AS percentage,
       2 * pi() * n / sum(n) OVER (PARTITION BY dataset_id) AS angle,
       2 * pi() * sum(n) OVER (PARTITION BY dataset_id ORDER BY slice_order) / sum(n) OVER (PARTITION BY dataset_id)
         - 2 * pi() * n / sum(n) OVER (PARTITION BY dataset_id) AS start_angle,
       2 * pi() * sum(n) OVER (PARTITION BY dataset_id ORDER BY slice_order) / sum(n) OVER (PARTITION BY dataset_id)
         AS end_angle
FROM f
"""

DOT_CHART_BUBBLES_SQL = f"""
WITH {_T},
c AS (SELECT dataset_id, financiacion, resultado, count(*) AS n FROM typed
      WHERE financiacion IS NOT NULL AND resultado IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, 30.0 * n / max(n) OVER (PARTITION BY dataset_id) + 10 AS size FROM c
"""

SCATTER_CHART_POINTS_SQL = f"""
WITH {_T},
k AS (SELECT * FROM typed WHERE temperatura IS NOT NULL AND resultado IS NOT NULL),
xs AS (SELECT dataset_id, temperatura, dense_rank() OVER (PARTITION BY dataset_id ORDER BY temperatura) - 1 AS x_pos
       FROM (SELECT DISTINCT dataset_id, temperatura FROM k)),
ys AS (SELECT dataset_id, resultado,
              dense_rank() OVER (PARTITION BY dataset_id ORDER BY resultado COLLATE "C") - 1 AS y_pos
       FROM (SELECT DISTINCT dataset_id, resultado FROM k))
SELECT k.dataset_id, k.record_id, k.temperatura, k.resultado,
       x_pos + 0.5 * (('0x' || substr(md5(k.dataset_id || ':' || k.record_id || ':x'), 1, 8))::BIGINT
                      / 4294967296.0 - 0.5) AS x,
       y_pos + 0.3 * (('0x' || substr(md5(k.dataset_id || ':' || k.record_id || ':y'), 1, 8))::BIGINT
                      / 4294967296.0 - 0.5) AS y
FROM k JOIN xs USING (dataset_id, temperatura) JOIN ys USING (dataset_id, resultado)
"""

SCATTER_CHART_SINGLE_AXIS_SQL = f"""
WITH {_T},
k AS (SELECT * FROM typed WHERE temperatura IS NOT NULL),
xs AS (SELECT dataset_id, temperatura, dense_rank() OVER (PARTITION BY dataset_id ORDER BY temperatura) - 1 AS x_pos
       FROM (SELECT DISTINCT dataset_id, temperatura FROM k))
SELECT k.dataset_id, k.record_id, k.temperatura, 'unico valor' AS y_category,
       x_pos + 0.5 * (('0x' || substr(md5(k.dataset_id || ':' || k.record_id || ':x'), 1, 8))::BIGINT
                      / 4294967296.0 - 0.5) AS x,
       0.3 * (('0x' || substr(md5(k.dataset_id || ':' || k.record_id || ':y'), 1, 8))::BIGINT
              / 4294967296.0 - 0.5) AS y
FROM k JOIN xs USING (dataset_id, temperatura)
"""

MAP_CHART_POINTS_SQL = f"""
WITH {_T}
SELECT dataset_id, record_id, latitud, longitud,
       CASE WHEN latitud > -90 AND latitud < 90 THEN 6378137.0 * longitud * pi() / 180 END AS x,
       CASE WHEN latitud > -90 AND latitud < 90 THEN 6378137.0 * ln(tan((90 + latitud) * pi() / 360)) END AS y
FROM typed WHERE latitud IS NOT NULL AND longitud IS NOT NULL
"""

COLUMN_VALUE_FACETS_SQL = f"""
WITH {_T}
SELECT dataset_id, column_name, value_text, value_num, value_date, count(*) AS n FROM (
  SELECT dataset_id, 'fecha' AS column_name, NULL::VARCHAR AS value_text, NULL::DOUBLE AS value_num,
         fecha AS value_date FROM typed WHERE fecha IS NOT NULL
  UNION ALL SELECT dataset_id, 'financiacion', financiacion, NULL, NULL FROM typed WHERE financiacion IS NOT NULL
  UNION ALL SELECT dataset_id, 'resultado', resultado, NULL, NULL FROM typed WHERE resultado IS NOT NULL
  UNION ALL SELECT dataset_id, 'temperatura', NULL, temperatura, NULL FROM typed WHERE temperatura IS NOT NULL
  UNION ALL SELECT dataset_id, 'valor', NULL, valor, NULL FROM typed WHERE valor IS NOT NULL
  UNION ALL SELECT dataset_id, 'latitud', NULL, latitud, NULL FROM typed WHERE latitud IS NOT NULL
  UNION ALL SELECT dataset_id, 'longitud', NULL, longitud, NULL FROM typed WHERE longitud IS NOT NULL)
GROUP BY 1, 2, 3, 4, 5
"""

INSPECT_CHART_RECORDS_SQL = f"""
WITH {_T},
q AS (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY record_id) AS rn FROM typed
      WHERE resultado IS NOT NULL AND financiacion IS NOT NULL
        AND (resultado <> 'negativo' OR financiacion = 'publico') AND resultado = 'positivo')
SELECT dataset_id, record_id, fecha, temperatura, financiacion, resultado, valor, latitud, longitud
FROM q WHERE rn <= 1000
"""

PIE_TAIL_DRILL_DOWN_SQL = f"""
WITH {_T},
d AS (SELECT dataset_id, fecha, row_number() OVER (PARTITION BY dataset_id ORDER BY fecha) AS rk,
             count(*) OVER (PARTITION BY dataset_id) AS dates
      FROM (SELECT DISTINCT dataset_id, fecha FROM typed WHERE fecha IS NOT NULL)),
q AS (SELECT t.dataset_id, t.record_id, t.fecha,
             row_number() OVER (PARTITION BY t.dataset_id ORDER BY t.record_id) AS rn
      FROM typed t JOIN d ON d.dataset_id = t.dataset_id AND d.fecha = t.fecha
      WHERE d.dates > 10 AND d.rk > 9)
SELECT dataset_id, record_id, fecha FROM q WHERE rn <= 1000
"""

FACET_FILTER_READINGS_SQL = f"""
WITH {_T},
c AS (SELECT dataset_id,
        count(*) FILTER (WHERE financiacion IS NOT NULL AND temperatura IS NOT NULL AND resultado IS NOT NULL
            AND (resultado <> 'negativo' OR (financiacion = 'publico' AND temperatura BETWEEN 38 AND 40)))
          AS facet,
        count(*) FILTER (WHERE financiacion IS NOT NULL AND temperatura IS NOT NULL AND resultado IS NOT NULL
            AND resultado <> 'negativo' AND financiacion = 'publico' AND temperatura BETWEEN 38 AND 40) AS "all"
      FROM typed GROUP BY dataset_id)
SELECT dataset_id, 'facet' AS mode, facet AS n FROM c
UNION ALL SELECT dataset_id, 'all', "all" FROM c
"""

RANGE_LIKE_FILTER_SQL = f"""
WITH {_T}
SELECT dataset_id, record_id, temperatura, resultado FROM typed
WHERE temperatura BETWEEN 37 AND 39 AND resultado LIKE '%ivo'
"""

DAILY_RESULT_SHARES_SQL = f"""
WITH {_T},
c AS (SELECT dataset_id, fecha, resultado, count(*) AS n FROM typed
      WHERE fecha IS NOT NULL AND resultado IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, n / sum(n) OVER (PARTITION BY dataset_id, fecha) AS share FROM c
"""

MAP_DENSITY_TILES_SQL = f"""
SELECT dataset_id, zoom::INTEGER AS zoom, floor(2 ** zoom * (longitud + 180) / 360)::INTEGER AS tile_x,
       floor(2 ** zoom * (1 - ln(tan((90 + latitud) * pi() / 360)) / pi()) / 2)::INTEGER AS tile_y, count(*) AS n
FROM ({TYPED_READINGS_SQL}), range(9) levels(zoom)
WHERE latitud > -85.0511 AND latitud < 85.0511 AND longitud >= -180 AND longitud < 180
GROUP BY ALL
"""
