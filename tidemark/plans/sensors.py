"""Temperature-feed jobs: SQL over the feed, window statistics, alerts,
sequence patterns and late-data handling.

``sensor_readings``: sensor_id, ts (event time, epoch ms), temperature,
ingest_ts (arrival time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.lateness import (classify_lateness, counts_with_lateness, keyed_history,
                                         late_for_window, running_extremes_by_tick, split_late)
from tidemark.operators.patterns import adjacent_pairs, match_rules, match_sequence, rising_alerts
from tidemark.operators.windows import sliding_sum, tumbling_avg, tumbling_min_max
from tidemark.session import job_folder
from tidemark.sources.files import load_table
from tidemark.sources.sinks import write_with_sides
from tidemark.streaming.replay import arrival_time, sql_over_stream

SENSOR_VIEW = "sensor_stream"
HOUR_BUCKET_MS = 3_600_000
MINUTE_BUCKET_MS = 60_000

# One-step rules as Spark SQL predicates, loaded at start-up: rule id -> predicate.
SENSOR_RULES = {
    "r1": "sensor_id = 'sensor_0_1'",
    "r2": "temperature > 100",
    "r3": "temperature < 0",
}

# Two-step sequence on adjacent readings of one sensor, as condition text.
SEQUENCE_STEPS = ["temperature > 10", "temperature > 10"]

LOW_TEMPERATURE = 32
RISE_DURATION_MS = 1000


def readings(spark: SparkSession, table_dir: str) -> DataFrame:
    return load_table(spark, table_dir, "sensor_readings")


def sensor_sql_filter(spark: SparkSession, table_dir: str) -> DataFrame:
    """One sensor's readings, selected with SQL over the feed registered as a view."""
    return sql_over_stream(readings(spark, table_dir), SENSOR_VIEW,
                           f"SELECT sensor_id, ts, temperature FROM {SENSOR_VIEW} WHERE sensor_id = 'sensor_0_1'")


def sensor_sql_tumble(spark: SparkSession, table_dir: str) -> DataFrame:
    """SQL group window per sensor over five seconds: count, mean, earliest time.

    Batch aggregation emits final results only, never retractions.
    """
    return sql_over_stream(readings(spark, table_dir), SENSOR_VIEW, f"""
        SELECT sensor_id, unix_millis(window.end) AS window_end, count(*) AS n,
               CAST(sum(CAST(temperature AS DECIMAL(38,10))) AS DOUBLE) / count(temperature) AS avg,
               min(ts) AS min_ts
        FROM {SENSOR_VIEW}
        GROUP BY sensor_id, window(timestamp_millis(ts), '5 seconds')""")


def sensor_sliding_sum(spark: SparkSession, table_dir: str) -> DataFrame:
    """Temperature sum per sensor in five-second windows sliding by two seconds."""
    return sliding_sum(readings(spark, table_dir), "ts", ["sensor_id"], "temperature",
                       size="5 seconds", slide="2 seconds").select("window_end", "sensor_id", "total")


def sensor_window_min_max(spark: SparkSession, table_dir: str) -> DataFrame:
    """True extremes per sensor in two-second tumbling windows of event time."""
    return tumbling_min_max(readings(spark, table_dir), "ts", ["sensor_id"], "temperature",
                            size="2 seconds")


def sensor_min_max_by_arrival(spark: SparkSession, table_dir: str) -> DataFrame:
    """Extremes per sensor in two-second windows of arrival time."""
    r = arrival_time(readings(spark, table_dir), "ingest_ts").withColumn("arrival_ms", F.unix_millis("arrival"))
    return tumbling_min_max(r, "arrival_ms", ["sensor_id"], "temperature", size="2 seconds")


def sensor_window_avg(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean temperature per sensor in two-second tumbling windows."""
    return tumbling_avg(readings(spark, table_dir), "ts", ["sensor_id"], "temperature",
                        size="2 seconds")


def low_temperature_alerts(spark: SparkSession, table_dir: str, folder: str | None = None) -> DataFrame:
    """Every reading, with ``is_alert`` for those below 32 degrees, which also go to ``<folder>/alerts``."""
    marked = readings(spark, table_dir).select(
        "sensor_id", "ts", "temperature",
        F.coalesce(F.col("temperature") < LOW_TEMPERATURE, F.lit(False)).alias("is_alert"))
    return write_with_sides(marked, folder or job_folder(spark, "low_temperature_alerts"), {"alerts": "is_alert"})


def rule_matches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Readings matched against the rule table, one row per reading and true rule."""
    r = readings(spark, table_dir).select("sensor_id", "ts", "temperature")
    return match_rules(r, SENSOR_RULES).select("rule_id", "sensor_id", "ts", "temperature")


def sequence_matches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Adjacent readings of one sensor that meet the two steps in turn."""
    r = readings(spark, table_dir)
    m = match_sequence(r, ["sensor_id"], ["ts", "temperature", "ingest_ts"], SEQUENCE_STEPS,
                       ["sensor_id", "ts", "temperature"],
                       bucket=F.floor(F.col("ts") / HOUR_BUCKET_MS))
    return m.select(F.col("step_1.sensor_id").alias("sensor_id"),
                    F.col("step_1.ts").alias("first_ts"), F.col("step_1.temperature").alias("first_temperature"),
                    F.col("step_2.ts").alias("second_ts"), F.col("step_2.temperature").alias("second_temperature"))


def consecutive_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Adjacent readings of the whole unkeyed feed where both exceed 10 degrees."""
    r = readings(spark, table_dir)
    payload = ["sensor_id", "ts", "temperature"]
    pairs = adjacent_pairs(r, ["ts", "sensor_id", "temperature", "ingest_ts"], payload,
                           F.floor(F.col("ts") / MINUTE_BUCKET_MS),
                           lambda x, y: (x["temperature"] > 10) & (y["temperature"] > 10))
    return pairs.select(F.col("x.sensor_id").alias("x_sensor"), F.col("x.ts").alias("x_ts"),
                        F.col("x.temperature").alias("x_temperature"),
                        F.col("y.sensor_id").alias("y_sensor"), F.col("y.ts").alias("y_ts"),
                        F.col("y.temperature").alias("y_temperature"))


def rising_alerts_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Alerts when a sensor keeps from falling for one second after a rise."""
    return rising_alerts(readings(spark, table_dir), "sensor_id", "ts", "temperature",
                         RISE_DURATION_MS, F.floor(F.col("ts") / HOUR_BUCKET_MS))


def keyed_history_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every reading of each sensor as one list ordered by time, then temperature."""
    return keyed_history(readings(spark, table_dir), ["sensor_id"], ["ts", "temperature"])


def early_min_max(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running extremes at every whole second within 5,000-second windows, and at the end."""
    return running_extremes_by_tick(readings(spark, table_dir), ["sensor_id"], "ts", "temperature",
                                    size="5000 seconds", tick="1 second")


def counts_with_lateness_job(spark: SparkSession, table_dir: str, folder: str | None = None) -> DataFrame:
    """Five-second counts with first and late-update emissions; rows later than
    the allowed lateness go to ``<folder>/dropped``."""
    c = classify_lateness(readings(spark, table_dir), "ts", "ingest_ts", size="5 seconds",
                          delay="5 seconds", lateness="5 seconds")
    rows = write_with_sides(c.drop("wm"), folder or job_folder(spark, "counts_with_lateness"), {"dropped": "status = 'dropped'"})
    return counts_with_lateness(rows, ["sensor_id"]).select("sensor_id", "window_end", "n", "kind")


def split_late_job(spark: SparkSession, table_dir: str, folder: str | None = None) -> DataFrame:
    """Every reading, flagged ``is_late`` when behind the two-second watermark;
    ``<folder>/on_time`` and ``<folder>/late`` hold them apart."""
    flagged = split_late(readings(spark, table_dir), "ts", "ingest_ts", delay="2 seconds").select(
        "sensor_id", "ts", "ingest_ts", "is_late")
    return write_with_sides(flagged, folder or job_folder(spark, "split_late"), {"on_time": "not is_late", "late": "is_late"})


def late_for_window_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Readings whose two-second window had closed before they arrived."""
    return late_for_window(readings(spark, table_dir), "ts", "ingest_ts", size="2 seconds",
                           delay="2 seconds").select("sensor_id", "ts", "window_end")


SENSOR_SQL_FILTER_SQL = """
SELECT sensor_id, ts, temperature FROM sensor_readings WHERE sensor_id = 'sensor_0_1'
"""

SENSOR_SQL_TUMBLE_SQL = """
SELECT sensor_id, (ts // 5000 + 1) * 5000 AS window_end, count(*) AS n,
       CAST(sum(CAST(temperature AS DECIMAL(38,10))) AS DOUBLE) / count(temperature) AS avg,
       min(ts) AS min_ts
FROM sensor_readings GROUP BY 1, 2
"""

SENSOR_SLIDING_SUM_SQL = """
WITH x AS (SELECT (ts // 2000) * 2000 - 2000 * k AS s, sensor_id, temperature, ts
           FROM sensor_readings, range(0, 3) AS g(k))
SELECT s + 5000 AS window_end, sensor_id,
       CAST(sum(CAST(temperature AS DECIMAL(38,10))) AS DOUBLE) AS total
FROM x WHERE s > ts - 5000 GROUP BY 1, 2
"""

SENSOR_WINDOW_MIN_MAX_SQL = """
SELECT (ts // 2000 + 1) * 2000 AS window_end, sensor_id, max(temperature) AS hi, min(temperature) AS lo
FROM sensor_readings GROUP BY 1, 2
"""

SENSOR_MIN_MAX_BY_ARRIVAL_SQL = """
SELECT (epoch_ms(ingest_ts) // 2000 + 1) * 2000 AS window_end, sensor_id,
       max(temperature) AS hi, min(temperature) AS lo
FROM sensor_readings GROUP BY 1, 2
"""

SENSOR_WINDOW_AVG_SQL = """
SELECT (ts // 2000 + 1) * 2000 AS window_end, sensor_id,
       CAST(sum(CAST(temperature AS DECIMAL(38,10))) AS DOUBLE) / count(temperature) AS avg
FROM sensor_readings GROUP BY 1, 2
"""

LOW_TEMPERATURE_ALERTS_SQL = """
SELECT sensor_id, ts, temperature, coalesce(temperature < 32, false) AS is_alert FROM sensor_readings
"""

RULE_MATCHES_SQL = """
SELECT 'r1' AS rule_id, sensor_id, ts, temperature FROM sensor_readings WHERE sensor_id = 'sensor_0_1'
UNION ALL SELECT 'r2', sensor_id, ts, temperature FROM sensor_readings WHERE temperature > 100
UNION ALL SELECT 'r3', sensor_id, ts, temperature FROM sensor_readings WHERE temperature < 0
"""

SEQUENCE_MATCHES_SQL = """
WITH s AS (SELECT sensor_id, ts, temperature,
                  lead(ts) OVER w AS n_ts, lead(temperature) OVER w AS n_t, lead(ts) OVER w IS NOT NULL AS has_next
           FROM sensor_readings
           WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, temperature NULLS FIRST, ingest_ts))
SELECT sensor_id, ts AS first_ts, temperature AS first_temperature, n_ts AS second_ts, n_t AS second_temperature
FROM s WHERE has_next AND temperature > 10 AND n_t > 10
"""

CONSECUTIVE_PAIRS_SQL = """
WITH s AS (SELECT sensor_id, ts, temperature,
                  lead(sensor_id) OVER w AS y_sensor, lead(ts) OVER w AS y_ts, lead(temperature) OVER w AS y_t
           FROM sensor_readings
           WINDOW w AS (ORDER BY ts, sensor_id, temperature NULLS FIRST, ingest_ts))
SELECT sensor_id AS x_sensor, ts AS x_ts, temperature AS x_temperature,
       y_sensor, y_ts, y_t AS y_temperature
FROM s WHERE temperature > 10 AND y_t > 10
"""

EARLY_MIN_MAX_SQL = """
WITH r AS (SELECT sensor_id, ts, temperature, (ts // 5000000 + 1) * 5000000 AS window_end,
                  (ts // 1000 + 1) * 1000 AS tick
           FROM sensor_readings),
t AS (SELECT DISTINCT sensor_id, window_end, tick FROM r
      UNION SELECT DISTINCT sensor_id, window_end, window_end FROM r)
SELECT t.sensor_id, t.window_end, t.tick,
       (SELECT min(temperature) FROM r WHERE r.sensor_id = t.sensor_id AND r.window_end = t.window_end
          AND r.ts < t.tick) AS lo,
       (SELECT max(temperature) FROM r WHERE r.sensor_id = t.sensor_id AND r.window_end = t.window_end
          AND r.ts < t.tick) AS hi
FROM t
"""

WATERMARK_SQL = """
wm AS (SELECT *, (SELECT max(b.ts) FROM sensor_readings b WHERE b.ingest_ts < a.ingest_ts) - {delay} AS wm
       FROM sensor_readings a)"""

SPLIT_LATE_SQL = f"""
WITH {WATERMARK_SQL.format(delay=2000)}
SELECT sensor_id, ts, ingest_ts, coalesce(ts < wm, false) AS is_late FROM wm
"""

LATE_FOR_WINDOW_SQL = f"""
WITH {WATERMARK_SQL.format(delay=2000)}
SELECT sensor_id, ts, (ts // 2000 + 1) * 2000 AS window_end FROM wm
WHERE (ts // 2000 + 1) * 2000 - 1 <= wm
"""

COUNTS_WITH_LATENESS_SQL = f"""
WITH {WATERMARK_SQL.format(delay=5000)},
c AS (SELECT sensor_id, (ts // 5000 + 1) * 5000 AS window_end,
             CASE WHEN wm IS NULL OR wm < (ts // 5000 + 1) * 5000 - 1 THEN 'on_time'
                  WHEN wm < (ts // 5000 + 1) * 5000 - 1 + 5000 THEN 'late' ELSE 'dropped' END AS status
      FROM wm),
p AS (SELECT sensor_id, window_end, count(*) FILTER (status = 'on_time') AS c,
             count(*) FILTER (status = 'late') AS l FROM c GROUP BY 1, 2),
e AS (SELECT sensor_id, window_end, CASE WHEN c > 0 THEN c ELSE 1 END AS f, c + l AS last FROM p
      WHERE c + l > 0)
SELECT sensor_id, window_end, n, CASE WHEN n = f THEN 'first' ELSE 'update' END AS kind
FROM e, LATERAL (SELECT unnest(range(f, last + 1)) AS n)
"""

KEYED_HISTORY_SQL = """
SELECT sensor_id, count(*) AS n,
       list({'ts': ts, 'temperature': temperature} ORDER BY ts, temperature NULLS FIRST) AS readings
FROM sensor_readings GROUP BY sensor_id
"""
