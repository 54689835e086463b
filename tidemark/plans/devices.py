"""Device voltage jobs: cleaning raw hourly lines, grading severity and
alerting on runs of abnormal readings.

``device_lines`` holds raw ``device,yyyyMMddHH,value`` text; readings of one
device are ordered by (hour, value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.runs import all_sub_runs, row_runs, step_runs
from tidemark.session import job_folder
from tidemark.sources.files import device_line_rows, load_table
from tidemark.sources.sinks import set_aside
from tidemark.sources.split import Split

NORMAL_VOLTAGE = 220
# Severity bounds: A above 280, B in (260, 280], C in (220, 260].
SEVERITY_BOUNDS = {"A": 280, "B": 260, "C": 220}
# Minimum run length per severity level.
LEVEL_MIN_LEN = {"A": 1, "B": 2, "C": 3}
MIN_RUN = 3
ORDER = ["ts", "value"]


def device_lines(spark: SparkSession, table_dir: str) -> Split:
    return device_line_rows(load_table(spark, table_dir, "device_lines"))


def clean_device_lines(spark: SparkSession, table_dir: str, folder: str | None = None) -> DataFrame:
    """Valid lines as (device, ts, value); malformed lines go to ``<folder>/rejected``."""
    return set_aside(device_lines(spark, table_dir), folder or job_folder(spark, "clean_device_lines"))


def severity(value: Column) -> Column:
    """Level A, B or C by the voltage bounds; null for values of 220 or less."""
    return (F.when(value > SEVERITY_BOUNDS["A"], F.lit("A"))
             .when(value > SEVERITY_BOUNDS["B"], F.lit("B"))
             .when(value > SEVERITY_BOUNDS["C"], F.lit("C")))


def grade_severity(spark: SparkSession, table_dir: str) -> DataFrame:
    r = clean_device_lines(spark, table_dir)
    return r.withColumn("level", severity(F.col("value")))


def _day(ts: str = "ts") -> Column:
    return F.floor(F.unix_seconds(ts) / 86400)


def abnormal_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every third and later adjacent abnormal reading (value other than 220)."""
    r = clean_device_lines(spark, table_dir)
    return row_runs(r, ["device"], ORDER, "ts", F.col("value") != NORMAL_VOLTAGE, _day(), MIN_RUN)


def hourly_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Runs of three or more abnormal readings in consecutive hours."""
    r = clean_device_lines(spark, table_dir).where(F.col("value") != NORMAL_VOLTAGE)
    return step_runs(r, ["device"], ORDER, "ts", "1 hour", _day(), MIN_RUN)


def graded_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Consecutive-hour runs kept per severity level, with a minimum length per level."""
    r = grade_severity(spark, table_dir).where(F.col("level").isNotNull())
    min_len = F.element_at(F.create_map(*[x for k, v in LEVEL_MIN_LEN.items() for x in (F.lit(k), F.lit(v))]),
                           F.col("level"))
    out = step_runs(r.withColumn("_min", min_len), ["device", "level"], ORDER, "ts",
                    "1 hour", _day(), F.col("_min"))
    return out.select("device", "level", "start_ts", "end_ts", "length")


def repeating_matches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every stretch of three or more adjacent readings above 220, sub-stretches included."""
    r = clean_device_lines(spark, table_dir)
    return all_sub_runs(r, ["device"], ORDER, "ts", F.col("value") > NORMAL_VOLTAGE, _day(), MIN_RUN)


CLEAN_DEVICE_LINES_SQL = """
WITH f AS (SELECT string_split(line, ',') AS p FROM device_lines),
t AS (SELECT p[1] AS device,
             CASE WHEN len(p) = 3 AND regexp_full_match(p[2], '[0-9]{10}') AND CAST(substr(p[2], 9, 2) AS INT) < 24
                  THEN try_strptime(p[2], '%Y%m%d%H') END AS ts,
             CASE WHEN regexp_full_match(p[3], '-?[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS value
      FROM f)
SELECT device, timezone('UTC', ts) AS ts, value FROM t WHERE ts IS NOT NULL AND value IS NOT NULL
"""

GRADE_SEVERITY_SQL = f"""
SELECT *, CASE WHEN value > 280 THEN 'A' WHEN value > 260 THEN 'B' WHEN value > 220 THEN 'C' END AS level
FROM ({CLEAN_DEVICE_LINES_SQL})
"""

_RUNS_SQL = """
c AS ({src}),
s AS (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY ts, value) AS rn FROM c),
b AS (SELECT *, CASE WHEN {opens} THEN 1 ELSE 0 END AS o FROM
      (SELECT *, lag(ts) OVER (PARTITION BY {keys} ORDER BY rn) AS p_ts FROM s)),
r AS (SELECT *, sum(o) OVER (PARTITION BY {keys} ORDER BY rn) AS run FROM b),
m AS (SELECT *, row_number() OVER (PARTITION BY {keys}, run ORDER BY rn) AS pos,
             min(ts) OVER (PARTITION BY {keys}, run) AS run_start FROM r WHERE {member})"""

ABNORMAL_RUNS_SQL = "WITH " + _RUNS_SQL.format(
    src=CLEAN_DEVICE_LINES_SQL, keys="device", opens="value = 220", member="value <> 220") + """
SELECT device, run_start AS start_ts, ts AS end_ts, CAST(pos AS INTEGER) AS length FROM m WHERE pos >= 3
"""

HOURLY_RUNS_SQL = "WITH " + _RUNS_SQL.format(
    src=f"SELECT * FROM ({CLEAN_DEVICE_LINES_SQL}) WHERE value <> 220", keys="device",
    opens="p_ts IS NULL OR ts - p_ts <> INTERVAL 1 HOUR", member="true") + """
SELECT device, run_start AS start_ts, ts AS end_ts, CAST(pos AS INTEGER) AS length FROM m WHERE pos >= 3
"""

GRADED_RUNS_SQL = "WITH " + _RUNS_SQL.format(
    src=f"SELECT * FROM ({GRADE_SEVERITY_SQL}) WHERE level IS NOT NULL", keys="device, level",
    opens="p_ts IS NULL OR ts - p_ts <> INTERVAL 1 HOUR", member="true") + """
SELECT device, level, run_start AS start_ts, ts AS end_ts, CAST(pos AS INTEGER) AS length FROM m
WHERE pos >= CASE level WHEN 'A' THEN 1 WHEN 'B' THEN 2 ELSE 3 END
"""

REPEATING_MATCHES_SQL = "WITH " + _RUNS_SQL.format(
    src=CLEAN_DEVICE_LINES_SQL, keys="device", opens="value <= 220", member="value > 220") + """
SELECT a.device, a.ts AS start_ts, b.ts AS end_ts, CAST(b.pos - a.pos + 1 AS INTEGER) AS length
FROM m a JOIN m b ON a.device = b.device AND a.run = b.run AND b.pos - a.pos >= 2
"""
