"""Electricity-billing jobs: status counts and consumption over the change
topic, capacity and seasonal audits, dimension lookups and keyed scans.

Billing values are text; numbers are read leniently (empty, null or
non-numeric text is not a number and fails every comparison).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import lenient_decimal, whole_number
from tidemark.operators.joins import add_history, lookup_max, lookup_with_default, semi_join
from tidemark.operators.scans import running_count, running_sum
from tidemark.sources.billing import change_log, field, topic_order
from tidemark.sources.files import load_table
from tidemark.sources.tables import scan_where

MIN_KEYS = 135  # a complete message carries at least 135 top-level keys, envelope included
STATUS_90 = "90"
AUDIT_REGION = "030600"
AUDIT_FLOOR = 1000
AUDIT_FACTOR = 400
SEASON_MONTHS = (7, 8, 9)
SEASON_LIMIT = 400
OFF_SEASON_LIMIT = 600
TS_BUCKET_US = 3_600_000_000  # hourly buckets for running totals over the topic


def messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The change topic, parsed once, copies removed."""
    return change_log(load_table(spark, table_dir, "change_messages"))


def metering_points(spark: SparkSession, table_dir: str) -> DataFrame:
    return load_table(spark, table_dir, "metering_points")


def complete(log: DataFrame) -> DataFrame:
    return log.where(F.col("valid") & (F.col("n_keys") >= MIN_KEYS))


def keep_complete_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Well-formed messages with at least 135 top-level keys."""
    return complete(messages(spark, table_dir)).select(
        "partition", "offset", field("GZDBH").alias("gzdbh"), "n_keys")


def inserted_with_status(log: DataFrame, status: str) -> DataFrame:
    return log.where(F.col("valid") & (field("eventType") == "INSERT") & (field("HSZTDM") == status))


def status_90_running_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Inserted rows with status 90, numbered 1, 2, 3, ... in topic order."""
    kept = inserted_with_status(messages(spark, table_dir), STATUS_90)
    kept = kept.select("partition", "offset", "ts", field("GZDBH").alias("gzdbh"))
    counted = running_count(kept, [], topic_order(), F.floor(F.unix_micros("ts") / TS_BUCKET_US))
    return counted.select("partition", "offset", "gzdbh", "n")


def histogram_of(log: DataFrame) -> DataFrame:
    """Complete messages per status; those without a status are left out."""
    kept = complete(log).withColumn("status", field("HSZTDM"))
    kept = kept.where(F.col("status").isNotNull() & (F.col("status") != ""))
    return kept.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def status_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """Change events per accounting status over complete messages."""
    return histogram_of(messages(spark, table_dir))


def status_histogram_json(spark: SparkSession, table_dir: str) -> DataFrame:
    """The histogram as one JSON document ``{"result": {status: count}}``.

    The histogram has one row per distinct status, a small domain, so it is
    gathered into one row.
    """
    h = status_histogram(spark, table_dir)
    inner = F.map_from_entries(F.collect_list(F.struct("status", "n")))
    return h.agg(F.to_json(F.struct(inner.alias("result"))).alias("result"))


def consumption_with_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Live complete messages joined to the stored row of their work order,
    with stored + live JLDBH."""
    live = complete(messages(spark, table_dir)).withColumn("GZDBH", field("GZDBH")).where(
        F.col("GZDBH").isNotNull())
    joined = add_history(live, metering_points(spark, table_dir), "GZDBH", "GZDBH",
                         whole_number(field("JLDBH")), whole_number(F.col("JLDBH")))
    return joined.select("partition", "offset", "GZDBH", F.col("total").cast("decimal(38,0)"))


def running_sum_by_area(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running sum of the usage category code per region, one total per message."""
    rows = messages(spark, table_dir).where(F.col("valid") & field("DQBM").isNotNull()).select(
        "partition", "offset", "ts", field("DQBM").alias("DQBM"), whole_number(field("YDLBDM")).alias("code"))
    summed = running_sum(rows, ["DQBM"], "code", topic_order(), F.floor(F.unix_micros("ts") / TS_BUCKET_US))
    return summed.select("partition", "offset", "DQBM", F.col("total").cast("decimal(38,0)"))


def capacity_flags(points: DataFrame, *also: str) -> DataFrame:
    """Points in the audit region billing more than 1000 and more than 400
    times their capacity; JFDL and JFRL returned with two decimals, and the
    columns ``also`` as they are."""
    jfdl, jfrl = lenient_decimal("JFDL"), lenient_decimal("JFRL")
    flagged = points.where((F.col("DQBM") == AUDIT_REGION) & (jfdl > AUDIT_FLOOR)
                           & (jfdl > jfrl * AUDIT_FACTOR))
    return flagged.select("GZDBH", "DQBM", jfdl.cast("decimal(20,2)").alias("JFDL"),
                          jfrl.cast("decimal(20,2)").alias("JFRL"), *also)


def capacity_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    return capacity_flags(metering_points(spark, table_dir))


def seasonal_charge_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Charge lines above 400 in July to September, or above 600 otherwise."""
    lines = load_table(spark, table_dir, "charge_lines")
    month = F.when(F.col("dfny").rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z"),
                   F.substring("dfny", 5, 2).cast("int"))
    dl = lenient_decimal("dl")
    limit = F.when(month.isin(*SEASON_MONTHS), F.lit(SEASON_LIMIT)).otherwise(F.lit(OFF_SEASON_LIMIT))
    return lines.where(month.isNotNull() & (dl > limit)).select(
        "gzdbh", "jldbh", "dfny", dl.cast("decimal(20,2)").alias("dl"))


def billed_energy_check(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each metering point's billed energy beside the sum of its charge lines.

    Also lists bills without lines and lines without a bill. Lines are summed
    before they meet the points; amounts are compared before rounding.
    """
    dl = lenient_decimal("dl", 28)
    lines = load_table(spark, table_dir, "charge_lines").groupBy(F.col("gzdbh").alias("GZDBH")).agg(
        F.count("*").alias("lines"), F.sum(dl).alias("detailed"), F.count_if(dl.isNull()).alias("unread"))
    points = metering_points(spark, table_dir).select("GZDBH", lenient_decimal("JFDL", 28).alias("billed"), F.lit(True).alias("point"))
    state = (F.when(F.col("point").isNull(), "no_point").when(F.col("lines").isNull(), "no_lines")
              .when(F.col("billed").isNull() | (F.col("unread") > 0), "unreadable")
              .when(F.col("billed") == F.col("detailed"), "equal").otherwise("differs"))
    return points.join(lines, "GZDBH", "full_outer").select(
        "GZDBH", F.coalesce("lines", F.lit(0)).alias("lines"), F.col("billed").cast("decimal(38,2)").alias("billed"),
        F.col("detailed").cast("decimal(38,2)").alias("detailed"), state.alias("state"))


def _asset_numbers(spark: SparkSession, table_dir: str, points: DataFrame) -> DataFrame:
    readings = load_table(spark, table_dir, "meter_readings")
    on = {"JLDBH": "jldbh", "DFNY": "dfny", "GZDBH": "gzdbh", "DQBM": "dqbm"}
    return lookup_max(points, readings, on, "zcbh", default="", out="max_zcbh")


def asset_lookup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each metering point with the greatest meter asset number (text order) of its readings."""
    return _asset_numbers(spark, table_dir, metering_points(spark, table_dir)).select("GZDBH", "max_zcbh")


def audit_with_asset_lookup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Capacity-audit hits, each with its greatest meter asset number."""
    flagged = capacity_flags(metering_points(spark, table_dir), "JLDBH", "DFNY")
    return _asset_numbers(spark, table_dir, flagged).select("GZDBH", "DQBM", "JFDL", "JFRL", "max_zcbh")


def scan_where_points(spark: SparkSession, table_dir: str) -> DataFrame:
    """Equality predicates and a column list, both pushed into the Parquet scan."""
    return scan_where(metering_points(spark, table_dir), {"DQBM": AUDIT_REGION, "HSZTDM": STATUS_90},
                      ["GZDBH", "JLDBH", "DFNY", "JFDL"])


def latest_reading_per_point(spark: SparkSession, table_dir: str) -> DataFrame:
    """Latest reading time text and reading count per metering point."""
    readings = load_table(spark, table_dir, "meter_readings")
    return readings.groupBy("jldbh").agg(F.max("cbsj").alias("cbsj"),
                                         F.count(F.lit(1)).alias("readings"))


def known_point_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Meter readings whose work order exists among the metering points."""
    readings = load_table(spark, table_dir, "meter_readings")
    kept = semi_join(readings, metering_points(spark, table_dir), "gzdbh", "GZDBH")
    return kept.select("gzdbh", "jldbh", "dfny", "zcbh")


def lookup_with_default_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each meter reading with its point's customer and status, or '0' on a miss."""
    readings = load_table(spark, table_dir, "meter_readings")
    out = lookup_with_default(readings, metering_points(spark, table_dir), "gzdbh", "GZDBH",
                              {"yhbh": "YHBH", "hsztdm": "HSZTDM"}, default="0")
    return out.select("gzdbh", "jldbh", "yhbh", "hsztdm", "matched")


# ---------------------------------------------------------------- reference SQL

MESSAGES_SQL = """
msgs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_messages),
parsed AS (
  SELECT *, coalesce(try(json_valid(value)), false) AND try(json_type(value)) = 'OBJECT' AS valid
  FROM msgs),
m AS (
  SELECT topic, "partition", "offset", ts, key, value, valid,
         CASE WHEN valid THEN CAST(len(json_keys(value)) AS INTEGER) END AS n_keys,
         CASE WHEN valid THEN value END AS j
  FROM parsed)"""


def _f(name: str) -> str:
    return f"json_extract_string(j, '$.\"{name}\"')"


KEEP_COMPLETE_MESSAGES_SQL = f"""
WITH {MESSAGES_SQL}
SELECT "partition", "offset", {_f('GZDBH')} AS gzdbh, n_keys FROM m WHERE valid AND n_keys >= 135
"""

STATUS_90_RUNNING_COUNT_SQL = f"""
WITH {MESSAGES_SQL}
SELECT "partition", "offset", {_f('GZDBH')} AS gzdbh,
       row_number() OVER (ORDER BY ts, "partition", "offset") AS n
FROM m WHERE valid AND {_f('eventType')} = 'INSERT' AND {_f('HSZTDM')} = '90'
"""

STATUS_HISTOGRAM_SQL = f"""
WITH {MESSAGES_SQL}
SELECT {_f('HSZTDM')} AS status, count(*) AS n FROM m
WHERE valid AND n_keys >= 135 AND {_f('HSZTDM')} IS NOT NULL AND {_f('HSZTDM')} <> ''
GROUP BY 1
"""

WHOLE_SQL = "CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]{{1,38}}') THEN CAST(trim({x}) AS DECIMAL(38,0)) END"

CONSUMPTION_WITH_HISTORY_SQL = f"""
WITH {MESSAGES_SQL}
SELECT m."partition", m."offset", p.GZDBH,
       {WHOLE_SQL.format(x='p.JLDBH')} + {WHOLE_SQL.format(x=_f('JLDBH'))} AS total
FROM m JOIN metering_points p ON p.GZDBH = {_f('GZDBH')}
WHERE m.valid AND m.n_keys >= 135
"""

RUNNING_SUM_BY_AREA_SQL = f"""
WITH {MESSAGES_SQL}
SELECT "partition", "offset", {_f('DQBM')} AS DQBM,
       CAST(coalesce(sum({WHOLE_SQL.format(x=_f('YDLBDM'))}) OVER (
         PARTITION BY {_f('DQBM')} ORDER BY ts, "partition", "offset"
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(38,0)) AS total
FROM m WHERE valid AND {_f('DQBM')} IS NOT NULL
"""

CAPACITY_AUDIT_SQL = """
SELECT GZDBH, DQBM, CAST(TRY_CAST(trim(JFDL) AS DECIMAL(38,10)) AS DECIMAL(20,2)) AS JFDL,
       CAST(TRY_CAST(trim(JFRL) AS DECIMAL(38,10)) AS DECIMAL(20,2)) AS JFRL
FROM metering_points
WHERE DQBM = '030600' AND TRY_CAST(trim(JFDL) AS DECIMAL(38,10)) > 1000
  AND TRY_CAST(trim(JFDL) AS DECIMAL(38,10)) > TRY_CAST(trim(JFRL) AS DECIMAL(38,10)) * 400
"""

SEASONAL_CHARGE_AUDIT_SQL = """
WITH c AS (SELECT *, CASE WHEN regexp_full_match(dfny, '[0-9]{4}(0[1-9]|1[0-2])')
                          THEN CAST(substr(dfny, 5, 2) AS INTEGER) END AS month,
                  TRY_CAST(trim(dl) AS DECIMAL(38,10)) AS d FROM charge_lines)
SELECT gzdbh, jldbh, dfny, CAST(d AS DECIMAL(20,2)) AS dl FROM c
WHERE month IS NOT NULL AND d > CASE WHEN month IN (7, 8, 9) THEN 400 ELSE 600 END
"""

BILLED_ENERGY_CHECK_SQL = """
WITH n AS (SELECT GZDBH FROM metering_points UNION SELECT gzdbh FROM charge_lines),
p AS (SELECT GZDBH, TRY_CAST(trim(JFDL) AS DECIMAL(28,10)) AS billed FROM metering_points),
c AS (SELECT gzdbh AS g, TRY_CAST(trim(dl) AS DECIMAL(28,10)) AS d FROM charge_lines)
SELECT n.GZDBH, (SELECT count(*) FROM c WHERE g = n.GZDBH) AS lines, CAST(p.billed AS DECIMAL(38,2)) AS billed,
       CAST((SELECT sum(d) FROM c WHERE g = n.GZDBH) AS DECIMAL(38,2)) AS detailed,
       CASE WHEN p.GZDBH IS NULL THEN 'no_point' WHEN n.GZDBH NOT IN (SELECT g FROM c) THEN 'no_lines'
            WHEN p.billed IS NULL OR n.GZDBH IN (SELECT g FROM c WHERE d IS NULL) THEN 'unreadable'
            WHEN p.billed = (SELECT sum(d) FROM c WHERE g = n.GZDBH) THEN 'equal' ELSE 'differs' END AS state
FROM n LEFT JOIN p ON p.GZDBH = n.GZDBH
"""

ASSET_LOOKUP_SQL = """
SELECT p.GZDBH, coalesce((SELECT max(r.zcbh) FROM meter_readings r
                          WHERE r.jldbh = p.JLDBH AND r.dfny = p.DFNY AND r.gzdbh = p.GZDBH
                            AND r.dqbm = p.DQBM), '') AS max_zcbh
FROM metering_points p
"""

AUDIT_WITH_ASSET_LOOKUP_SQL = f"""
SELECT a.*, l.max_zcbh FROM ({CAPACITY_AUDIT_SQL}) a JOIN ({ASSET_LOOKUP_SQL}) l USING (GZDBH)
"""

SCAN_WHERE_POINTS_SQL = """
SELECT GZDBH, JLDBH, DFNY, JFDL FROM metering_points WHERE DQBM = '030600' AND HSZTDM = '90'
"""

LATEST_READING_PER_POINT_SQL = """
SELECT jldbh, max(cbsj) AS cbsj, count(*) AS readings FROM meter_readings GROUP BY 1
"""

KNOWN_POINT_READINGS_SQL = """
SELECT gzdbh, jldbh, dfny, zcbh FROM meter_readings r
WHERE EXISTS (SELECT 1 FROM metering_points p WHERE p.GZDBH = r.gzdbh)
"""

LOOKUP_WITH_DEFAULT_SQL = """
SELECT r.gzdbh, r.jldbh,
       CASE WHEN p.GZDBH IS NULL THEN '0' ELSE p.YHBH END AS yhbh,
       CASE WHEN p.GZDBH IS NULL THEN '0' ELSE p.HSZTDM END AS hsztdm,
       p.GZDBH IS NOT NULL AS matched
FROM meter_readings r LEFT JOIN metering_points p ON p.GZDBH = r.gzdbh
"""
