"""The metering points as the database's log tells them: the current row of
each, all versions of it, and how far the stored table has drifted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.scans import running_count
from tidemark.operators.sequences import with_next
from tidemark.plans.billing import metering_points
from tidemark.session import job_folder
from tidemark.sources.billing import METERING_POINT_COLUMNS, METERING_POINT_KEY, change_log, field, row_image
from tidemark.sources.files import load_table
from tidemark.sources.sinks import write_results

UPSERTS = ("INSERT", "UPDATE")
LOG_ORDER = ["log_file", "log_pos", "row_index"]
#: Log positions per bucket when a point's changes are scanned in order.
BUCKET_POSITIONS = 1 << 20
SHOWN = ["GZDBH", "JLDBH", "HSZTDM", "DQBM", "DFNY", "JFDL", "JFRL"]


def cell(image: str | Column, name: str) -> Column:
    """A column's text in a row image; the last one counts if it is named twice."""
    return F.try_element_at(F.filter(image, lambda c: c["name"] == name), F.lit(-1))["value"]


def point_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per changed metering point in the log: its order, key, event type and row image."""
    entries = load_table(spark, table_dir, "binlog_entries").where(
        "entry_type = 'ROWDATA' and database = 'billing' and table_name = 'hs_jldxx'")
    rows = entries.select("log_file", "log_pos", "exec_ts", "event_type", F.posexplode("rows").alias("row_index", "row"))
    image = F.when(F.col("event_type").eqNullSafe("DELETE"), F.col("row.before")).otherwise(F.col("row.after"))
    return rows.select(*LOG_ORDER, "exec_ts", "event_type", image.alias("image")).withColumn("id", cell("image", METERING_POINT_KEY))


def columns_of(rows: DataFrame, image: str = "image") -> DataFrame:
    """All table columns from the row image, missing ones null, before the rows' other columns."""
    named = rows.withColumn("_names", F.reverse(F.transform(image, lambda c: c["name"]))).withColumn(
        "_values", F.reverse(F.transform(image, lambda c: c["value"])))
    columns = [F.get("_values", (F.array_position("_names", F.lit(c)) - 1).cast("int")).alias(c) for c in METERING_POINT_COLUMNS]
    return named.select(*columns, *(c for c in rows.columns if c != image))


def binlog_to_replica(spark: SparkSession, table_dir: str, folder: str | None = None) -> DataFrame:
    """The current row of every metering point, straight from the log.

    Changes are reduced to the last of each key before their images are
    spread over columns; log order makes repeated entries harmless. The table
    goes to ``<folder>/replica``, changes without a key to ``<folder>/rejected``.
    """
    folder = folder or job_folder(spark, "binlog_to_replica")
    changes = point_changes(spark, table_dir)
    write_results(changes.where("id is null"), f"{folder}/rejected")
    last = changes.where("id is not null").groupBy("id").agg(
        F.max_by(F.struct("event_type", "image"), F.struct(*LOG_ORDER)).alias("last")).select("last.*")
    rows = columns_of(last.where(F.col("event_type").isin(*UPSERTS))).drop("event_type")
    return write_results(rows, f"{folder}/replica").select(*SHOWN)


def point_history(spark: SparkSession, table_dir: str, folder: str | None = None) -> DataFrame:
    """Every version of every metering point with the time it held, in log order.

    Only orders and times are scanned; the row images join their version at
    the end. The table goes to ``<folder>/history``, changes without a key to
    ``<folder>/rejected``.
    """
    folder = folder or job_folder(spark, "point_history")
    changes = point_changes(spark, table_dir)
    write_results(changes.where("id is null").dropDuplicates(LOG_ORDER), f"{folder}/rejected")
    bucket = F.struct("log_file", F.floor(F.col("log_pos") / BUCKET_POSITIONS))
    steps = changes.where("id is not null").select("id", *LOG_ORDER, "exec_ts", "event_type").dropDuplicates(LOG_ORDER)
    steps = with_next(steps, ["id"], LOG_ORDER, ["exec_ts"], bucket=bucket)
    versions = running_count(steps.where(F.col("event_type").isin(*UPSERTS)), ["id"], LOG_ORDER, bucket, out="version")
    versions = versions.select(*LOG_ORDER, "version", F.col("exec_ts").alias("valid_from"), F.col("_next.exec_ts").alias("valid_to"))
    images = changes.where(F.col("event_type").isin(*UPSERTS)).select(*LOG_ORDER, "image").dropDuplicates(LOG_ORDER)
    rows = columns_of(versions.join(images, LOG_ORDER)).drop(*LOG_ORDER)
    return write_results(rows, f"{folder}/history").select("GZDBH", "version", "valid_from", "valid_to", *SHOWN[1:])


def fingerprint(columns: list[Column]) -> Column:
    """Equal for rows that are equal in every column, null differing from any text."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def replica_drift(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each metering point that the change topic names, whether the stored
    row is in step, stale, missing or surplus, and which columns differ.

    Both sides meet as fingerprints; only stale rows are compared by column.
    """
    log = change_log(load_table(spark, table_dir, "change_messages"), dedupe=False).where("valid")
    log = log.withColumn("id", field(METERING_POINT_KEY)).where("id is not null")
    last = log.groupBy("id", "topic", "partition").agg(F.max_by(F.struct("ts", "fields"), "offset").alias("last"))
    last = last.groupBy("id").agg(F.max_by("last.fields", F.struct("last.ts", "topic", "partition")).alias("fields"))
    wanted = write_results(last, f"{job_folder(spark, 'replica_drift')}/last_messages")
    points = metering_points(spark, table_dir)

    kept = F.coalesce(field("eventType").isin(*UPSERTS), F.lit(False))
    stored = points.select(F.col(METERING_POINT_KEY).alias("id"), fingerprint([F.col(c) for c in METERING_POINT_COLUMNS]).alias("stored"))
    states = wanted.select("id", kept.alias("kept"), fingerprint(row_image()).alias("wanted")).join(stored, "id", "left")
    state = (F.when(F.col("kept") & F.col("stored").isNull(), "missing").when(~F.col("kept") & F.col("stored").isNotNull(), "surplus")
              .when(F.col("kept") & (F.col("stored") != F.col("wanted")), "stale").otherwise("in_step"))
    states = states.select("id", state.alias("state"))

    stale = wanted.join(states.where("state = 'stale'").select("id"), "id", "left_semi")
    both = stale.join(points, stale["id"] == points[METERING_POINT_KEY])
    names = [F.when(~field(c).eqNullSafe(F.col(c)), F.lit(c)) for c in sorted(METERING_POINT_COLUMNS)]
    differing = both.select("id", F.array_compact(F.array(*names)).alias("differing"))
    return states.join(differing, "id", "left").select(
        F.col("id").alias("GZDBH"), "state", F.coalesce("differing", F.array().cast("array<string>")).alias("differing"))
