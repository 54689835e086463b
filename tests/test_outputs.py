"""Side outputs hold the rows that the jobs set apart, read back after running each job."""

import pytest

from tests.conftest import rows_of
from tidemark.plans import behaviour, devices, sensors
from tidemark.session import job_folder


@pytest.mark.parametrize("job, side, condition", [
    (behaviour.click_blacklist_job, "warnings", "warned"),
    (behaviour.order_outcomes, "timeouts", "outcome = 'TimeOut'"),
    (behaviour.order_outcomes, "successes", "outcome = 'success'"),
    (sensors.low_temperature_alerts, "alerts", "temperature < 32"),
    (sensors.split_late_job, "late", "is_late"),
], ids=lambda x: getattr(x, "__name__", None))
def test_side_output_holds_its_rows(spark, odd_dir, job, side, condition):
    folder = job_folder(spark, "side-output-test")
    result = job(spark, odd_dir, folder)
    apart = spark.read.parquet(f"{folder}/{side}")
    assert rows_of(apart) == rows_of(result.where(condition))
    assert apart.count() > 0


def test_unmatched_payments_and_receipts(spark, sf_dir):
    folder = job_folder(spark, "reconcile-test")
    behaviour.payment_reconciliation(spark, sf_dir, folder)
    written = sum(spark.read.parquet(f"{folder}/{side}").count() for side in ("unmatched_payments", "unmatched_receipts"))
    assert written == behaviour.unmatched_payments(spark, sf_dir).count() > 0


def test_late_rows_are_counted_or_dropped(spark, sf_dir):
    folder = job_folder(spark, "lateness-test")
    counts = sensors.counts_with_lateness_job(spark, sf_dir, folder)
    dropped = spark.read.parquet(f"{folder}/dropped").count()
    counted = counts.groupBy("sensor_id", "window_end").agg({"n": "max"}).agg({"max(n)": "sum"}).first()[0]
    assert dropped > 0
    assert counted + dropped == sensors.readings(spark, sf_dir).count()


@pytest.mark.parametrize("job, table", [
    (behaviour.read_behavior, "behavior_log"), (behaviour.read_access_log, "access_log"),
    (devices.clean_device_lines, "device_lines")], ids=lambda x: getattr(x, "__name__", None))
def test_every_row_is_read_or_rejected(spark, odd_dir, job, table):
    folder = job_folder(spark, "rejected-test")
    read = job(spark, odd_dir, folder).count()
    assert read + spark.read.parquet(f"{folder}/rejected").count() == spark.read.parquet(f"{odd_dir}/{table}.parquet").count()
