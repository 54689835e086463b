"""Result sinks: every job's output is delivered as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import job_folder
from tidemark.sources.split import Split


def write_results(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table at ``path`` and return the table as written."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def write_with_sides(df: DataFrame, folder: str, sides: dict[str, str]) -> DataFrame:
    """Write ``df`` to ``<folder>/result`` and return it as written.

    Each side output ``<folder>/<name>`` gets the rows that meet its condition.
    Sides are filtered from the written result, so ``df`` is computed once.
    """
    written = write_results(df, f"{folder}/result")
    for name, condition in sides.items():
        write_results(written.where(condition), f"{folder}/{name}")
    return written


def set_aside(split: Split, folder: str) -> DataFrame:
    """Store the refused rows in ``<folder>/rejected`` and return the others."""
    write_results(split.rejected, f"{folder}/rejected")
    return split.rows


def publish(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Write a job's result to a fresh table below the checkpoint folder."""
    return write_results(df, f"{job_folder(df.sparkSession, name)}/result", fmt)
