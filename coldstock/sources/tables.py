"""Readers for the loader's input tables stored as Parquet under one folder.

A landing area that has already been decoded is two tables: ``report_files``
(one listing row per file, with its header or read error) and ``report_rows``
(one row per sheet row, every cell as text). ``load_ledger`` holds earlier load
attempts and ``chamber_capacity`` the fixed storage grid.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coldstock import schemas


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def report_rows(spark: SparkSession, root: str, source: str = "report") -> DataFrame:
    """Raw report cells with their file name and sheet row."""
    return _table(spark, root, f"{source}_rows").select(*schemas.RAW_ROWS.fieldNames())


def report_files(spark: SparkSession, root: str, source: str = "report") -> DataFrame:
    """Listing of the landing area, with header or read error per file."""
    return _table(spark, root, f"{source}_files").select(*schemas.LISTING.fieldNames())


def load_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Earlier load attempts, as stored (not normalised)."""
    return _table(spark, root, "load_ledger")


def chamber_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Chamber grid of the home warehouse."""
    return _table(spark, root, "chamber_capacity").select(*schemas.CAPACITY.fieldNames())


@dataclass(frozen=True)
class Landing:
    """A decoded landing area: the file listing and the rows of its files."""

    listing: DataFrame
    rows: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, source: str = "report") -> "Landing":
        """The tables ``<source>_files`` and ``<source>_rows`` under ``root``."""
        return cls(report_files(spark, root, source), report_rows(spark, root, source))
