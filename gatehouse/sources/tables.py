"""Reading the project's Parquet tables from a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

VISIT_LOG = "visit_log"
VISIT_LINES = "visit_lines"
GATE_SCANS = "gate_scans"
RELEASES = "releases"
POSTS = "posts"


def table_file(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_file(root, name))


def visit_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, VISIT_LOG)


def visit_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, VISIT_LINES)


def gate_scans(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, GATE_SCANS)


def releases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RELEASES)


def posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, POSTS)
