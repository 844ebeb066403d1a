"""Parquet tables of a data folder: ``plays``, ``profiles`` and ``play_lines``.

Only the needed columns are selected, so the scan reads just those (see
``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.schema import PLAY_COLUMNS, PROFILE_COLUMNS


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The play log with its six columns."""
    return spark.read.parquet(_path(data_dir, "plays")).select(*PLAY_COLUMNS)


def read_profiles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener profiles, every column as text."""
    df = spark.read.parquet(_path(data_dir, "profiles"))
    return df.select(*[F.col(c).cast("string").alias(c) for c in PROFILE_COLUMNS])


def read_play_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw drop lines: ``file_name``, ``line_no``, ``line``."""
    return spark.read.parquet(_path(data_dir, "play_lines")).select("file_name", "line_no", "line")
