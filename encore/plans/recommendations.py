"""Tracks for listeners to discover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore import workspace
from encore.operators import recommendation
from encore.plans import reports
from encore.schema import TRACK_ID, USER


def recommend_unheard_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten tracks for every listener that they have not played under any name, best first,
    written as a table and read back."""
    out = workspace.run_dir(spark, "recommend_unheard_tracks")
    recommendation.unheard_items(reports.clean(spark, data_dir), USER, TRACK_ID).write.parquet(out)
    return spark.read.parquet(out)
