"""Jobs that keep tables follow their input; jobs that start from files."""

from __future__ import annotations

import os
import tempfile

from encore.operators import sketches
from encore.sources import tables


def copied(spark, source: str, part) -> str:
    folder = tempfile.mkdtemp(prefix="encore-tables-")
    for name in ("profiles", "play_lines"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    part(tables.read_plays(spark, source)).write.parquet(f"{folder}/plays.parquet")
    return folder


def test_sample_does_not_depend_on_how_files_are_split(spark, sf001):
    source = f"{sf001}/plays.parquet"
    draws = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        draws.append(sorted(r[0] for r in sketches.with_draw(spark.read.parquet(source)).select("_u").collect()))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert draws[0] == draws[1] and 0 <= draws[0][0] < 0.01 and 0.99 < draws[0][-1] < 1
