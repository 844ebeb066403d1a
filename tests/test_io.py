"""TSV sources and the CSV sink, through fresh temporary folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from encore.schema import PLAY_SCHEMA


def test_play_schema_has_six_columns():
    assert [f.name for f in PLAY_SCHEMA.fields][1] == "timestamp" and len(PLAY_SCHEMA.fields) == 6
