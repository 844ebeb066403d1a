"""Readers for the play log, profiles and raw drops, and the CSV result writer."""

from encore.sources.tables import read_play_lines, read_plays, read_profiles_table

__all__ = [
    "read_play_lines",
    "read_plays",
    "read_profiles_table",
]
