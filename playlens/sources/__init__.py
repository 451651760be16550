"""Readers and writers for the play tables, the track catalog, result tables and models."""

from playlens.sources.catalog import read_track_features, read_track_meta, read_track_tags
from playlens.sources.plays import SPLITS, check_play_schema, load_plays, read_plays, read_split
from playlens.sources.tables import path_exists, read_bucketed, read_table, write_bucketed, write_table

__all__ = [
    "SPLITS",
    "check_play_schema",
    "load_plays",
    "path_exists",
    "read_bucketed",
    "read_plays",
    "read_split",
    "read_table",
    "read_track_features",
    "read_track_meta",
    "read_track_tags",
    "write_bucketed",
    "write_table",
]
