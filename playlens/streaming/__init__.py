"""Structured Streaming: the labeling and quarantine steps applied to newly arriving play files."""

from playlens.streaming.incoming import PLAY_SCHEMA, classify_plays, read_labeling_output, start_labeling_stream

__all__ = ["PLAY_SCHEMA", "classify_plays", "read_labeling_output", "start_labeling_stream"]
