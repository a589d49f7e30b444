"""Readers: typed tables, raw-line parsers and stream replays."""
