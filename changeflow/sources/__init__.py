"""Readers that convert snapshots, decoded records and raw messages into change DataFrames."""
