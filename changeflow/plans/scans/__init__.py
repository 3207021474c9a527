"""Decoding, filtering and transforming change events."""
