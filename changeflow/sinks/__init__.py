"""Sinks for feeds and keyed tables. All writes are safe to retry after a failure."""
