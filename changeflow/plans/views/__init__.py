"""Materialized views maintained from source table changes."""
