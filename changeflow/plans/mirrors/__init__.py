"""Mirrors of source tables, maintained by primary key."""
