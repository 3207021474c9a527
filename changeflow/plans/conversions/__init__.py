"""Convert temporal, decimal and unsigned columns to primitive types."""
