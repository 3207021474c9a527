"""Change data capture on Spark: table mirrors, change feeds, history and audits."""

from changeflow.model import TableSpec

__all__ = ["TableSpec"]
