"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"

# Names that collide with the operators' intermediate columns, plus some edge-case names.
CONFLICTING_COLUMNS = [
    "doc",
    "Decision",
    "fields",
    "key",
    "row",
    "size",
    "digest",
    "id",
    "vector",
    "a.b",
]

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [-float("inf"), 1.0],
]


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with intermediate columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = (lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(table).select("*", *extra_columns)


def has_extra_columns(rows: Sequence) -> bool:
    """Return whether collected rows preserve the extra columns added by :func:`make_df`."""
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def words(rng: Random, count: int, alphabet: str = "abcdefghé") -> list[str]:
    """Generate ``count`` random words from ``alphabet``."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(count)]


def edited(
    rng: Random, items: Sequence[str], num_edits: int, vocabulary: Sequence[str]
) -> list[str]:
    """Return a copy of ``items`` with random insertions, deletions and substitutions."""
    items = list(items)
    for _ in range(num_edits):
        index = rng.randint(0, len(items))
        items[index : index + rng.randint(0, 1)] = rng.choices(
            vocabulary, k=rng.randint(0, 1)
        )
    return items


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its component, propagating labels until convergence."""
    labels = {node: node for node in nodes}
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            changed |= labels[a] != labels[b]
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
