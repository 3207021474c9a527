"""Connected components of the duplicate graph.

Each task reduces its edges to star graphs before emitting them, so a duplicate cluster produces one
edge per member rather than one per pair. ``graphs.merge_stars`` then merges them in a few passes.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node of a task-local graph with the smallest node id in its component."""
    labels = np.arange(n_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        unmerged = labels[left] != labels[right]
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
    return labels


def with_component(df: DataFrame, node_column: str, stars_df: DataFrame) -> DataFrame:
    """Add a ``component`` column: the node's root in ``stars_df``, or the node itself if absent."""
    joined_df = df.join(stars_df.toDF(node_column, "component"), node_column, "left")
    return joined_df.withColumn("component", coalesce("component", node_column))
