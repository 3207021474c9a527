"""Group row changes by source transaction."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    struct,
)

from changeflow.functions.columns import all_of, fields
from changeflow.functions.json_values import lossless_json
from changeflow.operators.graphs import connected_components
from changeflow.operators.skew import (
    SkewAwareWindow,
    broadcast_if_small,
    earlier,
    skew_left_join,
)
from changeflow.session import materialized
from changeflow.sources.messages import payload_digest

_GROUPS_SCHEMA = (
    "log_file int, tx_id bigint, group_id bigint, group_size bigint, key_count bigint"
)


def summarize_transactions(changes: DataFrame) -> DataFrame:
    """Return one row per Oracle transaction with operation and table counts, SCNs and start time.

    Identical payloads are deduplicated by digest to avoid shuffling the payloads themselves.
    """
    distinct_changes = (
        changes.where((col("op") != "r") & col("tx_id").isNotNull())
        .select(
            payload_digest(), "tx_id", "op", "position.*", "changed_at", "full_name"
        )
        .distinct()
    )
    op = col("op")
    return distinct_changes.groupBy("tx_id").agg(
        count_if(op == "c").alias("inserts"),
        count_if(op == "u").alias("updates"),
        count_if(op == "d").alias("deletes"),
        count_distinct("full_name").alias("table_count"),
        F.min("scn").alias("first_scn"),
        F.max("commit_scn").alias("commit_scn"),
        F.min("changed_at").alias("started_at"),
    )


def compute_apply_groups(
    changes: DataFrame, key: Sequence[str], max_task_changes: int = 250_000
) -> DataFrame:
    """Partition each log file's transactions into groups with disjoint row keys.

    A target can apply the groups in parallel while preserving transaction atomicity and order.
    Each transaction gets its group's minimum ``tx_id`` and size, and its own distinct key count.

    Files with up to ``max_task_changes`` changes take one shuffle and are processed in memory.
    Larger files use distributed connected components, with the same result.
    """
    tx_changes = changes.where(col("tx_id").isNotNull()).select(
        "position.log_file", "tx_id", "before", "after"
    )
    image_key = explode(
        array(*(struct(*fields(image, key)) for image in ("before", "after")))
    )
    row_key = col("_key")[key[0]] if len(key) == 1 else lossless_json(col("_key"))
    tx_keys = (
        tx_changes.select("log_file", "tx_id", image_key.alias("_key"))
        .where(all_of(col("_key")[name].isNotNull() for name in key))
        .select("log_file", "tx_id", row_key.alias("row_key"))
    )
    change_counts = tx_changes.groupBy("log_file").count()
    large_files = materialized(
        change_counts.where(col("count") > max_task_changes), "large-files"
    )
    if large_files.isEmpty():
        return _compute_groups_in_memory(tx_keys)
    large_files = broadcast_if_small(large_files)
    small_file_keys, large_file_keys = (
        tx_keys.join(large_files, "log_file", how) for how in ("anti", "semi")
    )
    return _compute_groups_in_memory(small_file_keys).unionByName(
        _compute_groups_distributed(large_file_keys)
    )


def _compute_groups_in_memory(tx_keys: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def compute_file_groups(file_keys: pa.Table) -> pa.Table:
        tx_ids, tx_indices = np.unique(
            file_keys["tx_id"].to_numpy(), return_inverse=True
        )
        keys = (
            file_keys["row_key"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        keys, tx_indices = np.divmod(
            np.unique(keys.astype(np.int64) * len(tx_ids) + tx_indices), len(tx_ids)
        )
        same_key = keys[1:] == keys[:-1]
        left = tx_indices[:-1][same_key]
        right = tx_indices[1:][same_key]

        root = np.arange(len(tx_ids))
        while (root[left] != root[right]).any():
            edge_roots = root[left], root[right]
            np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
            while (root[root] != root).any():
                root = root[root]
        return pa.table(
            {
                "log_file": pa.repeat(file_keys["log_file"][0], len(tx_ids)),
                "tx_id": tx_ids,
                "group_id": tx_ids[root],
                "group_size": np.bincount(root)[root],
                "key_count": np.bincount(tx_indices),
            }
        )

    return tx_keys.groupBy("log_file").applyInArrow(compute_file_groups, _GROUPS_SCHEMA)


def _compute_groups_distributed(tx_keys: DataFrame) -> DataFrame:
    tx_keys = materialized(tx_keys.distinct(), "touches")
    # Link each transaction to the first one on the same key, so it needs only one edge per key.
    with_first_tx = SkewAwareWindow(tx_keys, ["log_file", "row_key"], "tx_id").scan(
        tx_keys, _first=earlier(F.min, col("tx_id"))
    )
    edges = with_first_tx.where(col("_first").isNotNull()).select(
        struct("log_file", "tx_id").alias("a"),
        struct("log_file", col("_first").alias("tx_id")).alias("b"),
    )
    components = connected_components(edges).select(
        "node.*", col("component.tx_id").alias("_least")
    )
    transactions = (
        tx_keys.groupBy("log_file", "tx_id")
        .agg(count("*").alias("key_count"))
        .join(components, ["log_file", "tx_id"], "left")
        .withColumn("group_id", coalesce("_least", "tx_id"))
    )
    transactions = materialized(transactions, "transactions")
    group_key = ["log_file", "group_id"]
    group_sizes = transactions.groupBy(*group_key).agg(count("*").alias("group_size"))
    return skew_left_join(
        transactions, group_sizes, group_key, spread_by=col("tx_id")
    ).select("log_file", "tx_id", "group_id", "group_size", "key_count")
