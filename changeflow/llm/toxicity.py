"""Toxicity scoring with a subword classifier trained on a sample of labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length

from changeflow.llm.batches import apply_in_slices
from changeflow.llm.documents import valid_text
from changeflow.llm.sampling import bounded_sample, sampling_hash
from changeflow.llm.subword_model import (
    SubwordClassifier,
    TrainingConfig,
    fit_classifier,
)

THRESHOLD = 0.5


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 2500,
    bytes_per_class: int = 12 << 20,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordClassifier:
    """Fit a model on the texts of ``docs`` whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Samples up to ``rows_per_class`` IDs per class, then takes their distinct texts until
    ``bytes_per_class`` is reached. Texts are never truncated, so the last may exceed the limit.
    Null IDs and labels are ignored, and an ID with both labels is treated as toxic. The empty text
    is always added as a non-toxic example, so without labels nothing is classified as toxic.
    """
    toxic = col("toxic").cast("int")
    labels = (
        labels.where(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    class_counts = dict(labels.groupBy("toxic").count().collect())
    negatives, positives = (
        bounded_sample(
            labels.where(toxic == label),
            col("doc_id"),
            rows_per_class,
            class_counts.get(label, 0),
        )
        for label in (0, 1)
    )
    texts = docs.select("doc_id", coalesce(valid_text(), lit("")).alias("text"))
    sampled_docs = texts.join(broadcast(negatives.union(positives)), "doc_id")

    n_bytes = octet_length("text")
    sort_key = sampling_hash(col("text"))
    preceding_bytes = (
        F.sum(n_bytes).over(Window.partitionBy("toxic").orderBy(sort_key)) - n_bytes
    )
    examples = (
        sampled_docs.select("toxic", "text")
        .distinct()
        .withColumn("before", preceding_bytes)
    )
    examples = examples.where(col("before") < bytes_per_class).toArrow()
    examples = examples.sort_by([("toxic", "ascending"), ("before", "ascending")])
    texts = pa.concat_arrays(
        [pa.array([""]), *examples["text"].cast(pa.string()).chunks]
    )
    return fit_classifier(
        texts, np.array([0, *examples["toxic"].to_pylist()]), 2, config
    )


def score_toxicity(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, computed from the full ``text`` and no other column.

    Null, empty and blank texts score the same as a text with no in-vocabulary subwords. Rows are
    scored independently without a shuffle, so IDs and duplicates do not affect the result.
    """
    return docs.withColumn("score", _score(model))


def drop_toxic(
    docs: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return docs.where(_score(model) < threshold)


def _score(model: SubwordClassifier) -> Column:
    return apply_in_slices(
        lambda texts: pa.array(model.probabilities(texts)[:, 1]), valid_text(), "double"
    )
