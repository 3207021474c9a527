"""Temperature-based source mixing: resample a corpus to balance token shares across sources.

A source with share ``p`` gets a weight proportional to ``p ** exponent``. Exponent 1 preserves the
original distribution, and 0 makes it uniform. All per-document and per-source work runs in Spark
SQL; the list of sources is never collected to the driver.
"""

import math
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from changeflow.llm.documents import apply_decisions, document_key
from changeflow.llm.words import WORD
from changeflow.operators.skew import broadcast_or_salted_join
from changeflow.session import materialized, scratch_tables

# Each aggregation evaluates all possible midpoints for the next several bisection steps.
_BISECTIONS_PER_PASS = 7
_PASSES = 3


def mix_sources(
    docs: DataFrame,
    target_entropy: float = 0.98,
    max_epochs: float = 4.0,
    budget: int | None = None,
    tokens: Column | None = None,
    block_tokens: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Sample about ``budget`` tokens (default: corpus size) with temperature-scaled source weights.

    Uses the largest exponent at which the normalised entropy of the weights reaches
    ``target_entropy``, bounded below so that no source exceeds ``max_epochs`` epochs. ``tokens``
    is the per-row token count and defaults to the word count of ``text``.

    Each source's documents are hashed into blocks of about ``block_tokens``. Every epoch shuffles
    the blocks and their documents using ``seed``, then samples until the source's quota is reached.
    Quotas are met to within half a document, and sampling is without replacement within an epoch.

    Returns one ``docs`` row per sample, with ``n_tokens``, ``source_weight``, ``epoch`` (0-based)
    and ``position`` (0 to 1). Sorting by position interleaves the sources by weight. A null source
    is treated as its own source, and sources with no tokens are skipped. Empty and null texts are
    sampled normally but use no quota. Duplicate rows all count and are sampled together.
    """
    if not 0 <= target_entropy <= 1:
        raise ValueError("target_entropy must be from 0 to 1")
    doc_key = struct("source", document_key().alias("key"))
    tokens = regexp_count("text", lit(WORD)) if tokens is None else tokens
    row_sizes = docs.select(
        doc_key.alias("doc"), greatest(tokens, lit(0)).cast("long").alias("size")
    )
    with scratch_tables(docs.sparkSession, "mixing") as materialize:
        doc_sizes = row_sizes.groupBy("doc").agg(
            F.sum("size").alias("tokens"), F.max("size").alias("n_tokens")
        )
        # Wrap the source in a struct to make the join key null-safe.
        doc_sizes = materialize(doc_sizes.withColumn("source", struct("doc.source")))
        totals = doc_sizes.groupBy("source").agg(F.sum("tokens").alias("total"))
        totals = materialize(totals.where(col("total") > 0))
        quotas = compute_source_quotas(totals, target_entropy, max_epochs, budget)
        samples = materialized(
            _compute_sample_counts(doc_sizes, quotas, block_tokens, seed), "draws"
        )
    return apply_decisions(
        docs, samples, lambda decision: explode(decision["draws"]), doc_key
    )


def compute_source_quotas(
    totals: DataFrame,
    target_entropy: float,
    max_epochs: float,
    budget: int | None = None,
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``quota`` given each source's positive token ``total``."""
    corpus_tokens, n_sources, min_tokens = totals.agg(
        F.sum("total"), count("*"), F.min("total")
    ).first()
    if not n_sources:
        return totals.withColumns(
            {"exponent": lit(1.0), "weight": lit(0.0), "quota": lit(0)}
        )
    budget = corpus_tokens if budget is None else budget
    if not 0 <= budget <= max_epochs * corpus_tokens:
        raise ValueError(
            f"{max_epochs} epochs of {corpus_tokens} tokens cannot fill a budget of {budget}"
        )
    share = col("total") / corpus_tokens

    def is_exponent_too_high(stats: Row) -> bool:
        """Check that entropy is below target and the epoch cap is met. Monotonic in the exponent."""
        entropy = (
            math.log(stats.norm) - stats.exponent * stats.weighted_logs / stats.norm
        )
        epochs = (
            budget
            * (min_tokens / corpus_tokens) ** stats.exponent
            / stats.norm
            / min_tokens
        )
        return (
            entropy < target_entropy * math.log(n_sources) - 1e-12
            and epochs <= max_epochs
        )

    low, high, steps = 0.0, 1.0, 1 << _BISECTIONS_PER_PASS
    for _ in range(_PASSES):
        exponents = [low + (high - low) * step / steps for step in range(steps + 1)]
        moments = _compute_moments(totals, share, exponents)
        idx = bisect_left(moments, True, lo=1, hi=steps, key=is_exponent_too_high)
        low, high, selected = exponents[idx - 1], exponents[idx], moments[idx]
        if not is_exponent_too_high(selected):
            break
    weight = F.pow(share, selected.exponent) / selected.norm
    quota = F.round(weight * budget).cast("long")
    return totals.withColumns(
        {"exponent": lit(selected.exponent), "weight": weight, "quota": quota}
    )


def _compute_moments(
    totals: DataFrame, share: Column, exponents: list[float]
) -> list[Row]:
    """For each exponent, aggregate the sums needed to normalise the weights and compute entropy."""
    grid = totals.select(
        share.alias("share"), explode(lit(exponents)).alias("exponent")
    )
    raw_weight = F.pow("share", "exponent")
    moments = grid.groupBy("exponent").agg(
        F.sum(raw_weight).alias("norm"),
        F.sum(raw_weight * log("share")).alias("weighted_logs"),
    )
    return sorted(moments.collect())


def _token_offset(partition_cols: list[str], item_col: str, seed: int) -> Column:
    """Return the cumulative token count before each item in its epoch's shuffled order."""
    sort_key = xxhash64(lit(seed), "source", "epoch", item_col)
    window = Window.partitionBy(*partition_cols).orderBy(sort_key, item_col)
    running_total = F.sum("tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return running_total - col("tokens")


def _compute_sample_counts(
    doc_sizes: DataFrame, quotas: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Return the ``draws`` array for each sampled document.

    To limit partition size, each window covers either one block or one source's block totals.
    """
    total, quota = col("total"), col("quota")
    # Cap the block count at sqrt(total) to balance block count and size for very large sources.
    n_blocks = ceil(least(total / block_tokens, sqrt(total)))
    candidates = broadcast_or_salted_join(
        doc_sizes, quotas, ["source"], spread_by=col("doc")
    ).where(quota > 0)
    candidates = candidates.withColumn(
        "block", pmod(xxhash64(lit(seed), "doc"), n_blocks)
    )
    epochs = sequence(lit(0), ceil(quota / total).cast("int") - 1)
    candidates = candidates.withColumn("epoch", explode(epochs))

    block_keys = ["source", "epoch", "block"]
    blocks = candidates.groupBy(*block_keys).agg(F.sum("tokens").alias("tokens"))
    blocks = blocks.select(
        *block_keys, _token_offset(block_keys[:2], "block", seed).alias("block_start")
    )
    offset = (
        col("epoch") * total
        + col("block_start")
        + _token_offset(block_keys, "doc", seed)
    )
    with_position = candidates.join(blocks, block_keys).withColumn(
        "position", (offset + col("tokens") / 2) / quota
    )

    sampled = with_position.where(
        (col("position") < 1) | ((col("epoch") + 1) * total <= quota)
    )
    sample = struct(
        "n_tokens", col("weight").alias("source_weight"), "epoch", "position"
    )
    return sampled.groupBy("doc").agg(collect_list(sample).alias("draws"))
