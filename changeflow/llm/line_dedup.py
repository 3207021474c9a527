"""Line-level deduplication by exact match and edit distance.

This is a partition-based edit-distance join (Pass-Join; Li, Deng, Wang and Feng, 2011), implemented
entirely in Spark SQL:

1. Deduplicate identical lines, and index each distinct line by its length and segments.
2. Probe the index with the few substrings of each line that could match a similar line's segment.
3. Verify lines that share a join key using banded, bit-parallel edit distance.

The first two steps shuffle only hashes. The third is a semi-join: a line needs just one earlier
match, so no pairs are emitted. Skewed keys are split by character strand and then into blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bit_xor,
    bool_and,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    first,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from changeflow.functions.columns import all_of
from changeflow.llm import edit_distance
from changeflow.llm.documents import (
    apply_decisions,
    digest,
    select_keyed_texts,
    with_text,
)
from changeflow.session import Materializer, materialized, scratch_tables

_WHITESPACE = " \t\x0b\x0c\r"


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, block_lines: int = 4096
) -> DataFrame:
    """Remove each line that is within ``max_edits`` character edits of any earlier input line.

    Lines are split on line feeds and ordered by ``doc_id``, then by position in the text. Lines
    shorter than ``min_length`` characters only match exact duplicates, and blank lines are always
    kept. A task compares lines against about ``block_lines`` others at a time.

    Returns every row of ``docs`` with the remaining lines as ``text``, plus ``n_lines`` and
    ``n_removed_lines``. Null and empty texts are unchanged and have no lines. Null ids sort last,
    different texts with the same id are ordered by hash, and identical rows are not deduplicated
    against each other.
    """
    if min_length <= 2 * max_edits:
        raise ValueError("min_length must be more than twice max_edits")
    texts = select_keyed_texts(docs)
    occurrences = _explode_lines(texts)
    with scratch_tables(docs.sparkSession, "line-dedup") as materialize:
        lines = materialize(
            _aggregate_distinct_lines(occurrences, max_edits, min_length)
        )
        near_duplicates = _find_near_duplicates(
            lines, texts, max_edits, block_lines, materialize
        )
        decisions = materialize(_resolve_duplicates(lines, near_duplicates))
        removals = materialized(
            _collect_lines_to_remove(occurrences, decisions), "removed-lines"
        )
    return apply_decisions(docs, removals, _without_lines)


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select("doc", posexplode(split("text", "\n")).alias("number", "line"))
    return lines.where(btrim("line", lit(_WHITESPACE)) != "").select(
        digest("line").alias("digest"), struct("doc", "number").alias("place"), "line"
    )


def _aggregate_distinct_lines(
    occurrences: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return each distinct line's ``first`` position, number of ``copies`` and join keys."""
    line, length = col("line"), col("length")
    keyed = occurrences.withColumn("length", F.length(line)).select(
        "digest",
        "place",
        *(
            when(length >= min_length, key_fn(line, length, max_edits)).alias(
                key_fn.__name__
            )
            for key_fn in (edit_distance.segment_keys, edit_distance.shifted_keys)
        ),
    )
    return keyed.groupBy("digest").agg(
        F.min("place").alias("first"),
        count("*").alias("copies"),
        first("segment_keys").alias("segment_keys"),
        first("shifted_keys").alias("shifted_keys"),
    )


def _find_key_collisions(lines: DataFrame) -> DataFrame:
    """Return ``(key, line_id)`` rows for the join keys on which distinct lines collide."""
    line_id = col("digest.high").alias("line_id")
    segments = lines.select(line_id, explode("segment_keys").alias("key"))
    index = segments.groupBy("key").agg(F.min("line_id").alias("owner"))
    probes = lines.select(
        line_id, explode(concat("segment_keys", "shifted_keys")).alias("key")
    )
    # Lines also probe their own segment keys, so one owner per key is enough to find all collisions.
    hits = probes.join(index.hint("shuffle_hash"), "key").where(
        col("line_id") != col("owner")
    )
    return hits.select(
        "key", explode(array("line_id", "owner")).alias("line_id")
    ).distinct()


def _fetch_line_text(lines: DataFrame, texts: DataFrame, max_edits: int) -> DataFrame:
    """Return the text and strands of each line, read from the document where it first occurs."""
    line_numbers = lines.groupBy("first.doc").agg(
        collect_list("first.number").alias("numbers")
    )
    selected_lines = edit_distance.let(
        split("text", "\n"),
        lambda doc_lines: transform(
            "numbers",
            lambda n: struct(n.alias("number"), get(doc_lines, n).alias("line")),
        ),
    )
    return (
        with_text(line_numbers, texts)
        .select("doc", inline(selected_lines))
        .select(
            digest("line").alias("digest"),
            struct("doc", "number").alias("place"),
            "line",
            edit_distance.strands(col("line"), max_edits).alias("strands"),
        )
        .withColumn("line_id", col("digest.high"))
    )


def _build_candidate_buckets(
    collisions: DataFrame, candidates: DataFrame, materialize: Materializer
) -> DataFrame:
    """Split each key's lines by strand, keeping one ``bucket`` per distinct set of ``n`` > 1 lines."""
    strands = candidates.select("line_id", col("strands.hash").alias("strands"))
    entries = (
        collisions.join(strands, "line_id")
        .select("line_id", "key", explode("strands").alias("strand"))
        .select("line_id", xxhash64("key", "strand").alias("bucket"))
    )
    signature = struct(count("*").alias("n"), F.min("line_id"), bit_xor("line_id"))
    buckets = (
        entries.groupBy("bucket")
        .agg(signature.alias("members"))
        .where(col("members.n") > 1)
    )
    distinct_buckets = buckets.groupBy("members").agg(F.min("bucket").alias("bucket"))
    return entries.join(
        materialize(distinct_buckets.select("bucket", "members.n")), "bucket"
    )


def _match_earlier_lines(
    later: DataFrame, earlier: DataFrame, join_keys: list[str], max_edits: int
) -> DataFrame:
    """Return the ``digest`` of each ``later`` line similar to an ``earlier`` line in its group."""
    join_condition = (
        all_of(col(f"later.{name}") == col(f"earlier.{name}") for name in join_keys)
        & (col("later.place") > col("earlier.place"))
        & edit_distance.passes_char_class_filter(
            col("later.strands"), col("earlier.strands"), max_edits
        )
        & edit_distance.within_edits(col("later.line"), col("earlier.line"), max_edits)
    )
    return (
        later.alias("later")
        .join(earlier.alias("earlier"), join_condition, "semi")
        .select("digest")
    )


def _find_near_duplicates(
    lines: DataFrame,
    texts: DataFrame,
    max_edits: int,
    block_lines: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the ``digest`` of each distinct line that is a near duplicate of an earlier line.

    Lines in an oversized bucket are first compared with its earliest line, which resolves that
    line's near duplicates in one comparison each. Only unresolved lines are then compared against
    every block of their buckets.
    """
    collisions = materialize(_find_key_collisions(lines))
    colliding_lines = lines.join(
        collisions, col("digest.high") == col("line_id"), "left_semi"
    )
    candidates = materialize(_fetch_line_text(colliding_lines, texts, max_edits))
    entries = materialize(
        _build_candidate_buckets(collisions, candidates, materialize).join(
            candidates, "line_id"
        )
    )

    n_blocks = ceil(col("n") / block_lines)
    oversized = entries.where(col("n") > block_lines)
    first_line = F.min(struct("place", "line", "strands")).alias("first")
    first_per_bucket = materialize(
        oversized.groupBy("bucket").agg(first_line).select("bucket", "first.*")
    )
    resolved = materialize(
        _match_earlier_lines(oversized, first_per_bucket, ["bucket"], max_edits)
    )

    unresolved = entries.join(resolved, "digest", "anti")
    later = unresolved.withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
    earlier = entries.withColumn("block", pmod("line_id", n_blocks))
    return resolved.union(
        _match_earlier_lines(later, earlier, ["bucket", "block"], max_edits)
    )


def _resolve_duplicates(lines: DataFrame, near_duplicates: DataFrame) -> DataFrame:
    """Choose which occurrence of each duplicate line to keep.

    ``stays_at`` is the line's first position, or null for a near duplicate, which is always removed.
    """
    exact_duplicates = lines.where(col("copies") > 1).select("digest", "first")
    position_to_keep = when(bool_and(col("first").isNotNull()), F.min("first")).alias(
        "stays_at"
    )
    return (
        exact_duplicates.unionByName(near_duplicates, allowMissingColumns=True)
        .groupBy("digest")
        .agg(position_to_keep)
    )


def _collect_lines_to_remove(occurrences: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the line ``numbers`` to remove from each document."""
    return (
        occurrences.join(decisions, "digest")
        .where(~col("place").eqNullSafe(col("stays_at")))
        .groupBy("place.doc")
        .agg(collect_set("place.number").alias("numbers"))
    )


def _without_lines(decision: Column) -> Column:
    text = col("text").cast("string")
    removed_numbers = decision["numbers"]

    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), size(lines) - 1), removed_numbers
        )
        return array_join(transform(remaining_numbers, lambda n: get(lines, n)), "\n")

    deduplicated_text = edit_distance.let(split(text, "\n"), join_remaining_lines)
    n_lines = when(text != "", regexp_count(text, lit("\n")) + 1).otherwise(0)
    return struct(
        when(removed_numbers.isNull(), text).otherwise(deduplicated_text).alias("text"),
        n_lines.cast("long").alias("n_lines"),
        coalesce(array_size(removed_numbers), lit(0))
        .cast("long")
        .alias("n_removed_lines"),
    )
