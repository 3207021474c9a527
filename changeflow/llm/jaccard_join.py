"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Finding a set's matches is a T-occurrence problem: find the records that appear in at least T of its
shingles' inverted lists. Spark groups candidate sets into blocks, and each block is indexed and
searched with DivideSkip.

1. Deduplicate identical sets, and prune those whose samples overlap too little with all others.
2. Keep only the shingles that occur in more than one set, sorted by ascending frequency.
3. Apply prefix filtering: similar sets must share one of their rarest shingles. For each such
   shingle, one set containing it is chosen as leader. Each set has few leaders, and is assigned to
   the neighbourhood of each one.
4. Split the neighbourhoods into blocks of bounded size and search them.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from changeflow.llm.batches import apply_in_slices
from changeflow.llm.components import with_component
from changeflow.llm.documents import (
    KEY_TYPE,
    document_key,
    unique_column_name,
    select_keyed_texts,
    with_text,
)
from changeflow.llm.jaccard_tiles import find_all_similar_pairs, find_spanning_edges
from changeflow.llm.shingles import SKETCH_TYPE, Similarity
from changeflow.operators.graphs import merge_stars
from changeflow.session import Materializer, materialized, scratch_tables

# Per-set overhead added to the shingle count when sizing blocks. Also bounds the sets per block.
_SET_WEIGHT = 250


def similar_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = 400_000,
) -> DataFrame:
    """Group documents into the connected components of their similarity graph.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id
    in its component). Texts that are null or contain no words have no shingles and form singleton
    components. Rows with the same id are each compared on their own text. Rows with a null id are
    included, but ``component_id`` is null only if the component has no other id.
    """
    return _find_components(docs, similarity, block_shingles).select(
        col("doc.id").alias("doc_id"),
        col("size").alias("n_shingles"),
        col("component.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = 400_000,
) -> DataFrame:
    """Keep only the row with the minimum id in each group found by :func:`similar_groups`."""
    key = unique_column_name(docs, "key")
    roots = (
        _find_components(docs, similarity, block_shingles)
        .where("doc = component")
        .select("doc")
    )
    canonical_docs = docs.withColumn(key, document_key()).join(
        roots.toDF(key), key, "left_semi"
    )
    return canonical_docs.dropDuplicates([key]).drop(key)


def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = 400_000,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    A set is identified by its minimum ``doc_id``. The first DataFrame has ``left_id`` (the smaller
    id), ``right_id`` and ``jaccard``. The second has ``doc_id`` and ``set_id``, which is null for
    documents with no words.
    """
    with scratch_tables(docs.sparkSession, "jaccard-pairs") as materialize:
        membership, records, members = _prepare_candidates(
            docs, similarity, materialize
        )
        n_blocks = ceil(F.sum("weight") / block_shingles).alias("blocks")
        members = members.join(
            materialize(members.groupBy("leader").agg(n_blocks)), "leader"
        ).withColumns(
            {"component": col("doc"), "stray": lit(True), "stray_blocks": col("blocks")}
        )
        schema = f"left {KEY_TYPE}, right {KEY_TYPE}, jaccard double"
        pairs = _group_by_tile(_build_cross_block_tiles(members), records).applyInArrow(
            lambda tile: find_all_similar_pairs(tile, similarity), schema
        )
        pairs = pairs.distinct().select(
            least("left", "right")["id"].alias("left_id"),
            greatest("left", "right")["id"].alias("right_id"),
            "jaccard",
        )
        sets = membership.select(
            col("doc.id").alias("doc_id"), col("set.id").alias("set_id")
        )
        return materialized(pairs, "similar-pairs"), materialized(sets, "equal-sets")


def _find_components(
    docs: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Return the ``doc``, ``size`` and connected ``component`` of each row.

    Sets that are already connected need not be compared, so each block is first searched on its
    own, together with the leader. This connects most of a large near-duplicate group. Only the sets
    outside a neighbourhood's largest component (flagged ``stray``) then probe its other blocks.
    """
    with scratch_tables(docs.sparkSession, "jaccard-join") as materialize:
        membership, records, members = _prepare_candidates(
            docs, similarity, materialize
        )

        def find_edges(tiles: DataFrame) -> DataFrame:
            return _group_by_tile(tiles, records).applyInArrow(
                lambda tile: find_spanning_edges(tile, similarity),
                f"node {KEY_TYPE}, root {KEY_TYPE}",
            )

        n_blocks = ceil(F.sum("weight") / block_shingles).alias("blocks")
        oversized = materialize(
            members.groupBy("leader").agg(n_blocks).where("blocks > 1")
        )
        stars = merge_stars(
            find_edges(_build_intra_block_tiles(members, oversized)), materialize
        )
        if not oversized.isEmpty():
            split_members = with_component(
                members.join(oversized, "leader"), "doc", stars
            )
            unresolved = materialize(
                _find_main_components(split_members, block_shingles)
            )
            if not unresolved.isEmpty():
                split_members = split_members.join(unresolved, "leader")
                split_members = split_members.withColumn(
                    "stray", col("component") != col("main")
                )
                stars = merge_stars(
                    stars.unionByName(
                        find_edges(_build_cross_block_tiles(split_members))
                    ),
                    materialize,
                )
        groups = with_component(membership, "set", stars)
        component = coalesce("component", "doc").alias("component")
        return materialized(groups.select("doc", "size", component), "similar-groups")


def _prepare_candidates(
    docs: DataFrame, similarity: Similarity, materialize: Materializer
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the row-to-``set`` mapping, the candidate sets and their neighbourhoods."""
    texts = select_keyed_texts(docs)
    sketch = apply_in_slices(similarity.sketches, col("text"), SKETCH_TYPE)
    with scratch_tables(docs.sparkSession, "shingle-samples") as materialize_temp:
        sketches = texts.select("doc", sketch.alias("of")).select("doc", "of.*")
        sketches = sketches.withColumn("spare", size("sample") - col("sample_overlap"))
        # A numeric surrogate key keeps postings small and is unique regardless of document ids.
        sketches = materialize_temp(
            sketches.withColumn("owner", monotonically_increasing_id())
        )
        sets = materialize_temp(_deduplicate_sets(sketches))
        membership = materialize(
            sketches.join(sets, "digest", "left").select("doc", "size", "set")
        )
        candidates = _find_candidate_sets(sketches, sets, materialize_temp)
        shingles = apply_in_slices(similarity.sets, col("text"), "array<long>")
        candidates = with_text(candidates, texts).select(
            "doc", "owner", shingles.alias("shingles")
        )
        candidates = materialize(
            candidates.withColumn("size", size("shingles").cast("long"))
        )
    records = materialize(_find_shared_shingles(candidates, similarity, materialize))
    return membership, records, materialize(_build_neighbourhoods(records, materialize))


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per ``digest`` with its ``set``, minimum ``owner`` and number of ``copies``.

    If a set has a match, at most ``spare`` of its sampled shingles are unique to its sample.
    """
    by_digest = sketches.where("size > 0").groupBy("digest")
    return by_digest.agg(
        F.min("doc").alias("set"),
        F.min("owner").alias("owner"),
        count("*").alias("copies"),
        F.max("spare").alias("spare"),
    )


def _find_candidate_sets(
    sketches: DataFrame, sets: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the ``doc`` and ``owner`` of each set that shares enough sampled shingles with others.

    A shingle is unique to a set's sample if its minimum owner is that set's owner and its count
    equals the set's number of copies. Finding unique shingles takes one aggregation, which reduces
    each frequent shingle to one row per task on the map side. Counting the shared shingles instead
    would also require a join with all postings.
    """
    postings = sketches.select("owner", explode("sample").alias("shingle"))
    # Use two tasks per file split, since counting all its shingles at once takes too much memory.
    is_even = col("shingle") % 2 == 0
    postings = postings.where(is_even).union(postings.where(~is_even))
    shingles = postings.groupBy("shingle").agg(
        F.min("owner").alias("owner"), count("*").alias("copies")
    )
    join_keys = ["owner", "copies"]
    # Each task sees few shingles per set, so map-side aggregation would only waste memory.
    unique_counts = materialize(
        shingles.repartition(*join_keys).groupBy(*join_keys).count()
    )
    sets_with_counts = sets.join(unique_counts, join_keys, "left").fillna({"count": 0})
    return sets_with_counts.where("count <= spare").select(
        col("set").alias("doc"), "owner"
    )


def _find_shared_shingles(
    candidates: DataFrame, similarity: Similarity, materialize: Materializer
) -> DataFrame:
    """Return each set's ``size`` and shared ``shingles``, rarest first, dropping sets with too few.

    Any similar set must contain one of the first ``prefix`` shingles. Fingerprints are replaced
    with sequential ids from here on because, unlike fingerprints, they compress well in a shuffle.
    """
    postings = candidates.select("owner", explode("shingles").alias("shingle"))
    vocabulary = postings.groupBy("shingle").count().where("count > 1")
    vocabulary = materialize(
        vocabulary.withColumn("number", monotonically_increasing_id())
    )
    by_frequency = sort_array(collect_list(struct("count", "number")))["number"]
    # Each task sees few shingles per set, so collecting before the shuffle would build tiny lists.
    by_owner = (
        postings.join(vocabulary, "shingle").repartition("owner").groupBy("owner")
    )
    sets = candidates.drop("shingles").join(
        by_owner.agg(by_frequency.alias("shingles")), "owner"
    )
    prefix_length = size("shingles") - ceil(col("size") * similarity.percent / 100) + 1
    return sets.drop("owner").withColumn("prefix", prefix_length).where("prefix > 0")


def _build_neighbourhoods(records: DataFrame, materialize: Materializer) -> DataFrame:
    """Return ``(leader, doc, weight)`` rows such that any two similar sets share a leader.

    The leader is the set with the lowest fraction of unique shingles, as it is most likely to be
    the original.
    """
    n_shared = size("shingles")
    postings = records.select(
        "doc",
        (n_shared + _SET_WEIGHT).alias("weight"),
        (1 - n_shared / col("size")).alias("novelty"),
        explode(F.slice("shingles", 1, col("prefix").cast("int"))).alias("shingle"),
    )
    leader = F.min(struct("novelty", "doc"))["doc"].alias("leader")
    leaders = (
        postings.groupBy("shingle").agg(leader, count("*").alias("n")).where("n > 1")
    )
    return (
        postings.join(materialize(leaders), "shingle")
        .select("leader", "doc", "weight")
        .distinct()
    )


def _find_main_components(members: DataFrame, block_shingles: int) -> DataFrame:
    """Find the largest (``main``) component of each neighbourhood that has more than one.

    ``stray_blocks`` is the number of blocks needed for the remaining components.
    """
    components = members.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight")
    )
    n_remaining_blocks = ceil(
        (F.sum("weight") - F.max("weight")) / block_shingles
    ).alias("stray_blocks")
    largest = max_by("component", "weight").alias("main")
    return (
        components.groupBy("leader")
        .agg(largest, n_remaining_blocks)
        .where("stray_blocks > 0")
    )


def _block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("doc"), col(n_blocks_col))


def _all_block_ids(n_blocks_col: str) -> Column:
    return sequence(lit(0), col(n_blocks_col) - 1)


def _build_intra_block_tiles(members: DataFrame, oversized: DataFrame) -> DataFrame:
    """Build tiles that self-join each block, replicating the leader to every block."""
    members = members.join(oversized, "leader", "left").fillna({"blocks": 1})
    is_leader = col("doc") == col("leader")
    block_ids = when(is_leader, _all_block_ids("blocks")).otherwise(
        array(_block_id("blocks"))
    )
    flags = {"stray": lit(False), "indexed": lit(True), "searches": lit(True)}
    tiles = members.withColumn("block", explode(block_ids))
    return tiles.withColumns({"stray_block": lit(0), "component": col("doc"), **flags})


def _build_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles in which each block of ``stray`` sets probes every block in its neighbourhood."""
    indexed = members.withColumn("stray_block", explode(_all_block_ids("stray_blocks")))
    indexed = indexed.withColumns({"block": _block_id("blocks"), "indexed": lit(True)})
    probes = members.where("stray").withColumn(
        "block", explode(_all_block_ids("blocks"))
    )
    probes = probes.withColumns(
        {"stray_block": _block_id("stray_blocks"), "indexed": lit(False)}
    )
    return indexed.unionByName(probes).withColumn("searches", ~col("indexed"))


def _group_by_tile(tiles: DataFrame, records: DataFrame) -> GroupedData:
    tile_keys = ["leader", "block", "stray_block"]
    tiles = tiles.select(*tile_keys, "doc", "component", "stray", "indexed", "searches")
    return tiles.join(records.drop("prefix"), "doc").groupBy(*tile_keys)
