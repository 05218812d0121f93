"""Exact Jaccard similarity join and near-duplicate clustering over word shingles, using a partition-based filter.

Implements Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015);
see ``segments`` for the partitioning scheme. By the pigeonhole principle, a set that may differ from a match in
``H`` shingles needs ``H + 1`` probe steps: looking up a segment in the inverted index is one step, and also looking
up its one-deletion neighbourhood is another. A step's cost is the number of candidates it generates, and each set
uses its cheapest steps.

When only the groups (connected components) are needed, candidates from a set's own component cost nothing. The join
then runs in three passes, each on the texts that the previous pass could not resolve at zero cost:

1. Find the segments shared by distinct texts. Most texts have ``H + 1`` unique segments, and so have no match.
2. Verify each remaining text against its leader, a central text with which it shares segments. This connects a
   near-duplicate cluster of any size without enumerating its pairs.
3. Index the texts that still share enough segments with other components, along with their deletion neighbourhoods,
   select their probe steps by cost, and verify every candidate, one pair of blocks at a time.

When all similar pairs are needed, the second pass is skipped and each text is its own component.
Hashes are only used to generate candidates. Every match is verified against the actual words.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from panelwright.llm import parcels
from panelwright.llm.components import connected_components
from panelwright.llm.frames import (
    broadcast_if_small,
    unused_column_name,
    aggregate_by_key,
    stage,
    text_bytes,
    make_text_udf,
    total_text_bytes,
    with_struct_fields,
    with_lookup,
)
from panelwright.llm.segment_tasks import (
    ENTRIES,
    LINKS,
    SCORED_LINKS,
    SEGMENT,
    SHARED,
    SegmentTasks,
)
from panelwright.llm.segments import SegmentationScheme, hashed_shingles
from panelwright.llm.sharding import with_prefix_sums
from panelwright.storage.workspace import new_scratch_path, scratch_scope

VERIFY_BLOCK_BYTES = 1 << 19
BYTES_PER_WORD = 6
VOTING_KEYS = 8


class SimilarityJoin(NamedTuple):
    pairs: DataFrame
    members: DataFrame


def similarity_join(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> SimilarityJoin:
    """Return all similar pairs underlying ``similarity_groups``, collapsing exact duplicates to one representative.

    ``pairs`` has one row per similar pair of distinct texts: ``left_id`` and ``right_id`` (smaller id first),
    ``left_digest``, ``right_digest`` and ``jaccard``. ``members`` is the input plus ``text_digest``,
    ``representative_id`` (the smallest id with the same text) and ``n_links`` (the number of other rows it matches).

    The cost scales with the number of pairs, so it is quadratic in the size of a near-duplicate cluster. Computing
    only the groups avoids this.

    A text that is null or has no words has no digest and no matches, and is its own representative. Duplicate rows
    match each other. When ids are null or not unique, the digests distinguish the texts; a null id sorts first in a
    pair.
    """
    spark = documents.sparkSession
    tasks = SegmentTasks(shingle_words, SegmentationScheme(similarity))
    pairs_path = new_scratch_path(spark, "pairs")
    texts_path = new_scratch_path(spark, "texts")
    with scratch_scope(spark):
        text_counts = stage(
            _count_exact_duplicates(documents).filter("key IS NOT NULL")
        )
        edges = stage(_find_similar_pairs(documents, text_counts, tasks), pairs_path)
        neighbours = edges.select("left.key", "right.rows").union(
            edges.select("right.key", "left.rows")
        )
        match_counts = text_counts.join(
            neighbours.groupBy("key").agg(F.sum("rows").alias("reached")), "key", "left"
        )
        n_links = (F.col("rows") - 1 + F.zeroifnull("reached")).alias("n_links")
        lookup = broadcast_if_small(
            stage(
                match_counts.select("key", "id", n_links).filter("n_links > 0"),
                texts_path,
            )
        )

    def build_result(match: Column) -> Column:
        representative = F.when(match.isNull(), F.col("doc_id")).otherwise(match["id"])
        return F.struct(
            representative.alias("representative_id"),
            F.zeroifnull(match["n_links"]).alias("n_links"),
        )

    pairs = edges.select("left.id", "right.id", "left.key", "right.key", "jaccard")
    members = with_lookup(
        documents.withColumn("text_digest", _text_digest()),
        F.col("text_digest"),
        lookup,
        build_result,
    )
    return SimilarityJoin(
        pairs.toDF("left_id", "right_id", "left_digest", "right_digest", "jaccard"),
        members,
    )


def similarity_groups(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the document's connected component.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``similarity``. A shingle is
    ``shingle_words`` consecutive words, split on ASCII whitespace, with A to Z lower-cased; a text with fewer
    words is a single shingle.

    A text that is null or has no words has no shingles and no matches. Duplicate rows get identical results, and rows
    that share only their id are evaluated independently. A row with a null id matches like any other but cannot supply
    the ``component_id``, which is null if every id in the component is null.
    """
    count_shingles = make_text_udf(
        lambda texts: [list(map(len, hashed_shingles(texts, shingle_words)))],
        "n_shingles long",
    )
    groups = _find_group_representatives(
        documents, SegmentTasks(shingle_words, SegmentationScheme(similarity))
    )
    digest_col = unused_column_name(documents)
    with_counts = with_struct_fields(documents, count_shingles("text")).withColumn(
        digest_col, _text_digest()
    )

    def build_result(group: Column) -> Column:
        return F.struct(
            F.when(group.isNull(), F.col("doc_id"))
            .otherwise(group["first_id"])
            .alias("component_id")
        )

    return with_lookup(with_counts, F.col(digest_col), groups, build_result).drop(
        digest_col
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each of the ``similarity_groups``.

    Texts without words are never treated as near duplicates. Rows with the same id and text are always deduplicated.
    """
    groups = _find_group_representatives(
        documents, SegmentTasks(shingle_words, SegmentationScheme(similarity))
    )
    rows = documents.select(
        F.struct("*").alias("row"), "doc_id", "text", _text_digest().alias("key")
    )
    is_representative = (rows["key"] == groups["first_key"]) & rows[
        "doc_id"
    ].eqNullSafe(groups["first_id"])
    retained_dfs = [
        rows.filter(_has_words()).join(groups, "key", "left_anti"),
        rows.join(groups, is_representative, "left_semi").dropDuplicates(["key"]),
        rows.filter(~_has_words()).dropDuplicates(["doc_id", "text"]),
    ]
    return reduce(DataFrame.union, (df.select("row.*") for df in retained_dfs))


def _has_words() -> Column:
    return F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))


def _text_digest() -> Column:
    """Return the SHA-256 digest of the text, or null if it has no words."""
    return F.when(_has_words(), F.unhex(F.sha2("text", 256)))


def _count_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the row count (``rows``) and smallest ``id`` for each text digest (``key``)."""
    digests = documents.select(_text_digest().alias("key"), "doc_id")
    return digests.groupBy("key").agg(
        F.min("doc_id").alias("id"), F.count("key").alias("rows")
    )


def _find_group_representatives(documents: DataFrame, tasks: SegmentTasks) -> DataFrame:
    """Map each text digest (``key``) in a multi-row group to the id and digest of the group's representative."""
    spark = documents.sparkSession
    result_path = new_scratch_path(spark, "groups")
    with scratch_scope(spark):
        components = _find_text_components(documents, tasks)
        grouped = stage(
            _count_exact_duplicates(documents)
            .join(components, "key", "left")
            .filter("rows > 1 OR component IS NOT NULL")
        )
        sort_key = F.struct(F.col("id").isNull().alias("is_nameless"), "id", "key")
        representatives = aggregate_by_key(
            grouped.filter("component IS NOT NULL"),
            "component",
            F.min(sort_key).alias("first"),
        )
        exact_duplicates = grouped.filter("component IS NULL").select(
            "key", sort_key.alias("first")
        )
        assignments = (
            grouped.join(representatives, "component")
            .select("key", "first")
            .union(exact_duplicates)
        )
        groups = assignments.select(
            "key",
            F.col("first.id").alias("first_id"),
            F.col("first.key").alias("first_key"),
        )
        return broadcast_if_small(stage(groups, result_path))


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _spans_multiple_components() -> Column:
    return (F.col("least") != F.col("component")) | (
        F.col("greatest") != F.col("component")
    )


def _component_range() -> list[Column]:
    return [F.min("component").alias("least"), F.max("component").alias("greatest")]


def _find_text_components(documents: DataFrame, tasks: SegmentTasks) -> DataFrame:
    """Return the digest (``key``) and ``component`` of every text that may be similar to a different text."""
    shared_segments = stage(_find_shared_segments(documents, tasks))
    texts = stage(
        _assign_node_ids(
            documents, broadcast_if_small(stage(_select_leaders(shared_segments)))
        )
    )
    leader_edges = stage(_links_to_leaders(texts, tasks))
    components = broadcast_if_small(connected_components(leader_edges))

    unresolved = stage(
        _find_unresolved_texts(shared_segments, _with_components(texts, components))
    )
    if not unresolved.isEmpty():
        edges = leader_edges.union(
            _build_candidate_tiles(unresolved, tasks).applyInArrow(
                lambda tile: tasks.verify_tile(tile), LINKS
            )
        )
        components = broadcast_if_small(connected_components(edges))
    return _with_components(texts, components).select("key", "component")


def _find_similar_pairs(
    documents: DataFrame, text_counts: DataFrame, tasks: SegmentTasks
) -> DataFrame:
    """Return each similar pair of distinct texts as two ``text_counts`` rows, smaller first, plus ``jaccard``."""
    shared_segments = stage(_find_shared_segments(documents, tasks))
    texts = stage(
        _assign_node_ids(
            documents, broadcast_if_small(stage(_select_leaders(shared_segments)))
        )
    )
    unresolved = stage(
        _find_unresolved_texts(
            shared_segments, texts.withColumn("component", F.col("node"))
        )
    )
    edges = _build_candidate_tiles(unresolved, tasks).applyInArrow(
        lambda tile: tasks.score_tile(tile), SCORED_LINKS
    )

    nodes = stage(
        texts.join(text_counts, "key").select(
            "node", F.struct("id", "key", "rows").alias("copies")
        )
    )
    pairs = edges.join(nodes.toDF("left", "one"), "left").join(
        nodes.toDF("right", "other"), "right"
    )
    return pairs.select(
        F.least("one", "other").alias("left"),
        F.greatest("one", "other").alias("right"),
        "jaccard",
    )


def _find_shared_segments(documents: DataFrame, tasks: SegmentTasks) -> DataFrame:
    """Return the segment keys shared with other texts, per text and band, where there are enough for a match."""
    estimated_keys = (
        total_text_bytes(documents) / BYTES_PER_WORD * tasks.universe.keys_per_shingle
    )
    num_buckets = parcels.bucket_count(
        documents.sparkSession, estimated_keys * SEGMENT.itemsize
    )
    texts = documents.select(F.xxhash64("text").alias("text_hash"), "text")
    packed = texts.mapInArrow(
        lambda batches: tasks.pack_segments(batches, num_buckets), parcels.PARCELS
    )
    shared = stage(
        parcels.shuffle_by_bucket(packed).mapInArrow(tasks.shared_segments, SHARED)
    )
    per_band = shared.repartition("text_hash").groupBy(
        "text_hash", "segments", "must_agree"
    )
    return per_band.agg(F.collect_set("key").alias("keys")).filter(
        F.size("keys") >= F.col("must_agree")
    )


def _select_leaders(shared_segments: DataFrame) -> DataFrame:
    """Select a leader for each text, with each of its keys voting for the most central text that has that key.

    A text can be its own leader only if no other text gets multiple votes. Centrality is the fraction of a text's
    segments that are shared, which is high for the original of many edited copies. The leader is only a heuristic
    first candidate, so a few keys per text are enough.
    """
    centrality = F.struct(
        (F.size("keys") / F.col("segments")).alias("share"), "text_hash"
    )
    voting_key = F.explode(F.slice(F.sort_array("keys"), 1, VOTING_KEYS))
    text_keys = shared_segments.select(
        "text_hash", centrality.alias("centrality"), voting_key.alias("key")
    )
    key_leaders = aggregate_by_key(
        text_keys, "key", F.max("centrality")["text_hash"].alias("leader")
    )
    votes = (
        text_keys.join(key_leaders, "key")
        .repartition("text_hash")
        .groupBy("text_hash", "leader")
        .count()
    )
    sort_key = F.struct(
        F.expr("leader != text_hash AND count > 1").alias("is_partner"),
        "count",
        "leader",
    )
    return votes.groupBy("text_hash").agg(F.max(sort_key)["leader"].alias("leader"))


def _assign_node_ids(documents: DataFrame, leaders: DataFrame) -> DataFrame:
    texts = documents.select(F.xxhash64("text").alias("text_hash"), "text").join(
        leaders, "text_hash"
    )
    distinct_texts = texts.withColumn("key", _text_digest()).dropDuplicates(["key"])
    return distinct_texts.withColumns(
        {"node": F.monotonically_increasing_id(), "bytes": text_bytes()}
    )


def _links_to_leaders(texts: DataFrame, tasks: SegmentTasks) -> DataFrame:
    followers = texts.select("node", "leader", "text").toDF(
        "left", "leader", "left_text"
    )
    leaders = texts.select("node", "text_hash", "text").toDF(
        "right", "leader", "right_text"
    )
    return (
        followers.join(leaders, "leader")
        .filter("left != right")
        .mapInArrow(tasks.verify_pairs, LINKS)
    )


def _find_unresolved_texts(shared_segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the texts that share enough segments with other components to match, each assigned to a ``block``."""
    nodes = texts.select("text_hash", "node", "component", "leader", "bytes")
    node_keys = (
        shared_segments.join(nodes, "text_hash")
        .withColumn("key", F.explode("keys"))
        .drop("keys")
    )
    cross_component_keys = aggregate_by_key(
        node_keys, "key", *_component_range()
    ).filter("least != greatest")
    per_band = (
        node_keys.join(cross_component_keys, "key")
        .groupBy("node", "leader", "bytes", "segments", "must_agree")
        .count()
    )
    unresolved_nodes = stage(
        per_band.filter("count >= must_agree")
        .select("node", "leader", "bytes")
        .distinct()
    )
    return texts.join(_blocks(unresolved_nodes, nodes), "node").select(
        "node", "component", "block", "text"
    )


def _blocks(unresolved_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign texts to blocks of bounded size, co-locating each cluster so that it spans few blocks and tiles.

    A cluster is a connected component of the text-to-leader edges, whether or not they passed verification.
    """
    leaders = nodes.select(
        F.col("text_hash").alias("leader"), F.col("node").alias("right")
    )
    clusters = connected_components(
        unresolved_nodes.withColumnRenamed("node", "left").join(leaders, "leader")
    )
    node_sizes = _with_components(
        unresolved_nodes, broadcast_if_small(clusters)
    ).withColumnRenamed("bytes", "size")
    block = F.floor(F.col("reached") / VERIFY_BLOCK_BYTES).alias("block")
    return with_prefix_sums(node_sizes, "component", "leader", "node").select(
        "node", block
    )


def _build_candidate_tiles(unresolved: DataFrame, tasks: SegmentTasks) -> GroupedData:
    """Group all cross-component match candidates by tile, a (probe block, index block) pair."""
    entries = stage(unresolved.mapInArrow(tasks.index_entries, ENTRIES))
    index = entries.filter("is_home").select("node", "component", "block", "list")
    probes = stage(_select_cheapest_probes(entries, index))
    index = stage(
        index.join(broadcast_if_small(probes.select("list")), "list", "left_semi")
    )

    probe_side = _find_cross_group_postings(probes, index).withColumns(
        {"tile": F.array("block", "other"), "asks": F.lit(True)}
    )
    index_side = _find_cross_group_postings(index, probes).withColumns(
        {"tile": F.array("other", "block"), "asks": F.lit(False)}
    )
    return (
        probe_side.union(index_side)
        .join(unresolved.select("node", "text"), "node")
        .groupBy("tile")
    )


def _select_cheapest_probes(entries: DataFrame, index: DataFrame) -> DataFrame:
    """Return the posting lists each text must probe after pruning up to ``spare_steps`` of its most expensive steps.

    Steps that hit no other component have zero cost and need no row. A segment's second step can only rule out a
    match in combination with its first. It is therefore costed at least as high as the first and pruned before it,
    or together with it if the second step has zero cost.
    """
    list_stats = aggregate_by_key(
        index, "list", F.count("*").alias("length"), *_component_range()
    )
    exact_probes = entries.filter("is_whole").withColumn("step", F.lit(1))
    deletion_probes = entries.withColumns(
        {"list": F.bitwise_not("list"), "step": F.lit(2)}
    )
    probes = (
        exact_probes.union(deletion_probes)
        .join(list_stats, "list")
        .filter(_spans_multiple_components())
        .repartition("node")
    )

    steps = probes.groupBy(
        "node", "component", "block", "band", "spare_steps", "segment", "step"
    ).agg(F.sum("length").alias("cost"), F.collect_list("list").alias("lists"))
    segment_window = Window.partitionBy("node", "band", "segment").orderBy("step")
    steps_lost = F.lead("step", default=3).over(segment_window) - F.col("step")
    steps = steps.withColumns(
        {"cost": F.max("cost").over(segment_window), "given_up": steps_lost}
    )
    cost_desc_window = Window.partitionBy("node", "band").orderBy(
        F.desc("cost"), F.desc("step"), "segment"
    )
    selected_steps = steps.withColumn(
        "dropped", F.sum("given_up").over(cost_desc_window)
    ).filter("dropped > spare_steps")
    return selected_steps.select(
        "node", "component", "block", F.explode("lists").alias("list")
    )


def _find_cross_group_postings(side: DataFrame, other_side: DataFrame) -> DataFrame:
    """Return the posting lists each text in ``side`` shares with other components, per ``other_side`` block."""
    block_ranges = other_side.groupBy("list", F.col("block").alias("other")).agg(
        *_component_range()
    )
    matches = side.join(block_ranges, "list").filter(_spans_multiple_components())
    return matches.groupBy("node", "component", "block", "other").agg(
        F.collect_set("list").alias("lists")
    )
