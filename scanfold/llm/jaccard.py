"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Identical texts are deduplicated into one shingle *set*. Sets are split into segments (``segments``), and those that
share too few segments to have a match are pruned (``screening``). The rest index each segment's subset and its
one-deletion neighbourhood, then probe the cheapest posting lists the pigeonhole principle allows (``candidates``).
All candidate pairs come from these probes and are verified by intersecting the two full sets. Shingles are stored
as 64-bit hashes.

Grouping can skip pairs within an already connected component, so each set is first compared only with the heads of
its posting lists. Lists that still span several groups are then scanned in growing batches, with groups merged
between passes, until a final pass scans them in full. A million near duplicates therefore cost a few million
comparisons rather than half a trillion.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    log2,
    map_from_entries,
    min_by,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from scanfold.functions.columns import evaluate_once, total
from scanfold.llm.candidates import (
    find_candidate_pairs,
    find_head_pairs,
    estimate_mean_list_length,
    join_posting_lists,
    build_posting_lists,
    prune_sets,
)
from scanfold.llm.frames import wrap_with_key, row_key
from scanfold.llm.screening import prefilter_texts
from scanfold.llm.segments import SegmentScheme
from scanfold.llm.set_blocks import assign_node_ids, encode_rank, shingle_texts
from scanfold.operators.bloom import bloom_left_join, maybe_among
from scanfold.operators.linking import connected_components
from scanfold.operators.skew import skew_lookup_join, with_group_aggregates
from scanfold.session import materialize, materialize_and_clean_up, small_batches

# Initial number of entries a probe scans in a long posting list, and the growth factor for each later pass.
_REACH = 64


class _Corpus(NamedTuple):
    """Materialized tables: each row's ``digest``, each digest's ``size``, and the nodes and sets of unpruned texts."""

    copies: DataFrame
    sizes: DataFrame
    nodes: DataFrame
    sets: DataFrame


def find_similar_groups(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Texts are split on ASCII whitespace and only A to Z are lowercased. A document's set holds the distinct
    ``width``-word shingles of its full text, or a single shingle of all its words if it has fewer. Two documents
    are linked if the Jaccard similarity of their sets is greater than or equal to ``threshold``.

    Null texts and texts without words have an empty set and are never linked. Rows are compared by text only, so
    duplicate rows link to each other and are all returned. ``component_id`` is null only if every id in the group
    is null. Other columns are ignored, and an empty input gives an empty result.
    """
    members = _assign_groups(docs, threshold, width)
    return members.select(
        "key.doc_id", "n_shingles", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from ``find_similar_groups``, with all its columns.

    On a tie, exactly one row is kept. Rows without words never match another row, so they are all kept.
    """
    duplicates = _assign_groups(docs, threshold, width).filter(col("n_rows") > 1)
    keep_flags = materialize(
        duplicates.select("key", (col("key") == col("first")).alias("stays")).distinct()
    )
    flagged = bloom_left_join(wrap_with_key(docs), keep_flags, ["key"])
    row_hash = xxhash64(col("row").cast("string"))
    representatives = (
        flagged.filter("stays").groupBy("key").agg(min_by("row", row_hash).alias("row"))
    )
    return (
        flagged.filter(col("stays").isNull())
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``similarity`` for all distinct texts that ``find_similar_groups`` links.

    Exact duplicates are represented by their smallest id. A large group of near duplicates yields very many pairs.
    """

    @small_batches(docs.sparkSession)
    def build() -> DataFrame:
        scheme = _build_scheme(threshold, width)
        corpus = _prefilter_corpus(docs, scheme)
        edges = _verified(
            find_candidate_pairs(corpus.sets, scheme), corpus.sets, scheme
        )
        ids = (
            corpus.copies.groupBy("digest")
            .agg(F.min("key.doc_id").alias("id"))
            .join(corpus.nodes, "digest")
        )
        ids = materialize(ids.select("node", "id"))
        edges = skew_lookup_join(edges, ids.toDF("one", "one_id"), ["one"], "other")
        sorted_ids = sort_array(array("one_id", "other_id"))
        edges_with_ids = skew_lookup_join(
            edges, ids.toDF("other", "other_id"), ["other"], "one"
        )
        return edges_with_ids.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "similarity"
        )

    return materialize_and_clean_up(build)


def _build_scheme(threshold: float, width: int) -> SegmentScheme:
    if not (0 < threshold <= 1 and width >= 1):
        raise ValueError("threshold must be in (0, 1] and width positive")
    return SegmentScheme(Fraction(threshold).limit_denominator(10**6), width)


def _text_digest() -> Column:
    return unhex(substring(sha2(coalesce("text", lit("")), 256), 1, 32))


def _assign_groups(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with its group's ``first`` key and row count ``n_rows``."""

    @small_batches(docs.sparkSession)
    def build() -> DataFrame:
        scheme = _build_scheme(threshold, width)
        corpus = _prefilter_corpus(docs, scheme)
        sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
        texts = corpus.copies.groupBy("digest").agg(
            F.min(sort_key).alias("senior"), count("*").alias("n_copies")
        )
        components = _with_leaders(
            corpus.nodes, _find_connected_components(corpus, scheme)
        ).select("digest", "leader")
        labelled = materialize(
            texts.join(corpus.sizes, "digest").join(components, "digest", "left")
        )
        groups = with_group_aggregates(
            labelled,
            ["leader"],
            "digest",
            first=F.min("senior"),
            n_rows=F.sum("n_copies"),
        )
        is_empty = col("size") == 0
        return skew_lookup_join(corpus.copies, groups, ["digest"], "key").select(
            "key",
            col("size").alias("n_shingles"),
            when(is_empty, col("key"))
            .otherwise(coalesce("first", "senior")["key"])
            .alias("first"),
            when(is_empty, 1).otherwise(coalesce("n_rows", "n_copies")).alias("n_rows"),
        )

    return materialize_and_clean_up(build)


def _prefilter_corpus(docs: DataFrame, scheme: SegmentScheme) -> _Corpus:
    metadata_cols = (
        row_key().alias("key"),
        _text_digest().alias("digest"),
        octet_length("text").alias("n_bytes"),
    )
    copies = materialize(docs.select(*metadata_cols))
    texts = docs.select(evaluate_once(_text_digest()).alias("digest"), "text")
    prefiltered = materialize(
        prefilter_texts(texts, scheme, copies.agg(total("n_bytes")).first()[0])
    )
    nodes = materialize(assign_node_ids(prefiltered.filter("is_open")))
    candidate_texts = (
        maybe_among(texts, nodes, ["digest"])
        .dropDuplicates(["digest"])
        .join(nodes, "digest")
    )
    return _Corpus(
        copies,
        prefiltered.select("digest", "size"),
        nodes,
        materialize(shingle_texts(candidate_texts, scheme.width)),
    )


def _find_connected_components(corpus: _Corpus, scheme: SegmentScheme) -> DataFrame:
    """Map each non-root node (``member``) to the root node of its component (``leader``).

    A set with many edges into a component finds one of them early, so the rest are never enumerated. The final
    pass scans the full posting lists, so no edge between components is missed.
    """
    sets, scan_limit = corpus.sets, _REACH
    components = connected_components(
        _verified(find_head_pairs(sets, scheme), sets, scheme).select("one", "other")
    )
    while scan_limit:
        sets = prune_sets(_rank_by_group_size(sets, corpus.nodes, components), scheme)
        posting_lists = build_posting_lists(sets, scheme)
        scan_limit = (
            scan_limit
            if estimate_mean_list_length(posting_lists) > scan_limit
            else None
        )
        edges = _verified(
            join_posting_lists(posting_lists, sets, scheme, scan_limit),
            corpus.sets,
            scheme,
        )
        components = connected_components(
            components.union(edges.select("one", "other"))
        )
        scan_limit = scan_limit and scan_limit * _REACH
    return components


def _rank_by_group_size(
    sets: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Add a ``rank`` to each set. Large groups rank high because only the lower-ranked group probes for the other."""
    groups = with_group_aggregates(
        _with_leaders(nodes, components), ["leader"], "node", n_sets=count("*")
    )
    rank_entry = struct("node", encode_rank(log2("n_sets"), col("leader")))
    # Join on block to keep each block's sets co-located.
    ranks = materialize(
        groups.groupBy("block").agg(
            map_from_entries(collect_list(rank_entry)).alias("ranks")
        )
    )
    return (
        sets.join(ranks, "block")
        .withColumn("rank", col("ranks")[col("node")])
        .drop("ranks")
    )


def _with_leaders(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components.withColumnRenamed("member", "node"), "node", "left")
    return joined.withColumn("leader", coalesce("leader", "node"))


def _verified(pairs: DataFrame, sets: DataFrame, scheme: SegmentScheme) -> DataFrame:
    """Return the node pairs (``one``, ``other``) that meet the threshold, with their exact ``similarity``."""
    distinct_pairs = materialize(
        pairs.select(sort_array(array("node", "partner")).alias("pair")).distinct()
    )
    endpoints = distinct_pairs.select("pair", explode("pair").alias("node"))
    with_shingles = skew_lookup_join(
        endpoints, sets.select("node", "shingles"), ["node"], "pair", "inner"
    )
    pair_sets = with_shingles.groupBy("pair").agg(
        collect_list("shingles").alias("sets")
    )
    (left, right), n_common = (col("sets")[i] for i in (0, 1)), col("n_common")
    overlaps = pair_sets.select(
        col("pair")[0].alias("one"),
        col("pair")[1].alias("other"),
        (size(left).cast("bigint") + size(right)).alias("both_sizes"),
        evaluate_once(size(array_intersect(left, right)).cast("bigint")).alias(
            "n_common"
        ),
    )
    (numerator, denominator), n_union = (
        scheme.threshold.as_integer_ratio(),
        col("both_sizes") - n_common,
    )
    edges = overlaps.filter(n_common * denominator >= n_union * numerator)
    return materialize(
        edges.select("one", "other", (n_common / n_union).alias("similarity"))
    )
