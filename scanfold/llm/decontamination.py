"""Detect test set contamination in training documents.

A test item is *contained* in a document if the document has a given fraction of the item's word shingles. Jaccard
similarity cannot measure this, because it tends to zero for long documents. However, an item's MinHash signature
(its smallest shingle hashes) is a random sample of its shingles, and a document's hashes up to the same value show
which of the sampled shingles it has.

As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size. Each partition has the signature length its
largest item requires, and a minimum hit count below which a document is pruned. The remaining candidates are then
verified against the document's actual shingles.

Boilerplate phrases are common in both test sets and documents, so a hash shared by many items is never joined to
each of them. It is assumed to be a hit, and is only looked up for items that could match on frequent hashes alone.
Items with the same frequent hashes share that lookup.
"""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from scanfold.functions.columns import let, evaluate_once
from scanfold.llm.frames import (
    nested_literal,
    wrap_with_key,
    normalized_words,
    record,
    row_key,
)
from scanfold.operators.bloom import bloom_left_join, maybe_among
from scanfold.operators.skew import skew_lookup_join
from scanfold.session import materialize

_PARTITION_RATIO = 1.25
# A hash that occurs in more items than this is treated as frequent (boilerplate).
_MOST_HOLDERS = 8
# A signature is long enough once a match's minimum hit count reaches this fraction of its mean hit count.
_SURE_SHARE = 0.6


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.5,
    width: int = 5,
    miss_rate: float = 1e-3,
) -> DataFrame:
    """Return both ids and the overlap for each document and each item (``item_id``, ``text``) it contains.

    ``containment`` is ``n_shared / n_item_shingles`` and is at least ``threshold``. A shingle is ``width``
    consecutive alphanumeric tokens, ignoring case and punctuation; shorter items must occur in full.
    ``miss_rate`` bounds the false negative rate for items right at the threshold. That rate drops with each
    additional shared shingle, and fully contained items are always found. Set it to 0 for an exhaustive search.

    Texts are never truncated. Null texts and texts without words never match, on either side. Ids may be null or
    duplicated: each document row is reported separately, while item rows are deduplicated. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    verified_df = _with_matches(docs, items, threshold, width, miss_rate).filter(
        col("candidates").isNotNull()
    )
    return verified_df.select("row.doc_id", inline("matches"))


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.5,
    width: int = 5,
    miss_rate: float = 1e-3,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, keeping all columns."""
    verified_df = _with_matches(docs, items, threshold, width, miss_rate)
    return verified_df.filter(
        col("candidates").isNull() | (F.size("matches") == 0)
    ).select("row.*")


def plan_size_partitions(
    max_shingles: int, threshold: float, miss_rate: float
) -> list[dict[str, int]]:
    """Plan the size partitions for items with up to ``max_shingles`` shingles.

    In each partition, ``most`` is the maximum item size and ``length`` is the signature length. A document that
    contains an item matches at least ``hits`` of its signature hashes, except with probability ``miss_rate``.
    """
    partitions, size, length = [], 0, 1
    while size < max_shingles:
        size = math.ceil(_PARTITION_RATIO * size) or 1
        n_shared = max(math.floor(Fraction(str(threshold)) * size), 1)
        while (
            hits := _min_expected_hits(size, n_shared, length, miss_rate)
        ) < _SURE_SHARE * length * n_shared / size:
            length = min(math.ceil(1.1 * length), size)
        partitions.append({"most": size, "length": length, "hits": hits})
    return partitions


def _min_expected_hits(size: int, n_shared: int, length: int, miss_rate: float) -> int:
    """Return the hypergeometric ``miss_rate`` quantile of the shared shingle count in a sample of ``length``."""

    def log_comb(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    def pmf(hits: int) -> float:
        return math.exp(
            log_comb(n_shared, hits)
            + log_comb(size - n_shared, length - hits)
            - log_comb(size, length)
        )

    min_hits = max(length - (size - n_shared), 0)
    cdf = (
        itertools.accumulate(map(pmf, range(min_hits, min(length, n_shared))))
        if miss_rate
        else ()
    )
    return min_hits + sum(1 for _ in itertools.takewhile(lambda p: p <= miss_rate, cdf))


def _with_matches(
    docs: DataFrame, items: DataFrame, threshold: float, width: int, miss_rate: float
) -> DataFrame:
    if not (0 < threshold <= 1 and 0 <= miss_rate < 1 and width >= 1):
        raise ValueError(
            "threshold must be in (0, 1], miss_rate in [0, 1) and width positive"
        )
    shingled_items = materialize(_shingle_items(items, threshold, width))
    probes = materialize(
        _build_probes(_build_item_signatures(shingled_items, threshold, miss_rate))
    )
    # Safe to collect: at most one row per shingle width, and almost always just one.
    max_hashes = dict(
        probes.groupBy("width").agg(F.max(array_max("hashes"))).collect()
    ) or {width: -(2**63)}
    hit_counts = (
        _meetings(_build_document_signatures(docs, max_hashes), probes)
        .groupBy("key", "probe", "hits")
        .count()
    )
    probe_items = probes.select("probe", "item_key").join(
        shingled_items.drop("hashes"), "item_key"
    )
    candidates = materialize(
        skew_lookup_join(
            materialize(hit_counts.filter(col("count") >= col("hits"))),
            materialize(probe_items),
            ["probe"],
            "key",
            "inner",
        )
        .groupBy("key")
        .agg(
            collect_set(struct("item_id", "words", "width", "needed")).alias(
                "candidates"
            )
        )
    )
    matches = let(
        normalized_words("row.text"),
        lambda words: _verified(words, col("candidates"), list(max_hashes)),
    )
    return bloom_left_join(wrap_with_key(docs), candidates, ["key"]).withColumn(
        "matches", matches
    )


def _shingle_items(items: DataFrame, threshold: float, width: int) -> DataFrame:
    """Return each item with its sorted shingle ``hashes`` and the number of shared shingles ``needed`` to match."""
    tokenized = (
        items.select("item_id", normalized_words("text").alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
    )
    hashed = tokenized.select(
        "*",
        xxhash64("item_id", "words").alias("item_key"),
        least(F.size("words"), lit(width)).alias("width"),
        evaluate_once(_word_hashes(col("words"))).alias("hashes"),
    )
    shingles = coalesce(
        *(
            when(col("width") == n, _shingle_hashes(col("hashes"), n))
            for n in range(1, width + 1)
        )
    )
    min_shared = ceil(F.size("hashes") * lit(threshold).cast("decimal(10, 9)")).cast(
        "int"
    )
    return hashed.withColumn(
        "hashes", evaluate_once(sort_array(array_distinct(shingles)))
    ).withColumn("needed", min_shared)


def _build_item_signatures(
    items: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    """Return one row per item and signature ``hash``, with the minimum ``hits`` for the item's size partition."""
    size = F.size("hashes")
    partition_plan = plan_size_partitions(
        items.agg(F.max(size)).first()[0] or 1, threshold, miss_rate
    )
    partitions = nested_literal(
        partition_plan, "array<struct<most: bigint, length: int, hits: int>>"
    )
    partitioned = items.withColumn(
        "partition", evaluate_once(F.filter(partitions, lambda p: p["most"] >= size)[0])
    )
    length = least("partition.length", size)
    hits = greatest(
        least("partition.hits", "needed"), col("needed") - (size - length)
    ).alias("hits")
    return partitioned.select(
        "item_key", "width", hits, explode(F.slice("hashes", 1, length)).alias("hash")
    )


def _build_probes(item_signatures: DataFrame) -> DataFrame:
    """Build probes: sets of ``hashes`` with the minimum ``hits`` a document needs to become a candidate for an item.

    Each item gets a probe for its rare hashes, and one for its frequent hashes if those alone could reach the
    minimum. Identical probes share a ``probe`` id.
    """
    frequent_hashes = materialize(
        item_signatures.groupBy("hash").count().filter(col("count") > _MOST_HOLDERS)
    )
    is_rare = col("count").isNull()
    by_item = skew_lookup_join(
        item_signatures, frequent_hashes, ["hash"], "item_key"
    ).groupBy("item_key", "width", "hits")
    by_item = by_item.agg(
        sort_array(collect_list(when(is_rare, col("hash")))).alias("own"),
        sort_array(collect_list(when(~is_rare, col("hash")))).alias("stock"),
    )
    rare_probe = record(
        hashes=col("own"), hits=greatest(col("hits") - F.size("stock"), lit(1))
    )
    frequent_probe = record(hashes=col("stock"), hits=col("hits"))
    probes = by_item.select(
        "item_key", "width", inline(array(rare_probe, frequent_probe))
    )
    return probes.filter(F.size("hashes") >= col("hits")).withColumn(
        "probe", xxhash64("hashes", "hits")
    )


def _build_document_signatures(
    docs: DataFrame, max_hashes: dict[int, int]
) -> DataFrame:
    """Return a (``key``, ``hash``) row per document shingle, up to the maximum probe hash for its width."""
    hashed = docs.select(
        row_key().alias("key"),
        evaluate_once(_word_hashes(normalized_words("text"))).alias("hashes"),
    )
    by_width = [
        record(
            reach=lit(max_hash).cast("bigint"),
            shingles=_shingle_hashes(col("hashes"), width),
        )
        for width, max_hash in max_hashes.items()
    ]
    shingles = hashed.select("key", inline(array(*by_width))).withColumn(
        "hash", explode("shingles")
    )
    return shingles.filter(col("hash") <= col("reach")).select("key", "hash")


def _meetings(signatures: DataFrame, probes: DataFrame) -> DataFrame:
    """Return one row per hash shared by a document and a probe. Other hashes are filtered out before the shuffle."""
    index = probes.select("probe", "hits", explode("hashes").alias("hash")).distinct()
    prefiltered = materialize(maybe_among(signatures, index, ["hash"]).distinct())
    return skew_lookup_join(prefiltered, index, ["hash"], "key", "inner")


def _word_hashes(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _shingle_starts(values: Column, width: Column | int) -> Column:
    """Return the elements that start a full-width shingle."""
    return F.slice(values, 1, greatest(F.size(values) - width + 1, lit(0)))


def _shingle_hashes(hashes: Column, width: int) -> Column:
    return transform(
        _shingle_starts(hashes, width),
        lambda first, pos: xxhash64(first, *(hashes[pos + i] for i in range(1, width))),
    )


def _shingles(words: Column, width: Column | int) -> Column:
    return transform(
        _shingle_starts(words, width),
        lambda _, pos: concat_ws(" ", F.slice(words, pos + 1, width)),
    )


def _verified(words: Column, candidates: Column, widths: list[int]) -> Column:
    """Verify candidates against a document's ``words`` and return the overlaps that meet the threshold."""

    def compute_overlap(item: Column, by_width: Column) -> Column:
        item_shingles = array_distinct(_shingles(item["words"], item["width"]))

        def build_match(n_shared: Column) -> Column:
            counts = {"n_shared": n_shared, "n_item_shingles": F.size(item_shingles)}
            match = record(
                item_id=item["item_id"],
                **counts,
                containment=n_shared / F.size(item_shingles),
            )
            return when(n_shared >= item["needed"], match)

        return let(
            F.size(array_intersect(by_width[item["width"]], item_shingles)), build_match
        )

    by_width = map_from_arrays(
        lit(widths), array(*(_shingles(words, width) for width in widths))
    )
    return let(
        by_width,
        lambda shingles: array_compact(
            transform(candidates, lambda item: compute_overlap(item, shingles))
        ),
    )
