"""Cluster and deduplicate documents with a Jaccard similarity join on word shingles.

Exact duplicates are collapsed into one set first. Chosen Path search then groups candidates into
neighborhoods (connected components of the candidate graph), and each link is verified by an exact
shingle comparison. Links are counted in the task that finds them and only a spanning forest is
kept, so the full table of pairs is never materialized.

Large neighborhoods are compared one block pair at a time, and a text is sent only to blocks it
shares a bucket with. Comparisons within the core of a dense bucket are skipped: Jaccard distance is
a metric, so texts within half the maximum distance of one pivot are all linked to each other.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasongap.folders import ScratchFolder, materialize, scratch_scope
from seasongap.functions.masks import bit_mask
from seasongap.llm.arrays import make_list_array, make_struct_array
from seasongap.llm.chosen_path import (
    Buckets,
    ChosenPath,
    build_candidate_edges,
    build_buckets,
)
from seasongap.llm.columns import string_or_empty, unique_column_name
from seasongap.llm.shingles import SIGNATURE_SIZE, Shingles, least_connected
from seasongap.llm.texts import Texts, apply_text_udf
from seasongap.operators.graphs import connected_components
from seasongap.operators.joins import join_skewed

SHINGLE_WORDS = 5

# A block holds about ``bucket_limit`` texts, or fewer if they reach this many shingles.
BLOCK_SHINGLES = 250_000

# Maximum size of the broadcast Bloom filter, in 64-bit words.
BLOOM_FILTER_WORDS = 1 << 20


def cluster_near_duplicates(
    docs: DataFrame, search: ChosenPath = ChosenPath(), width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each row of ``docs``.

    Two rows are linked if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``search.threshold``. There are no false positives. A cluster is a connected component,
    and its ``class_id`` is its minimum ``doc_id``. ``n_links`` counts a row's links to other rows.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text of fewer than ``width`` words
    forms a single shingle, so null, empty and blank texts are duplicates of each other. Repeated
    rows also count as duplicates. IDs only label the clusters and may be repeated or null. Empty
    input produces empty output, and other columns are ignored.
    """
    return _cluster_documents(docs, search, width).select(
        "doc_id", "class_id", "class_size", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, search: ChosenPath = ChosenPath(), width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep exactly one row per cluster found by :func:`cluster_near_duplicates`.

    The row with the lowest ID is returned unchanged.
    """
    duplicates = _cluster_documents(docs, search, width).filter("class_size > 1")
    key_name = unique_column_name(docs, "row_key")
    # Include the ID in the join key so that heavily duplicated texts do not cause skew.
    key = F.struct("doc_id", "text_key").alias(key_name)
    keyed_docs = docs.withColumn(key_name, F.struct("doc_id", _text_key()))
    candidates, non_candidates = _split_by_bloom_filter(
        keyed_docs, duplicates.select(key)
    )
    false_positives = candidates.join(
        duplicates.select(key).distinct(), key_name, "left_anti"
    )
    representatives = candidates.join(
        duplicates.filter("represents").select(key).distinct(), key_name, "left_semi"
    )
    return (
        non_candidates.unionByName(false_positives)
        .unionByName(representatives.dropDuplicates([key_name]))
        .drop(key_name)
    )


def _split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``keys`` and definite non-matches, without a shuffle.

    This keeps most texts out of the exact join's shuffle. The Bloom filter has a fixed size, so its
    false positive rate rises with many millions of keys, but it has no false negatives.
    """
    (key_name,) = keys.columns
    digest = F.xxhash64(key_name)
    word = F.pmod(F.shiftright(digest, 18), F.lit(BLOOM_FILTER_WORDS))
    mask1, mask2, mask3 = (
        bit_mask(F.shiftright(digest, shift)) for shift in (0, 6, 12)
    )
    bits = mask1.bitwiseOR(mask2).bitwiseOR(mask3)
    bloom = materialize(
        keys.groupBy(word.alias("word")).agg(F.bit_or(bits).alias("bits"))
    )
    may_match = (bloom["word"] == word) & (bloom["bits"].bitwiseAND(bits) == bits)
    return tuple(
        df.join(F.broadcast(bloom), may_match, how)
        for how in ("left_semi", "left_anti")
    )


def _text_key() -> Column:
    return F.unhex(F.substring(F.sha2(string_or_empty("text"), 256), 1, 32)).alias(
        "text_key"
    )


def _cluster_documents(docs: DataFrame, search: ChosenPath, width: int) -> DataFrame:
    result_folder = ScratchFolder(docs.sparkSession)
    with scratch_scope():
        keyed_docs = docs.select(
            "doc_id", _text_key(), string_or_empty("text").alias("text")
        )
        sketch = apply_text_udf(
            partial(_compute_signatures, width=width),
            "shingles BIGINT, signature ARRAY<SMALLINT>",
        )
        sketches = materialize(
            keyed_docs.select("doc_id", "text_key", sketch.alias("sketch"))
        )
        sets = materialize(_deduplicate_texts(sketches))
        buckets = build_buckets(sets, search)
        members = _build_neighborhoods(
            build_candidate_edges(buckets, sets, search), sets, keyed_docs
        )
        if buckets.has_crowds:
            members = _mark_cores(members, buckets, search.threshold, width)
        links = materialize(_find_links(members, buckets, search, width))

        clustered = join_skewed(
            sketches.drop("sketch"), _build_clusters(sets, links), "text_key"
        )
        is_representative = F.struct("doc_id", "text_key") == F.col("first").dropFields(
            "no_id"
        )
        labels = {"class_id": F.col("first.doc_id"), "represents": is_representative}
        return result_folder.store(clustered.withColumns(labels).drop("first"))


def _compute_signatures(texts: Texts, width: int) -> pa.Array:
    shingles = Shingles.of(texts, width)
    signature = make_list_array(
        shingles.signatures().ravel(), SIGNATURE_SIZE * np.arange(texts.size + 1)
    )
    return make_struct_array(shingles=np.diff(shingles.bounds), signature=signature)


def _deduplicate_texts(sketches: DataFrame) -> DataFrame:
    """Return a row per distinct text with a ``node`` ID, ``copies`` and the minimum ``doc_id``."""
    deduplicated = sketches.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("sketch").alias("sketch"),
    )
    node = F.monotonically_increasing_id().alias("node")
    return deduplicated.select(node, "text_key", "doc_id", "copies", "sketch.*")


def _build_neighborhoods(
    edges: DataFrame, sets: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return each set that has a candidate, with its text and its neighborhood's ``root``."""
    components = connected_components(edges)
    nodes = components.union(components.select("root", "root").distinct())
    key = F.struct("doc_id", "text_key").alias("key")
    candidates = sets.join(nodes, "node").select(
        key, "node", "root", "text_key", "copies", "shingles"
    )
    candidates = materialize(candidates)
    texts, _ = _split_by_bloom_filter(
        docs.select(key, "text"), candidates.select("key")
    )
    members = texts.join(candidates, "key").dropDuplicates(["key"])
    return materialize(members.drop("key").withColumn("core", F.lit(False)))


def _mark_cores(
    members: DataFrame, buckets: Buckets, threshold: float, width: int
) -> DataFrame:
    """Flag members within half the maximum Jaccard distance of their pivot as ``core``.

    A neighborhood's pivot is its most representative text: the one in the most dense buckets.
    """

    def compute_similarity(texts: pa.Array, pivots: pa.Array) -> pa.Array:
        values = np.zeros(len(texts))
        for row in np.flatnonzero(pivots.is_valid()):
            pair = Texts.of(
                pa.concat_arrays([texts[row : row + 1], pivots[row : row + 1]])
            )
            values[row] = (
                Shingles.of(pair, width).similarities(slice(1), slice(1, 2)).item()
            )
        return pa.array(values)

    dense_members = members.join(
        buckets.members.filter("is_crowd").groupBy("node").count(), "node"
    )
    pivots = dense_members.groupBy("root").agg(
        F.max_by("text", F.struct("count", "text_key")).alias("pivot")
    )
    is_core = (
        F.arrow_udf(compute_similarity, "double")("text", "pivot") > (1 + threshold) / 2
    )
    flagged = join_skewed(members, pivots, "root", "left").withColumn("core", is_core)
    return materialize(flagged.drop("pivot"))


def _find_links(
    members: DataFrame, buckets: Buckets, search: ChosenPath, width: int
) -> DataFrame:
    """Return partial ``links`` counts per ``node``, each with a connected node ``tied_to``."""
    group_stats = members.groupBy("root", "core").agg(
        F.ceil(
            F.greatest(
                F.count("*") / search.bucket_limit, F.sum("shingles") / BLOCK_SHINGLES
            )
        ).alias("blocks"),
        F.sum("copies").alias("all_copies"),
        F.min("node").alias("tied_to"),
    )
    # Core blocks get negative IDs.
    block = F.pmod(F.xxhash64("text_key"), "blocks") - F.col("core").cast(
        "int"
    ) * F.col("blocks")
    with_stats = join_skewed(members.drop("text"), group_stats, ["root", "core"])
    node_blocks = materialize(with_stats.withColumn("block", block))
    core_links = node_blocks.filter("core").select(
        "node", F.col("all_copies") - F.col("copies"), "tied_to"
    )

    block_pair = F.least("block", "partner").alias("left"), F.greatest(
        "block", "partner"
    ).alias("right")
    verified_links = (
        members.select("node", "root", "copies", "text")
        .join(_assign_block_pairs(node_blocks, buckets), "node")
        .withColumn("partner", F.explode("partners"))
        .select("root", *block_pair, "block", "node", "copies", "text")
        .groupBy("root", "left", "right")
        .applyInArrow(
            lambda table: _compare_blocks(table, search.threshold, width),
            "node BIGINT, links BIGINT, tied_to BIGINT",
        )
    )
    return verified_links.union(core_links)


def _assign_block_pairs(node_blocks: DataFrame, buckets: Buckets) -> DataFrame:
    """Return each node's ``block`` and the blocks in its neighborhood to compare it with."""
    members = buckets.members.join(
        node_blocks.select("node", "root", "core", "block"), "node"
    )
    # Pair non-core blocks with all bucket members, and core blocks with non-core members only.
    target_core = F.explode(F.array(F.lit(False), ~F.col("core"))).alias("core")
    join_keys = ["path", "root", "core"]
    bucket_blocks = members.select("path", "root", "block", target_core).groupBy(
        join_keys
    )
    return (
        join_skewed(
            members, bucket_blocks.agg(F.collect_set("block").alias("met")), join_keys
        )
        .groupBy("node", "block")
        .agg(F.array_distinct(F.flatten(F.collect_set("met"))).alias("partners"))
    )


def _compare_blocks(table: pa.Table, threshold: float, width: int) -> pa.Table:
    """Compare all pairs of texts across two blocks, or within a single block."""
    table = table.sort_by("block")
    nodes, copies, blocks = (
        table[name].to_numpy() for name in ("node", "copies", "block")
    )
    left = slice(0, np.searchsorted(blocks, table["left"][0].as_py(), "right"))
    right = slice(np.searchsorted(blocks, table["right"][0].as_py()), len(table))
    similarities = Shingles.of(Texts.of(table["text"]), width).similarities(left, right)
    src, dst = np.nonzero(np.triu(similarities >= threshold, 1 - right.start))
    dst += right.start
    link_counts = np.bincount(
        np.append(src, dst), copies[np.append(dst, src)], len(table)
    )
    roots = nodes[least_connected(len(table), src, dst)]
    return pa.table(
        {"node": nodes, "links": link_counts.astype(np.int64), "tied_to": roots}
    )


def _build_clusters(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links``, ``class_size`` and the representative ``first`` for each ``text_key``."""
    endpoints = F.greatest("node", "tied_to").alias("high"), F.least(
        "node", "tied_to"
    ).alias("low")
    labelled = (
        sets.join(connected_components(links.select(*endpoints)), "node", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .withColumn("n_links", F.col("copies") - 1 + F.zeroifnull("links"))
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    labelled = materialize(
        labelled.select("root", "text_key", "n_links", "copies", sort_key.alias("row"))
    )
    clusters = labelled.groupBy("root").agg(
        F.min("row").alias("first"), F.sum("copies").alias("class_size")
    )
    return join_skewed(labelled, clusters, "root").select(
        "text_key", "n_links", "class_size", "first"
    )
