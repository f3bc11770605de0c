import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from seasongap.llm.chosen_path import ChosenPath
from seasongap.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from seasongap.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    lower,
    generate_words,
    spaced_words,
    with_conflicting_columns,
)
from tests.support import bag


def shingles(text: str | None) -> set[tuple]:
    words = spaced_words(lower(text))
    return {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))}


def brute_force_pairs(rows: list[tuple]) -> list[tuple]:
    """Cluster rows by computing Jaccard similarity for every pair that shares a shingle."""
    shingle_sets = [shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, row_shingles in enumerate(shingle_sets):
        for shingle in row_shingles:
            inverted_index[shingle].append(i)
    neighbors = []
    clusters = [{i} for i in range(len(rows))]
    for i, row_shingles in enumerate(shingle_sets):
        overlaps = Counter(
            j for shingle in row_shingles for j in inverted_index[shingle] if j != i
        )
        neighbors.append(
            [
                j
                for j, n in overlaps.items()
                if 5 * n >= 4 * (len(row_shingles) + len(shingle_sets[j]) - n)
            ]
        )
        merged = clusters[i].union(*(clusters[j] for j in neighbors[i]))
        for member in merged:
            clusters[member] = merged
    cluster_ids = [
        min({rows[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            cluster_ids,
            map(len, clusters),
            map(len, neighbors),
        )
    )


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"x{rng.random()}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_rows):
    rows = near_duplicate_classes(spark, sample_dir).collect()

    assert bag(rows) == bag(brute_force_pairs(sample_rows)) and any(
        row.n_links for row in rows
    )


def test_dense_clusters_chains_and_edge_cases_match_brute_force(spark):
    rng = random.Random(7)
    original = generate_words(rng, 150)
    chain_words = generate_words(rng, 900)
    boilerplate = generate_words(rng, 60)
    dense_cluster = [
        replace_random_words(rng, original, rng.randrange(4)) for _ in range(150)
    ]
    chain = [chain_words[pos : pos + 200] for pos in range(0, 700, 14)]
    boilerplate_docs = [boilerplate + generate_words(rng, 30) for _ in range(100)]
    texts = [" ".join(words) for words in dense_cluster + chain + boilerplate_docs]
    rows = [*enumerate(texts, start=100), (None, texts[0].upper()), *EDGE_CASE_ROWS]

    docs_df = with_conflicting_columns(make_df(spark, rows))
    clusters_df = cluster_near_duplicates(docs_df, ChosenPath(bucket_limit=12))

    assert bag(clusters_df.collect()) == bag(brute_force_pairs(rows))


def test_pairs_at_similarity_threshold_meet_target_recall(spark):
    rng = random.Random(8)
    originals = [generate_words(rng, 54, 10**9) for _ in range(1500)]
    # Keeping 40 of 50 shingles gives a Jaccard similarity of exactly 0.8; 39 falls just below it.
    truncated = [words[:44] for words in originals[:1000]] + [
        words[:43] for words in originals[1000:]
    ]
    docs_df = make_df(spark, [" ".join(words) for words in originals + truncated])

    matched_df = cluster_near_duplicates(docs_df, ChosenPath(recall=0.9)).filter(
        "doc_id < 1500 AND n_links > 0"
    )

    matched_ids = [row.doc_id for row in matched_df.collect()]
    assert len(matched_ids) >= 900 and max(matched_ids) < 1000


def test_required_runs_increase_with_depth_and_target_recall():
    search = ChosenPath(recall=0.99)

    assert (
        search.runs_needed(3)
        < search.runs_needed(9)
        < ChosenPath(recall=0.999).runs_needed(9)
    )
    assert search.expected_recall(search.runs_needed(9) - 1, 9) < 0.99


def test_large_cluster_has_exact_link_counts(spark):
    text = F.concat_ws(
        " ", F.lit(" ".join(generate_words(random.Random(9), 40))), F.col("id") % 4000
    )
    docs_df = spark.range(12_000).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )

    clusters_df = (
        cluster_near_duplicates(docs_df)
        .groupBy("class_id", "class_size", "n_links")
        .count()
    )

    assert clusters_df.collect() == [(0, 12_000, 11_999, 12_000)]


def test_deduplication_keeps_one_row_per_cluster(spark):
    words = generate_words(random.Random(10), 100)
    near_duplicates = [
        (31, " ".join(words)),
        (30, " ".join(words[2:])),
        (30, " ".join(words[2:])),
    ]
    docs_df = with_conflicting_columns(
        make_df(
            spark, [*EDGE_CASE_ROWS, *near_duplicates, (None, near_duplicates[0][1])]
        )
    )

    deduplicated_df = drop_near_duplicates(docs_df)

    blank_duplicates = [(2, ""), (3, " \n\t\r\n "), (None, None)]
    expected_df = with_conflicting_columns(
        make_df(
            spark, [*set(EDGE_CASE_ROWS) - set(blank_duplicates), near_duplicates[1]]
        )
    )
    assert deduplicated_df.columns == docs_df.columns and bag(
        deduplicated_df.collect()
    ) == bag(expected_df.collect())


def test_empty_table(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_rejects_unattainable_recall():
    with pytest.raises(ValueError, match="recall"):
        ChosenPath(recall=1)
