import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seasongap.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    longest_match_per_item,
    suffix_array,
)
from seasongap.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    alphanumeric_words,
    make_df,
    get_executed_plan,
    generate_words,
)
from tests.support import bag, read_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def maximal_matches(text: str, items: list[tuple], window: int) -> list[tuple]:
    """Find maximal matches by brute force over all word offsets in the text and each item."""
    words, matches = alphanumeric_words(text), set()
    for item_id, item_text in items:
        item_words = alphanumeric_words(item_text)
        for start, item_start in np.ndindex(len(words), len(item_words)):
            pairs = [*zip(words[start:], item_words[item_start:]), (0, 1)]
            length = next(i for i, (left, right) in enumerate(pairs) if left != right)
            extends_left = (
                start and item_start and words[start - 1] == item_words[item_start - 1]
            )
            if length >= min(window, len(item_words)) and not extends_left:
                matches.add((start, length, str(item_id), item_start))
    return sorted(matches)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=3, max_size=60))
def test_suffix_array_sorts_all_suffixes(words):
    terminated = [*words, 3]

    order = suffix_array(np.array(terminated))

    assert order.tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_matches_equal_brute_force_for_any_block_size(spark, block_bytes):
    rng = random.Random(1)
    texts = [" ".join(generate_words(rng, rng.randrange(40), 3)) for _ in range(40)] + [
        "w0 " * 30
    ]
    items = list(
        enumerate(
            " ".join(generate_words(rng, size, 3)) for size in (0, 2, 4, 5, 6, 20, 30)
        )
    )
    items.append((99, "W0, " * 12))

    matches_df = find_benchmark_matches(
        make_df(spark, texts), make_df(spark, items, ITEMS_SCHEMA), 5, block_bytes
    )

    rows = sorted(matches_df.collect())
    assert [row.matches for row in rows] == [
        maximal_matches(text, items, 5) for text in texts
    ]
    for row in rows:
        assert row.n_hit == len(
            {m.start + n for m in row.matches for n in range(m.length)}
        )


def test_sample_corpus_matches_exhaustive_ngram_lookup(spark, sample_dir, sample_rows):
    ngram_index = defaultdict(set)
    for item in read_rows(sample_dir, "benchmark"):
        words = alphanumeric_words(item["text"])
        for start in range(len(words) - 9):
            ngram_index[*words[start : start + 10]].add(str(item["item_id"]))
    expected = []
    for doc_id, text in sample_rows:
        words = alphanumeric_words(text)
        matches = {
            pos: ngram_index.get(tuple(words[pos : pos + 10]), ())
            for pos in range(len(words))
        }
        hit_positions = {
            pos + n for pos, item_ids in matches.items() if item_ids for n in range(10)
        }
        item_ids = sorted(set().union(*matches.values()))
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )

    result_df = benchmark_contamination(spark, sample_dir).drop("longest_match")

    assert bag(result_df.collect()) == bag(expected) and any(
        row[-1] for row in expected
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = make_df(spark, ["a b c", "d e f"]).coalesce(1)
    items_df = make_df(spark, ["b c d e"], ITEMS_SCHEMA)

    assert [
        row.n_hit for row in find_benchmark_matches(docs_df, items_df).collect()
    ] == [0, 0]


def test_long_repetition_is_fully_matched(spark):
    docs_df = make_df(spark, ["la " * 100_000 + "end"])
    items_df = make_df(spark, ["la " * 50], ITEMS_SCHEMA)

    counts_df = find_benchmark_matches(docs_df, items_df).select("n_words", "n_hit")

    assert counts_df.collect() == [(100_001, 100_000)]


def test_selects_longest_match_across_partitions(spark):
    docs_df = make_df(spark, ["x b c d", "y y a b c d e", "a b c d e"]).repartition(3)
    items_df = make_df(spark, [(7, "a b c d e f")], ITEMS_SCHEMA)

    longest_df = longest_match_per_item(
        find_benchmark_matches(docs_df, items_df, window=3)
    )

    assert bag(longest_df.collect()) == bag([("7", 5, 1, 2, 0)])


def test_edge_case_documents_and_benchmark_items(spark, odd_docs):
    rows = [(1, None), (2, "..."), (None, "SAME row"), (3, "no id"), (3, "no id")]
    items_df = make_df(spark, rows, ITEMS_SCHEMA)

    actual = find_benchmark_matches(odd_docs, items_df).collect()
    clean_df = drop_contaminated(odd_docs, items_df)

    assert bag(r[:2] for r in actual) == bag(
        (i, len(alphanumeric_words(t))) for i, t in EDGE_CASE_ROWS
    )
    hits = [(row.doc_id, *match) for row in actual for match in row.matches]
    assert bag(hits) == bag(
        [(6, 1, 2, None, 0), (6, 1, 2, None, 0), (None, 4, 2, "3", 0)]
    )
    expected_df = odd_docs.filter("NOT coalesce(text RLIKE 'same row|no id', false)")
    assert clean_df.columns == odd_docs.columns and bag(clean_df.collect()) == bag(
        expected_df.collect()
    )


def test_empty_tables(spark, odd_docs, no_docs):
    assert (
        find_benchmark_matches(no_docs, make_df(spark, ["a b"], ITEMS_SCHEMA)).collect()
        == []
    )
    assert drop_contaminated(odd_docs, make_df(spark, [], ITEMS_SCHEMA)).count() == len(
        EDGE_CASE_ROWS
    )
