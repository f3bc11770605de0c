import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from seasongap.llm.language_model import build_corpus, score_texts, train_language_model
from seasongap.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    lower,
    spaced_words,
    with_conflicting_columns,
)


def get_context_byte_pairs(text: str | None, order: int) -> list[tuple[bytes, int]]:
    padded = b"\xfe" * order + lower(text).encode() + b"\xff"
    return [
        (padded[pos - order : pos], padded[pos]) for pos in range(order, len(padded))
    ]


def reference_ppm(train_texts: list[str], texts: list[str], order: int) -> list[float]:
    """Return each text's log10 probability under a dictionary-based, byte-level PPM model."""
    trie = defaultdict(Counter)
    for (context, symbol), count in Counter(
        pair for t in train_texts for pair in get_context_byte_pairs(t, order)
    ).items():
        for backoff in range(order + 1):
            trie[context[backoff:]][symbol] += count

    def compute_probability(context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for backoff in range(order + 1):
            counts = {
                s: n for s, n in trie[context[backoff:]].items() if s not in excluded
            }
            total = sum(counts.values()) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob *= len(counts) / total if counts else 1
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    counts_per_text = (Counter(get_context_byte_pairs(text, order)) for text in texts)
    return [
        sum(
            n * math.log10(compute_probability(*pair))
            for pair, n in pair_counts.items()
        )
        for pair_counts in counts_per_text
    ]


def test_escape_and_exclusion_match_hand_computed_probabilities(spark):
    corpus = build_corpus(
        make_df(spark, ["abab", "aa", "z"]), F.col("doc_id") > 0, order=1
    )

    rows = sorted(score_texts(corpus, train_language_model(corpus)).collect())

    # Only "b" follows "a" in training. Escaping excludes it from the root, leaving a: 2 and end: 1.
    assert 10 ** rows[1].score == pytest.approx(
        1 / 2 * (1 / 3 * 2 / 5) * (1 / 3 * 1 / 5)
    )
    assert 10 ** rows[2].score == pytest.approx((1 / 2 * 2 / 5 * 1 / 253) * (1 / 8))


def test_scores_match_reference_implementation(spark, tmp_path, sample_rows):
    rows = [
        *sample_rows[20:120],
        *EDGE_CASE_ROWS,
        *((n, "Ωμέγα ζ") for n in range(200, 203)),
    ]
    with_conflicting_columns(make_df(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    held_out = [i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows]
    train_texts = [
        text for (_, text), is_held_out in zip(rows, held_out) if not is_held_out
    ]
    counts = Counter(
        token for text in train_texts for token in [*spaced_words(lower(text)), None]
    )
    total_tokens, expected = counts.total(), []
    scores = reference_ppm(train_texts, [text for _, text in rows], order=4)
    for (doc_id, text), is_held_out, score in zip(rows, held_out, scores):
        token_counts = [counts[token] for token in [*spaced_words(lower(text)), None]]
        unigram_score = sum(
            math.log10((count + 1) / (total_tokens + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                is_held_out,
                len(token_counts),
                sum(map(bool, token_counts)),
                total_tokens,
                unigram_score,
                score,
            )
        )

    actual = language_model_scores(spark, str(tmp_path)).drop("bits_per_byte").collect()

    def sort_key(row: tuple) -> str:
        return str(row[:3])

    assert any(held_out)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


@pytest.mark.parametrize("order", [0, 6])
def test_trained_model_scores_unseen_corpus_across_blocks(spark, sample_rows, order):
    train_texts, texts = (
        [text[:300] for _, text in split]
        for split in (sample_rows[:40], sample_rows[40:70])
    )
    model = train_language_model(build_corpus(make_df(spark, train_texts), order=order))

    corpus = build_corpus(make_df(spark, texts), order=order, block_bytes=400)

    scores = [row.score for row in sorted(score_texts(corpus, model).collect())]
    assert scores == pytest.approx(reference_ppm(train_texts, texts, order))


def test_empty_tables(spark, no_docs):
    empty_corpus = build_corpus(no_docs)
    model = train_language_model(empty_corpus)

    (row,) = score_texts(build_corpus(make_df(spark, ["abc"])), model).collect()

    assert (row.n_known, row.word_score) == (
        0,
        0,
    ) and row.bits_per_byte == pytest.approx(8)
    assert score_texts(empty_corpus, model).collect() == []


def test_partition_size_is_bounded_by_block_size(spark):
    texts = [f"text number {n}" for n in range(2000)]
    corpus = build_corpus(make_df(spark, texts), order=1, block_bytes=1000)

    scored_df = score_texts(corpus, train_language_model(corpus))

    partition_sizes = [
        size for _, size in scored_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 100
