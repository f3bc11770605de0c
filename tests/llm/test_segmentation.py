import math
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from seasongap.llm.piece_lattice import Vocabulary
from seasongap.llm.queries import (
    PIECE_MODEL,
    sampled_encodings,
    load_standard_vocabulary,
)
from seasongap.llm.segmentation import decode_pieces, sample_segmentations
from tests.llm.corpus import EDGE_CASE_ROWS, make_df
from tests.support import bag

TINY_PIECES = {
    b" ": 256,
    b"a": 257,
    b"b": 258,
    b"ab": 259,
    b" a": 260,
    b"ba": 261,
    b"aba": 262,
}
TINY_SCORES = np.array([-9.0] * 256 + [-1.0, -1.5, -1.2, -2.0, -1.7, -3.0, -2.5])
TINY_VOCABULARY = Vocabulary.of(TINY_PIECES, list(range(256)), TINY_SCORES)


def enumerate_segmentations(text: str) -> dict[tuple, float]:
    """Map every segmentation of the text into TINY_PIECES to its probability."""

    def segment(suffix: bytes) -> list[tuple]:
        prefixes = [
            (piece, n) for piece, n in TINY_PIECES.items() if suffix.startswith(piece)
        ]
        return [
            (n, *tail)
            for piece, n in prefixes
            for tail in segment(suffix[len(piece) :])
        ] or [()]

    weights = {
        ids: math.exp(TINY_SCORES[list(ids)].sum())
        for ids in segment(f" {text}".encode())
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


@pytest.fixture(scope="module")
def vocabulary():
    return load_standard_vocabulary()


@pytest.fixture(scope="module")
def many_draws(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("aba ab").alias("text")
    )
    return [
        row.samples
        for row in sample_segmentations(docs, TINY_VOCABULARY, k=3, alpha=1).collect()
    ]


def test_large_k_returns_every_segmentation_once(spark):
    expected = enumerate_segmentations("abab b aba")

    (row,) = sample_segmentations(
        make_df(spark, ["abab b aba"]), TINY_VOCABULARY, k=500, alpha=1
    ).collect()

    actual = {
        tuple(sample.ids): math.exp(sample.log_probability) for sample in row.samples
    }
    assert len(row.samples) == len(expected) > 50 and actual == pytest.approx(expected)
    assert {sample.log_inclusion for sample in row.samples} == {0}


def test_distribution_matches_sampling_without_replacement(many_draws):
    probabilities = enumerate_segmentations("aba ab")

    pair_counts = Counter(
        (tuple(first.ids), tuple(second.ids)) for first, second, _ in many_draws
    )

    for first, p in probabilities.items():
        for second, q in probabilities.items():
            expected = len(many_draws) * p * q / (1 - p) * (first != second)
            assert abs(pair_counts[first, second] - expected) <= 4.5 * math.sqrt(
                expected
            )


def test_inclusion_probabilities_give_unbiased_estimates(many_draws):
    estimates = Counter()
    for sample in (sample for samples in many_draws for sample in samples):
        weight = math.exp(sample.log_probability - sample.log_inclusion)
        estimates[*sample.ids] += weight / len(many_draws)

    assert dict(estimates) == pytest.approx(
        enumerate_segmentations("aba ab"), abs=0.005
    )


def test_sentencepiece_decodes_every_sample(spark, sample_dir, sample_rows):
    model = sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}"
    )

    rows = sampled_encodings(spark, sample_dir).toArrow().sort_by("doc_id").to_pylist()

    for row, (_, text) in zip(rows, sorted(sample_rows), strict=True):
        ids = [sample["ids"] for sample in row["samples"]]
        assert model.decode(ids) == [text] * len(ids) and len(
            set(map(tuple, ids))
        ) == len(ids)
        assert (len(ids) == 3 or len(text) < 5) and all(
            s["round_trip"] for s in row["samples"]
        )


def test_sampling_is_deterministic_per_row_key_and_seed(spark, vocabulary, sample_rows):
    docs = make_df(spark, [text[:200] for _, text in sample_rows[:30]] * 2)

    def collect_samples(df, seed: int = 0) -> list:
        encoded = sample_segmentations(df, vocabulary, seed=seed)
        return [row.samples for row in sorted(encoded.collect())]

    baseline = collect_samples(docs)
    assert (
        baseline
        == collect_samples(docs.repartition(7))
        != collect_samples(docs, seed=1)
    )
    assert baseline[:30] != baseline[30:]


@pytest.mark.parametrize("alpha", [0, 10])
def test_samples_are_distinct_at_extreme_alpha_values(spark, vocabulary, alpha):
    docs = make_df(spark, ["internationalization of the" + " " * 70 + "=" * 90] * 20)

    for row in sample_segmentations(docs, vocabulary, k=8, alpha=alpha).collect():
        assert (
            len({tuple(sample.ids) for sample in row.samples if sample.round_trip}) == 8
        )
        assert all(
            -math.inf < s.log_probability <= 0 >= s.log_inclusion for s in row.samples
        )


def test_edge_case_rows_round_trip(vocabulary, odd_docs):
    encoded = sample_segmentations(odd_docs, vocabulary, k=2)

    last_sample = F.element_at("samples", -1)
    decoded = encoded.select(
        "doc_id",
        decode_pieces(last_sample["ids"], vocabulary),
        last_sample["round_trip"],
    )

    assert bag(decoded.collect()) == bag(
        (doc_id, text or "", True) for doc_id, text in EDGE_CASE_ROWS
    )


def test_decoding_handles_nulls_control_ids_and_invalid_utf8(spark, vocabulary):
    df = spark.createDataFrame(
        [(None,), ([1, None, 2],), ([3 + 0xFF],)], "ids ARRAY<INT>"
    )

    decoded = [
        text for (text,) in df.select(decode_pieces("ids", vocabulary)).collect()
    ]

    assert decoded == [None, "", "�"]


def test_empty_table_and_all_null_texts(spark, no_docs):
    assert sample_segmentations(no_docs, TINY_VOCABULARY).collect() == []
    assert sample_segmentations(
        make_df(spark, [(1, None)]), TINY_VOCABULARY
    ).first() == (1, [([], 0, 0, True)])
