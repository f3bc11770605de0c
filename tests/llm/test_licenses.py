import random

import pytest

from seasongap.llm.license_templates import TEMPLATES, Template
from seasongap.llm.licenses import scan_licenses
from seasongap.llm.queries import license_labels
from tests.llm.corpus import EDGE_CASE_ROWS, alphanumeric_words, make_df, generate_words
from tests.support import bag

LICENSE_FAMILIES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

GPL_HEADER = """# Frobnicate is free software; you can redistribute it and/or modify it under the
# terms of the GNU General Public License as published by the Free Software Foundation, Inc.;
# either version {} of the License, or (at your choice) any later version."""


def get_license_labels(spark, texts: list[str]) -> list[set[str]]:
    rows = sorted(scan_licenses(make_df(spark, texts).coalesce(1)).collect())
    return [{match.label for match in row.matches} for row in rows]


def brute_force_best_score(text: str, template: Template) -> float:
    """Return the template's best match score by checking every offset, without an index."""
    words = dict(enumerate(text.split()))
    template_words = template.text.split()

    def matches_near(phrase: list[str], expected_pos: int) -> bool:
        positions = range(
            expected_pos - template.slack, expected_pos + template.slack + 1
        )
        return any(
            [words.get(pos + n) for n in range(len(phrase))] == phrase
            for pos in positions
        )

    phrases = [phrase.split() for phrase in template.key_phrases]
    scores = [
        sum(
            matches_near([word], start + pos) for pos, word in enumerate(template_words)
        )
        / len(template_words)
        for start in range(-20, len(words) + 20)
        if all(
            matches_near(phrase, start + template_words.index(phrase[0]))
            for phrase in phrases
        )
    ]
    return max((score for score in scores if score >= template.coverage), default=0)


def test_indexed_scan_matches_brute_force(spark):
    rng = random.Random(4)
    templates = [
        Template("exact", "w1 w1 w2"),
        Template(
            "keyed", "w0 w1 w2 w3 w4 w5 w0 w0", ("w2 w3",), coverage=0.75, slack=2
        ),
        Template("loose", "w5 w4 w3 w2 w1 w0 w1 w2 w3 w4", coverage=0.8, slack=1),
    ]
    texts = [" ".join(generate_words(rng, rng.randrange(30), 6)) for _ in range(400)]

    rows = sorted(scan_licenses(make_df(spark, texts), templates).collect())

    for template in templates:
        scores = [
            [m.score for m in row.matches if m.label == template.label] for row in rows
        ]
        best_scores = [max(doc_scores, default=0) for doc_scores in scores]
        assert best_scores == [
            brute_force_best_score(text, template) for text in texts
        ] and any(best_scores)


def test_every_template_matches_its_own_text(spark):
    actual = get_license_labels(
        spark, [f"Some words first. {template.text} More." for template in TEMPLATES]
    )

    assert all(template.label in labels for template, labels in zip(TEMPLATES, actual))


def test_key_phrases_distinguish_modified_notices(spark):
    texts = [*map(GPL_HEADER.format, (2, 3, 9)), "CC BY-NC 4.0", "mit", "license"]

    assert get_license_labels(spark, texts) == [
        {"gpl", "gpl-2.0"},
        {"gpl", "gpl-3.0"},
        {"gpl"},
        {"cc-by-nc-4.0"},
        set(),
        set(),
    ]


def test_license_families_match_naive_phrase_search(spark, tmp_path, sample_rows):
    rows = [
        *sample_rows,
        *EDGE_CASE_ROWS,
        (-1, "x " * 50_000 + "MIT-license, Apache\nLICENSE " * 3000),
    ]
    make_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        words = alphanumeric_words(text)
        labels_by_pos = {
            pos: label
            for phrase, label in LICENSE_FAMILIES.items()
            for pos in range(len(words))
            if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
        }
        bounds = min(labels_by_pos, default=None), max(labels_by_pos, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(labels_by_pos),
                *bounds,
                ",".join(sorted({*labels_by_pos.values()})),
            )
        )

    actual = license_labels(spark, str(tmp_path)).collect()

    assert bag(row[:6] for row in actual) == bag(expected)
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_edge_case_and_empty_tables(odd_docs, no_docs):
    assert [row.matches for row in scan_licenses(odd_docs).collect()] == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert scan_licenses(no_docs).collect() == []


@pytest.mark.parametrize(
    "template", [Template("x", "one"), Template("x", "a b c", ("c a",))]
)
def test_rejects_invalid_templates(no_docs, template):
    with pytest.raises(ValueError, match="a template of x"):
        scan_licenses(no_docs, [template])
