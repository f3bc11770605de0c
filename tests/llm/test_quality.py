import random
import re
from collections import Counter

from seasongap.llm.quality import (
    CURRENT_POLICY,
    MINIMAL_POLICY,
    RULES,
    Policy,
    ablate_rules,
    apply_policy,
    build_quality_metrics,
    mask,
)
from seasongap.llm.queries import quality_rule_ablation, quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    generate_words,
    spaced_words,
    with_conflicting_columns,
)
from tests.support import bag, read_rows


def measured(text: str | None) -> tuple:
    text, words = text or "", spaced_words(text)
    lines = [line for line in text.split("\n") if spaced_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        *(
            len(re.findall(pattern, text))
            for pattern in ("[#*$%&|<>]", "[A-Z]", "[0-9]", "!")
        ),
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        sum(word == next_word for word, next_word in zip(words, words[1:])),
        max(Counter(words).values(), default=0),
    )


def test_quality_metrics_match_python_reference(spark, sample_rows):
    rng = random.Random(2)
    random_rows = [
        (n, "".join(rng.choices("ab \n\r#é", k=rng.randrange(25)))) for n in range(300)
    ]
    rows = [*EDGE_CASE_ROWS, *random_rows, *sample_rows]

    metrics_df = build_quality_metrics(
        with_conflicting_columns(make_df(spark, rows))
    ).drop("failures")

    assert bag(metrics_df.collect()) == bag(
        (doc_id, *measured(text)) for doc_id, text in rows
    )


def test_policies_apply_to_stored_metrics(spark, tmp_path):
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    words = [
        word.translate(digits_to_letters)
        for word in generate_words(random.Random(3), 80)
    ]
    expected_by_text = {
        " ".join(words): ("", True, True),
        " ".join(words[:49]): ("too_short", False, False),
        " ".join(words[:30] * 2): ("repeated_phrases", False, False),
        " ".join(words).upper(): ("shouting", True, False),
        "# ".join(words): ("symbols", True, False),
        "! ".join(words): ("exclaiming", True, True),
        "2024! ".join(words): ("mostly_digits,exclaiming", True, False),
    }
    build_quality_metrics(
        make_df(spark, list(expected_by_text)), str(tmp_path / "ledger")
    )

    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))
    minimal, current = (
        sorted(apply_policy(metrics_df, p).collect())
        for p in (MINIMAL_POLICY, CURRENT_POLICY)
    )

    assert [(a.failed_rules, a.kept, b.kept) for a, b in zip(minimal, current)] == list(
        expected_by_text.values()
    )
    assert (minimal[0].policy_version, current[0].policy_version) == (1, 2)


def test_ablation_counts_rejections_attributable_to_each_rule(spark):
    policy = Policy(
        9, ("too_short", "symbols"), ("exclaiming", "mostly_digits"), tolerance=1
    )
    failed_rules = [
        [],
        ["symbols"],
        ["symbols"],
        ["symbols", "too_short"],
        ["shouting"],
        policy.minor,
    ]
    metrics_df = spark.createDataFrame(
        [(mask(rules), 10) for rules in failed_rules], "failures LONG, n_words LONG"
    )

    result = {
        rule: tuple(counts)
        for rule, *counts in ablate_rules(metrics_df, policy).collect()
    }

    assert result == dict.fromkeys(RULES, (0, 0, 0)) | {
        "symbols": (3, 2, 20),
        "too_short": (1, 0, 0),
        "shouting": (1, 0, 0),
        "exclaiming": (1, 1, 10),
        "mostly_digits": (1, 1, 10),
    }


def test_verdicts_match_quality_labels(spark, sample_dir):
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()
    }

    for row in verdicts.values():
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    labelled = [
        (verdicts[row["doc_id"]], row["quality"])
        for row in read_rows(sample_dir, "labels")
    ]
    high_quality_kept = [
        row.kept for row, quality in labelled if quality and not row.base_failed
    ]
    low_quality_kept = [row.kept for row, quality in labelled if not quality]
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.05 * len(low_quality_kept)
    failure_counts = {
        row.rule: row.n_failed
        for row in quality_rule_ablation(spark, sample_dir).collect()
    }
    assert failure_counts["too_short"] == sum(
        row.n_words < 50 for row in verdicts.values()
    )


def test_empty_table(no_docs):
    metrics_df = build_quality_metrics(no_docs)

    assert (
        apply_policy(metrics_df).collect() == ablate_rules(metrics_df).collect() == []
    )
