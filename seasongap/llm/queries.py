"""Queries that run each operator on a full table in a data directory, with default parameters."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasongap.folders import ScratchFolder
from seasongap.llm import language_model, quality, warc
from seasongap.llm.decontamination import find_benchmark_matches
from seasongap.llm.jaccard_join import cluster_near_duplicates
from seasongap.llm.license_templates import FAMILY_NAMES, TEMPLATES
from seasongap.llm.licenses import scan_licenses
from seasongap.llm.piece_lattice import Vocabulary
from seasongap.llm.pii import find_personal_data, train_detector
from seasongap.llm.pii_candidates import STRICT_GENERATORS
from seasongap.llm.pii_examples import generate_examples
from seasongap.llm.segmentation import sample_segmentations
from seasongap.llm.toxicity import score_toxicity, train_toxicity
from seasongap.sources.tables import Tables

PIECE_MODEL = "piece_bpe_32k.model"


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that defines the expected result of the named query."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the SentencePiece model from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled documents, then score toxicity by category and classify every document."""
    tables = Tables(spark, data_dir)
    docs_df = tables.read("documents")
    return score_toxicity(docs_df, train_toxicity(docs_df, tables.read("labels")))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates and its linked-document count."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strict-format matches."""
    pii_df = find_personal_data(
        _read_documents(spark, data_dir), train_detector(generate_examples(spark))
    )
    strict_spans = F.filter("spans", lambda span: span["certain"])

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    def count_strict_spans(kind: str) -> Column:
        return F.size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return pii_df.select(
        "doc_id",
        *(
            count_strict_spans(generator.kind).alias(f"n_{generator.kind}")
            for generator in STRICT_GENERATORS
        ),
        F.sha2(serialize_spans(strict_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def sampled_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample distinct segmentations of each document, each with a round-trip decoding check."""
    docs_df = _read_documents(spark, data_dir)
    parallelism = spark.sparkContext.defaultParallelism
    # Sampling costs far more than the scan, so input with few partitions is worth repartitioning.
    if docs_df.rdd.getNumPartitions() < parallelism:
        docs_df = docs_df.repartition(parallelism)
    return sample_segmentations(docs_df, load_standard_vocabulary(tokenizer_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics and results under the minimal and current policies."""
    evaluated_df = quality.apply_policy(
        quality.build_quality_metrics(_read_documents(spark, data_dir))
    )
    return evaluated_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.MINIMAL_POLICY.keeps(F.col("failures"))).alias("base_failed"),
        *("kept", "policy_version", "failures", "failed_rules"),
    )


def quality_rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's failures and the extra documents the current policy accepts without it."""
    return quality.ablate_rules(
        quality.build_quality_metrics(_read_documents(spark, data_dir))
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to ``folder`` (default: scratch), then read and index them."""
    folder = folder or ScratchFolder(spark).path
    warc.write_archives(
        warc.build_page_records(Tables(spark, data_dir).read("pages")), folder
    )
    return warc.build_page_index(warc.read_archives(spark, folder))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    corpus = language_model.build_corpus(_read_documents(spark, data_dir), held_out)
    model = language_model.train_language_model(corpus)
    return language_model.score_texts(corpus, model).select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        F.col("word_score").alias("base_score"),
        *("score", "bits_per_byte"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family mentions, their positions and all detected licenses."""
    family_template_ids = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    family_matches = F.filter(
        "matches", lambda match: match["template"].isin(family_template_ids)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("bigint").alias("n_base"),
        F.array_min(family_matches["start"]).alias("first_word"),
        F.array_max(family_matches["start"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.zeroifnull(F.array_max("matches.score")).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's verbatim overlap with the benchmark and the items it matches."""
    tables = Tables(spark, data_dir)
    item_ids = F.sort_array(F.array_distinct(F.array_compact("matches.item_id")))
    return find_benchmark_matches(
        tables.read("documents"), tables.read("benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.zeroifnull(F.array_max("matches.length")).alias("longest_match"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("documents")
