import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seasongap.folders import materialize
from seasongap.llm.queries import load_standard_vocabulary
from seasongap.llm.segmentation import decode_pieces
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import bag

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def write_tables(spark, output_dir, documents=(), labels=(), benchmark=()) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in documents
    ]
    tables = {
        "documents": with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA)),
        "labels": make_df(spark, labels, "doc_id BIGINT, toxic INT"),
        "benchmark": make_df(spark, benchmark, "item_id BIGINT, text STRING"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def texts() -> dict:
    """Return synthetic texts by document ID, with "blorp" as a placeholder for toxic content."""
    rng = random.Random(11)
    texts = {
        n: " ".join(generate_words(rng, 80) + ["blorp"] * 3 * (n < 20))
        for n in range(100)
    }
    texts[100] = texts[50] + " again"
    texts[101] = " ".join(generate_words(rng, 30_000)) + " write to jo@example.org"
    return texts | {102: None, 103: "", None: "a text without an id"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts) -> str:
    labels = [(n, int(n < 20)) for n in range(5, 90)]
    benchmark = [" ".join(texts[60].split()[30:42]), None]
    documents = [*texts.items(), (70, texts[70])]
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), documents, labels, benchmark
    )


def test_each_stage_cleans_documents_and_preserves_schema(spark, folder, texts):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, folder))
        assert output_df.dtypes == docs_df.dtypes
        dropped_df = docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_ids_by_stage.append(
            sorted(doc_id for (doc_id,) in dropped_df.collect())
        )
        docs_df = output_df

    assert dropped_ids_by_stage == [list(range(20)), [70, 100, 103], [60], []]
    row = docs_df.filter("doc_id = 101").first()
    assert row.text == texts[101].replace("jo@example.org", "[EMAIL]")
    assert row.n_chars == len(row.text)
    assert all(row[name] == f"my {name}" for name in CONFLICTING_COLUMN_NAMES)


def test_tokens_decode_to_cleaned_documents(spark, folder, texts):
    encoded_df = corpus_pipeline.run(spark, folder)

    token_ids = F.col("samples")[0]["ids"]
    decoded = encoded_df.select(
        "doc_id", decode_pieces(token_ids, load_standard_vocabulary())
    ).collect()

    expected_ids = texts.keys() - {*range(20), 60, 100, 103}
    assert bag(decoded) == bag(
        (doc_id, (texts[doc_id] or "").replace("jo@example.org", "[EMAIL]"))
        for doc_id in expected_ids
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).collect() == []
