"""Training corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize documents.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last return the retained rows with every input column, regardless of column names. Every stage
accepts null and empty text, null and duplicate IDs, and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasongap.folders import IterationCheckpoint
from seasongap.llm.decontamination import drop_contaminated
from seasongap.llm.jaccard_join import drop_near_duplicates
from seasongap.llm.pii import redact_personal_data, train_detector
from seasongap.llm.pii_examples import generate_examples
from seasongap.llm.queries import load_standard_vocabulary
from seasongap.llm.segmentation import sample_segmentations
from seasongap.llm.toxicity import drop_toxic, train_toxicity
from seasongap.sources.tables import Tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier and drop the documents it flags. No-op without labels."""
    tables = Tables(spark, sf_dir)
    return drop_toxic(
        docs, train_toxicity(tables.read("documents"), tables.read("labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group. Identical rows and blank texts count as duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark table. No-op if the benchmark is empty."""
    return drop_contaminated(docs, Tables(spark, sf_dir).read("benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Nulls are preserved."""
    redacted_df = redact_personal_data(docs, train_detector(generate_examples(spark)))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id`` and sampled tokenizations. Null or empty text has no tokens."""
    return sample_segmentations(docs, load_standard_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each stage's output is checkpointed to shared storage as Parquet and read back by the next, so
    losing an executor only reruns tasks from the current stage.
    """
    docs = Tables(spark, sf_dir).read("documents")
    checkpoint = IterationCheckpoint(spark)
    for _, stage in STAGES:
        docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs
