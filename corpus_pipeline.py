"""Pipeline that turns raw documents into packed training sequences using the ``modelwatch.llm`` operators.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, regardless of column names or nulls. Text is never truncated, and an empty input
produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.llm.exact_dedup import drop_exact_duplicates
from modelwatch.llm.jaccard_join import drop_near_duplicates
from modelwatch.llm.jobs import build_packing_layout, read_input, train_tagger
from modelwatch.llm.secret_scan import mask_secrets
from modelwatch.llm.toxicity import REJECTION_THRESHOLD
from modelwatch.runtime import materialize, scratch_tables


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a tagger trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return docs.filter(
        train_tagger(spark, sf_dir).tag("text").score < REJECTION_THRESHOLD
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8). Texts without words match each other."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` where the text changed. All rows and nulls are preserved."""
    masked_df = docs.select(
        F.struct("*").alias("row"), mask_secrets("text").alias("masked")
    )
    redacted_row = F.col("row").withField("text", F.col("masked"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length("masked").cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.col("masked") != F.col("row.text"), redacted_row).otherwise(
        F.col("row")
    )
    return masked_df.select(output_row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, one output row per segment. Null or empty text is one token."""
    return build_packing_layout(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to the shared directory."""
    docs = read_input(spark, sf_dir)
    with scratch_tables(spark) as store:
        for _, stage in STAGES[:-1]:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
