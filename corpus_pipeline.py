"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
but the last return the ``documents`` columns and ignore any others. Empty input produces empty
output. Other edge cases are documented on each stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwash.llm import (
    drop_near_duplicates,
    drop_repeated_lines,
    fit_quality,
    keep_good,
)
from wordwash.llm.queries import (
    build_packing_manifest,
    read,
    read_documents,
    build_training_mixture,
)
from wordwash.operators.execution import materialize, temporary_tables

OUTPUT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null or empty text or fail a classifier trained on ``labels``."""
    docs = docs.select(OUTPUT_COLUMNS)
    return keep_good(docs, fit_quality(docs, read(spark, sf_dir, "labels")))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank.

    Rows with a null ID or text pass through unchanged. Duplicate rows receive the same edits.
    """
    is_changed = F.col("lines_removed") > 0
    return (
        drop_repeated_lines(docs.select(OUTPUT_COLUMNS))
        .filter(~is_changed | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        )
        .select(OUTPUT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the lowest ID in each group of exact or near duplicates.

    Rows with a null ID or no words are not grouped and are always kept.
    """
    return drop_near_duplicates(docs.select(OUTPUT_COLUMNS), width=5, similarity=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture. A document appears once for each epoch that uses it.

    A null language or source is treated as its own category. Duplicate rows are sampled together.
    """
    return build_training_mixture(docs.select(OUTPUT_COLUMNS)).select(OUTPUT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences. Null text produces only the EOS token."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate results to Parquet between stages."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as write_temp_table:
        for _, stage in upstream_stages:
            docs = write_temp_table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
