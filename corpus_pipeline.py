"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. A stage
processes the full output of the previous one. All stages but the last only filter rows and preserve every column,
including extra columns of any name. Text is never truncated, null text is treated as empty, and every stage accepts
an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskprep.llm.byte_bpe import ByteBpe
from riskprep.llm.corpus import deduplicate_by_id, read_table, staged, exclude_ids
from riskprep.llm.decontamination import find_benchmark_matches
from riskprep.llm.exact_dedup import mark_exact_duplicates
from riskprep.llm.jaccard_join import cluster_near_duplicates
from riskprep.llm.packing import pack_sequences
from riskprep.llm.queries import fit_and_grade_quality
from riskprep.runtime import ensure_parallelism


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on ``labels`` rates as low quality, such as those with no words.

    Each row is scored independently, including duplicates and rows with a null id. If there are no labels, all rows
    are kept.
    """
    input_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return fit_and_grade_quality(input_df, sf_dir).filter("kept").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id.

    This and later stages also drop rows with a null id and deduplicate by id, keeping the row whose text sorts last.
    """
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs, mark_exact_duplicates(docs, keep="largest").filter("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (Jaccard threshold of 0.8 on five-word shingles)."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs, cluster_near_duplicates(docs, count_links=False).filter("NOT kept")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of the five-word shingles of any ``benchmark`` item."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence of at most 2,048 tokens."""
    return pack_sequences(docs, ByteBpe.load())


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written as Parquet to the shared directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, ensure_parallelism(docs), sf_dir), name)
    return docs
