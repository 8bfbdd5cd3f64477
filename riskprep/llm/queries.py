"""Queries that run each corpus operator with its production settings on ``<data_dir>/<table>.parquet``.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html). See the operator docstrings for handling of nulls, duplicates and other edge cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskprep.frames import project
from riskprep.llm.byte_bpe import ByteBpe, count_tokens
from riskprep.llm.corpus import read_table, read_repartitioned
from riskprep.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
)
from riskprep.llm.exact_dedup import mark_exact_duplicates
from riskprep.llm.jaccard_join import cluster_near_duplicates
from riskprep.llm.language_id import fit_language_dictionaries, identify_languages
from riskprep.llm.main_text import extract_main_text
from riskprep.llm.packing import pack_sequences
from riskprep.llm.quality import fit_quality_model, grade_quality
from riskprep.llm.suffix_dedup import remove_duplicate_substrings
from riskprep.llm.toxicity import fit_toxicity_model, score_toxicity

TOXICITY_THRESHOLD = 0.3
TOKEN_LIMIT = 1024
# Ordinal grades derived from a document's quality and toxic labels.
JUNK, READABLE_BUT_TOXIC, GOOD = range(3)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count at Jaccard similarity 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_repartitioned(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, report the benchmark items with at least 80% of their five-word shingles in that document."""
    matches = find_benchmark_matches(
        read_repartitioned(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return build_contamination_report(read_table(spark, data_dir, "documents"), matches)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a quarter of the labels from training."""
    docs = read_repartitioned(spark, data_dir)
    is_held_out = _is_in_fold(2, n_folds=4)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "log_likelihood_ratio",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its character count."""
    pages = extract_main_text(read_repartitioned(spark, data_dir, "pages"))
    return project(pages, "page_id", "url", "text", n_chars="bigint(length(text))")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents with more than 1,024 tokens."""
    counts = count_tokens(read_repartitioned(spark, data_dir), ByteBpe.load())
    return project(
        counts, "doc_id", "n_bytes", "n_tokens", over_limit=f"n_tokens > {TOKEN_LIMIT}"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a 20% holdout. Low-margin predictions are marked ``rejected``."""
    docs = read_repartitioned(spark, data_dir)
    is_held_out = _is_in_fold(0, n_folds=5)
    return identify_languages(
        docs, fit_language_dictionaries(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("nearest_language").alias("lang_pred"),
        "score",
        "margin",
        (F.col("language") != F.col("nearest_language")).alias("rejected"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of a grade above ``JUNK``, and resulting ``kept`` flag."""
    graded = fit_and_grade_quality(read_repartitioned(spark, data_dir), data_dir)
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier substrings of 100+ bytes; return removal counts and a digest of the remaining text."""
    deduplicated = remove_duplicate_substrings(read_repartitioned(spark, data_dir))
    summary_exprs = {
        "n_spans": "bigint(size(removed))",
        "kept_sha256": "sha2(kept_bytes, 256)",
    }
    return project(deduplicated, "doc_id", "n_bytes", "n_removed", **summary_exprs)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_sequences(read_table(spark, data_dir, "documents"), ByteBpe.load())
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each group as kept."""
    return mark_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def fit_and_grade_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a three-grade model on the labelled data in ``data_dir``; mark ``docs`` likely above ``JUNK`` as kept."""
    corpus = read_repartitioned(docs.sparkSession, data_dir)
    labels = read_table(docs.sparkSession, data_dir, "labels")
    rating = f"CASE WHEN quality = 0 THEN {JUNK} WHEN quality = 1 THEN if(toxic = 1, {READABLE_BUT_TOXIC}, {GOOD}) END"
    model = fit_quality_model(corpus, project(labels, "doc_id", rating=rating))
    return grade_quality(docs, model, min_grade=READABLE_BUT_TOXIC)


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for rows whose ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
