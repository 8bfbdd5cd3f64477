"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskprep.frames import aggregate, project, union_all
from riskprep.llm.batches import sanitize_text
from riskprep.runtime import MAX_BROADCAST_BYTES, new_shared_path, ensure_parallelism

_HASHED_BYTES_PER_VALUE = 32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table for expensive per-row work, partitioned across all cores even if it is a single small file."""
    return ensure_parallelism(read_table(spark, data_dir, name))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Materialise a DataFrame as Parquet in shared storage so it survives executor loss.

    Unlike a checkpoint, the staged table supports counting from file footers and column pruning.
    """
    path = new_shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised numeric table if it is small enough; otherwise it is shuffled."""
    return F.broadcast(df) if is_broadcastable(df) else df


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, dropping null ids and keeping the row with the lexicographically greatest text.

    Duplicate detection reads only the id column, so full rows are not shuffled when ids are already unique.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    duplicate_ids = broadcast_if_small(staged(duplicate_ids, "repeated-ids"))
    max_text_row = F.max_by(F.struct("*"), sanitize_text()).alias("row")
    deduplicated = (
        valid_docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
    )
    return valid_docs.join(duplicate_ids, "doc_id", "left_anti").unionByName(
        deduplicated
    )


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicating by id and replacing null text with an empty string."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    )


def exclude_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``excluded_ids``, preserving the schema."""
    return _filter_by_bitmap(
        docs, broadcast_if_small(_build_id_bitmap(excluded_ids)), "left_anti"
    )


def join_by_id(
    docs: DataFrame, other: DataFrame, how: Literal["inner", "left"] = "inner"
) -> DataFrame:
    """Join documents on ``doc_id`` to a table of any size that matches only a subset of them.

    If the table's id bitmap can be broadcast, only the matching documents are shuffled.
    """
    bitmap = _build_id_bitmap(other)
    if not is_broadcastable(bitmap):
        return docs.join(other, "doc_id", how)
    matched = _filter_by_bitmap(docs, F.broadcast(bitmap), "left_semi").join(
        other, "doc_id"
    )
    return (
        matched
        if how == "inner"
        else union_all(
            [matched, _filter_by_bitmap(docs, F.broadcast(bitmap), "left_anti")]
        )
    )


def join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join a numeric table to the document texts on ``doc_id``, broadcasting the table if it is small enough."""
    df = staged(df, "wanted-texts")
    return (
        texts.join(F.broadcast(df), "doc_id")
        if is_broadcastable(df)
        else join_by_id(texts, df)
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for all labelled documents, or ``max_examples`` sampled by id hash.

    Null labels and labels with no matching document are ignored. If a document has several labels, the highest is used.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(label_column).cast("int").alias("label"))
        .dropna()
    )
    if max_examples is not None:
        matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        doc_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
    return join_texts(doc_labels, select_texts_by_id(docs))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialised numeric table fits the broadcast limit, based on its row and column counts."""
    return df.count() * len(
        df.columns
    ) * _HASHED_BYTES_PER_VALUE <= MAX_BROADCAST_BYTES.of(df.sparkSession)


def _build_id_bitmap(df: DataFrame) -> DataFrame:
    """Build a sparse ``doc_id`` bitmap with one row per non-empty block of 64 consecutive ids."""
    bits = project(
        df,
        id_block="shiftright(bigint(doc_id), 6)",
        bit="shiftleft(1L, int(bigint(doc_id) & 63))",
    )
    return staged(aggregate(bits, ["id_block"], id_mask="bit_or(bit)"), "id-masks")


def _filter_by_bitmap(
    docs: DataFrame, bitmap: DataFrame, how: Literal["left_semi", "left_anti"]
) -> DataFrame:
    doc_id = docs["doc_id"].cast("long")
    is_bit_set = F.bit_get(bitmap["id_mask"], doc_id.bitwiseAND(63).cast("int")) == 1
    return docs.join(
        bitmap, (F.shiftright(doc_id, 6) == bitmap["id_block"]) & is_bit_set, how
    )
