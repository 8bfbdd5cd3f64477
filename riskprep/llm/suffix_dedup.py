"""Exact substring deduplication with a distributed sparse suffix array.

1. Splitters are chosen from a sample of suffixes.
2. The suffixes at anchors (see ``stretches``) are range-partitioned into buckets by their leading bytes. Duplicates
   found within a task are resolved map-side, so their records are never shuffled.
3. Each bucket is sorted by multikey quicksort, and the common prefixes of adjacent records give the duplicate windows.
4. A hot anchor, too frequent for one bucket, is replaced by the salted suffixes of all its windows, which can be split
   anywhere. Equal windows may then straddle a bucket boundary, so the suffixes at the boundaries are compared too.

Hashes only select anchors and samples. String equality is always decided by comparing bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskprep.frames import aggregate, with_columns, collect_aggregates, project
from riskprep.llm.batches import map_batches, map_chunks
from riskprep.llm.corpus import join_by_id, select_texts_by_id, staged
from riskprep.llm.hashing import splitmix64
from riskprep.llm.ragged import Ragged, offsets_of, row_indices_of, run_offsets
from riskprep.llm.stretches import SPAN_DTYPE, Segmenter, make_spans, merge_spans

_SHUFFLE_BLOCK_SCHEMA = "bucket int, texts binary, places binary, spans binary"
_DUPLICATE_SPAN_SCHEMA = "doc_id long, start int, end int, boundary_window binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, removed array<struct<start: int, end: int>>, kept_bytes binary"
_MIN_ANCHOR_BYTES = 16
_SAMPLES_PER_BUCKET = 32
_MIN_BUCKET_SIZE = 2000
_SINGLE_WINDOW_BATCH_SIZE = 50_000


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    bucket_suffixes: int = 150_000,
    max_buckets: int = 500_000,
    max_fan_out: int = 10_000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also starts earlier in the corpus.

    "Earlier" means in a document with a smaller id, or at a smaller offset in the same document. Substrings never
    cross documents, may overlap, and are matched against the original input. The result has one row per document with
    ``doc_id``, ``n_bytes``, ``n_removed``, the merged ``removed`` byte ranges, ``kept_bytes``, and those bytes decoded
    as ``text``, where a partially removed character becomes U+FFFD.

    A bucket holds about ``bucket_suffixes`` records, or more once ``max_buckets`` caps the number of splitters. With
    more than ``max_fan_out`` buckets, records are shuffled in two stages to keep shuffle blocks large. None of these
    three parameters affects the result.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Rows that share an id are
    deduplicated to the one with the greatest text, and rows with a null id are dropped. Other columns are ignored, and
    empty input gives an empty result.
    """
    texts = with_columns(select_texts_by_id(docs), text="binary(text)")
    buckets = _choose_buckets(texts, min_bytes, bucket_suffixes, max_buckets)
    blocks = _shuffle_to_buckets(texts, buckets, bucket_suffixes, max_fan_out)
    by_bucket = blocks.repartitionById(buckets.n_tasks, "bucket").groupBy("bucket")
    candidates = staged(
        by_bucket.applyInArrow(
            lambda rows: _search(buckets, rows), _DUPLICATE_SPAN_SCHEMA
        ),
        "repeats",
    )

    # A bucket reports only its earliest occurrence of a boundary window, so these partitions hold one row per bucket.
    boundary_spans = with_columns(
        candidates.filter("boundary_window IS NOT NULL"),
        place="row_number() OVER (PARTITION BY boundary_window ORDER BY doc_id, start)",
    )
    duplicates = candidates.filter("boundary_window IS NULL").unionByName(
        boundary_spans.filter("place > 1").drop("place")
    )
    spans = aggregate(duplicates, ["doc_id"], spans="collect_list(struct(start, end))")
    result = map_chunks(join_by_id(texts, spans, "left"), _remove_spans, _RESULT_SCHEMA)
    return with_columns(result, text="make_valid_utf8(string(kept_bytes))")


@dataclass(frozen=True)
class _SuffixBuckets:
    """A range partitioner for suffixes. Both arrays are sorted numpy strings with at most a few entries per bucket."""

    stretches: Segmenter
    hot_anchors: np.ndarray
    splitters: np.ndarray
    n_tasks: int

    def is_hot(self, anchors: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.hot_anchors, anchors, "right") > np.searchsorted(
            self.hot_anchors, anchors
        )

    def addressed(self, records: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Set each record's bucket from its key, in place, and return the records."""
        records["bucket"] = np.searchsorted(self.splitters, keys, "right")
        return records

    def parcels(self, records: np.ndarray, buckets_per_block: int) -> tuple:
        """Pack records into one shuffle block per non-empty bucket range. One row per record would double the size."""
        block_ids = records["bucket"] // buckets_per_block
        order = np.argsort(block_ids, kind="stable")
        offsets = run_offsets(block_ids[order])
        texts, metadata = self.stretches.pack(records.take(order), offsets)
        return block_ids[order[offsets[:-1]]], texts, metadata, pa.nulls(len(texts))

    def records_in(self, blocks: pa.Table) -> np.ndarray:
        return self.stretches.unpack(
            *(blocks[name].drop_null().to_pylist() for name in ("texts", "places"))
        )

    def at_boundary(self, bucket: int, records: np.ndarray) -> np.ndarray:
        """Return the single-window records whose window is a prefix of the splitter at either end of the bucket."""
        window = self.stretches.window
        single_windows = records[records["first"] == self.stretches.reach]
        boundaries = self.splitters[max(bucket - 1, 0) : bucket + 1].astype(
            f"S{window}"
        )
        return single_windows[
            np.isin(self.stretches.leading_bytes(single_windows, window), boundaries)
        ]


def _choose_buckets(
    texts: DataFrame, window: int, bucket_suffixes: int, max_buckets: int
) -> _SuffixBuckets:
    n_bytes = collect_aggregates(texts, size="sum(octet_length(text))").size or 1
    # Short anchors produce the fewest records, but all occurrences of a common phrase must still fit in one
    # bucket. Every two extra anchor bytes roughly halve its frequency.
    anchor = max(
        _MIN_ANCHOR_BYTES,
        round(2 * math.log2(2 * n_bytes / (window * bucket_suffixes))),
    )
    segmenter = Segmenter(window, anchor)
    n_segments = n_bytes / segmenter.mean_windows
    segments_per_task = n_segments / int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_size = max(
        min(bucket_suffixes, max(segments_per_task, _MIN_BUCKET_SIZE)),
        n_segments / max_buckets,
    )
    sample = _sample_windows(
        texts, segmenter, spacing=math.ceil(bucket_size / _SAMPLES_PER_BUCKET)
    )

    hot_threshold = _SAMPLES_PER_BUCKET * segmenter.mean_windows / 2
    hot_anchors = staged(
        aggregate(sample, ["anchor"], n="count(*)").filter(f"n > {hot_threshold}"),
        "hot-anchors",
    )
    # Each window of a hot anchor becomes its own record. Other windows share one record per segment.
    records = sample.join(F.broadcast(hot_anchors), "anchor", "left").filter(
        f"n IS NOT NULL OR pmod(xxhash64(spread_key), {segmenter.mean_windows}) = 0"
    )
    keys = project(records, key="if(n IS NULL, anchor, spread_key)")
    step = max(_SAMPLES_PER_BUCKET, math.ceil(keys.count() / max_buckets))
    splitters = keys.orderBy("key").filter(
        F.monotonically_increasing_id() % step == step // 2
    )
    n_tasks = math.ceil(n_segments / bucket_size)
    return _SuffixBuckets(
        segmenter,
        _collect_sorted_keys(hot_anchors.select("anchor")),
        _collect_sorted_keys(splitters),
        n_tasks,
    )


def _sample_windows(texts: DataFrame, segmenter: Segmenter, spacing: int) -> DataFrame:
    """Sample one window by hash per ``spacing`` bytes of each text, and return its ``anchor`` and ``spread_key``."""

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for records in segmenter.cut(
                batch["draw"].to_numpy(), Ragged.of_bytes(batch["text"])
            ):
                anchors = segmenter.leading_bytes(records, segmenter.anchor)
                yield anchors.tolist(), segmenter.spread_keys(
                    segmenter.single_windows(records)
                ).tolist()

    hash_expr = "xxhash64(doc_id, place)"
    window_expr = f"substring(text, int(place + pmod({hash_expr}, {spacing})), {segmenter.window})"
    positions_expr = f"sequence(1, greatest(length(text), 1), {spacing})"
    windows = texts.selectExpr(
        f"inline(transform({positions_expr}, place -> struct({hash_expr} AS draw, {window_expr} AS text)))"
    )
    full_windows = windows.filter(f"length(text) = {segmenter.window}")
    return staged(
        map_batches(full_windows, extract_keys, "anchor binary, spread_key binary"),
        "suffix-sample",
    )


def _collect_sorted_keys(keys: DataFrame) -> np.ndarray:
    return np.unique(np.array(keys.toArrow()[0].to_pylist(), "S"))


def _shuffle_to_buckets(
    texts: DataFrame, buckets: _SuffixBuckets, n_held: int, max_fan_out: int
) -> DataFrame:
    """Return shuffle blocks of records keyed by bucket, plus blocks of duplicate spans already found map-side.

    A task's output depends on its input order, so texts are sorted within partitions to make retries deterministic.
    """
    n_buckets = len(buckets.splitters) + 1
    sorted_texts = texts.sortWithinPartitions("doc_id")
    buckets_per_block = 1 if n_buckets <= max_fan_out else math.isqrt(n_buckets)
    blocks = map_batches(
        sorted_texts,
        partial(_partition_segments, buckets, buckets_per_block, n_held),
        _SHUFFLE_BLOCK_SCHEMA,
    )
    if buckets_per_block == 1:
        return blocks

    def repack_by_bucket(table: pa.Table) -> pa.Table:
        table = table.drop_columns("share")
        repacked = pa.table(
            list(buckets.parcels(buckets.records_in(table), 1)), schema=table.schema
        )
        return pa.concat_tables([repacked, table.filter(table["spans"].is_valid())])

    salted_blocks = with_columns(
        blocks, share=f"pmod(xxhash64(places, spans), {buckets_per_block})"
    )
    return salted_blocks.groupBy("bucket", "share").applyInArrow(
        repack_by_bucket, _SHUFFLE_BLOCK_SCHEMA
    )


def _partition_segments(
    buckets: _SuffixBuckets, width: int, n_held: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Segment a task's texts, flushing about ``n_held`` records at a time as one block per ``width`` buckets."""
    buffer, n_records = [], 0
    for batch in batches:
        for records in buckets.stretches.cut(
            batch["doc_id"].to_numpy(), Ragged.of_bytes(batch["text"])
        ):
            buffer.append(records)
            n_records += len(records)
            if n_records >= n_held:
                yield from _emit_shuffle_blocks(
                    buckets, width, *buckets.stretches.sort(_concat_and_clear(buffer))
                )
                n_records = 0
    if n_records:
        yield from _emit_shuffle_blocks(
            buckets, width, *buckets.stretches.sort(_concat_and_clear(buffer))
        )


def _concat_and_clear(buffer: list[np.ndarray]) -> np.ndarray:
    """Concatenate the arrays and clear the buffer, so that the records are not held in memory twice."""
    records = np.concatenate(buffer)
    buffer.clear()
    return records


def _emit_shuffle_blocks(
    buckets: _SuffixBuckets, width: int, records: np.ndarray, settled: np.ndarray
) -> Iterator[tuple]:
    segmenter = buckets.stretches
    anchors = segmenter.leading_bytes(records, segmenter.anchor)
    is_hot = buckets.is_hot(anchors)
    yield buckets.parcels(buckets.addressed(records[~is_hot], anchors[~is_hot]), width)
    hot_indices = np.flatnonzero(is_hot)
    step = math.ceil(_SINGLE_WINDOW_BATCH_SIZE / (segmenter.reach + 1))
    for start in range(0, len(hot_indices), step):
        windows = segmenter.single_windows(records[hot_indices[start : start + step]])
        yield buckets.parcels(
            buckets.addressed(windows, segmenter.spread_keys(windows)), width
        )
    if len(settled):
        arbitrary_bucket = int(splitmix64(settled["doc_id"][:1])[0]) % (
            len(buckets.splitters) + 1
        )
        yield [arbitrary_bucket], [None], [None], [merge_spans(settled).tobytes()]


def _search(buckets: _SuffixBuckets, blocks: pa.Table) -> pa.Table:
    """Find the duplicate spans and boundary windows of one bucket."""
    segmenter = buckets.stretches
    map_side_spans = np.frombuffer(
        b"".join(blocks["spans"].drop_null().to_pylist()), SPAN_DTYPE
    )
    sorted_records, duplicate_record_spans = segmenter.sort(buckets.records_in(blocks))
    duplicate_spans = np.concatenate(
        [
            map_side_spans,
            duplicate_record_spans,
            segmenter.shared_windows(sorted_records),
        ]
    )

    boundary = buckets.at_boundary(blocks["bucket"][0].as_py(), sorted_records)
    boundary_windows = pa.array(
        [text[segmenter.reach :].tobytes() for text in boundary["text"]], pa.binary()
    )
    spans = np.concatenate(
        [
            duplicate_spans,
            segmenter.spans(boundary, boundary["first"], boundary["last"]),
        ]
    )
    windows = pa.concat_arrays(
        [pa.nulls(len(duplicate_spans), pa.binary()), boundary_windows]
    )
    return pa.table(
        {**{name: spans[name] for name in SPAN_DTYPE.names}, "boundary_window": windows}
    )


def _remove_spans(rows: pa.RecordBatch) -> tuple:
    """Merge the duplicate spans of each text in a chunk and remove them from the text."""
    texts = Ragged.of_bytes(rows["text"])
    raw_spans = rows["spans"].flatten()
    row_indices = row_indices_of(rows["spans"].value_lengths().fill_null(0).to_numpy())
    spans = merge_spans(
        make_spans(
            row_indices,
            raw_spans.field("start").to_numpy(),
            raw_spans.field("end").to_numpy(),
        )
    )
    row, start, end = (spans[name] for name in SPAN_DTYPE.names)
    offsets = np.searchsorted(row, np.arange(len(rows) + 1))
    removed = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([start, end], ["start", "end"])
    )
    n_removed = Ragged(end - start, offsets).sums()

    edges = (texts.starts[row, None] + np.column_stack([start, end])).ravel()
    keep_mask = np.repeat(
        np.arange(len(edges) + 1) % 2 == 0,
        np.diff(edges, prepend=0, append=len(texts.values)),
    )
    kept_bytes = Ragged(texts.values[keep_mask], offsets_of(texts.sizes - n_removed))
    return rows["doc_id"], texts.sizes, n_removed, removed, kept_bytes.to_binary()
