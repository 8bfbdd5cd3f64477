"""Pack tokenised documents into fixed-length training sequences without splitting documents that fit.

Documents are hash-partitioned by id into shards of bounded size, so each shard reflects the corpus's length
distribution regardless of input order. Each task tokenises one shard and packs it using bin completion.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskprep.frames import with_columns, collect_aggregates
from riskprep.llm import bin_completion
from riskprep.llm.batches import iter_chunk_slices
from riskprep.llm.byte_bpe import TOKENIZER_CHUNK_BYTES, ByteBpe
from riskprep.llm.corpus import select_texts_by_id
from riskprep.llm.ragged import Ragged, offsets_of, row_indices_of, ranges

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary, sequence_id long, offset long"
# Per-document overhead added to the text size when sizing shards. Limits the number of tiny documents per shard.
_DOCUMENT_BYTES = 128


def pack_sequences(
    docs: DataFrame,
    tokenizer: ByteBpe,
    sequence_length: int = 2048,
    eos_token_id: int = 0,
    shard_bytes: int = 16 << 20,
    max_search_steps: int = 300_000,
) -> DataFrame:
    """Pack all document tokens into as few sequences as the search can find, returning one row per piece.

    Each document is encoded as its token ids followed by ``eos_token_id``. Only documents longer than a sequence are
    split: the first piece holds the remainder and the rest fill whole sequences. Output columns: ``doc_id``, ``piece``
    (zero-based), ``start`` (within the document), ``length``, ``token_ids`` (little-endian 32-bit), ``sequence_id`` and
    ``offset`` (contiguous from 0). ``max_search_steps`` limits the search per shard; each shard's result is never worse
    than best-fit decreasing.

    Null or empty text yields only the EOS token. Ties in piece length are broken by ascending id. Rows are deduplicated
    by id, keeping the maximum text, and rows with a null id are dropped. Other columns are ignored. Empty input returns
    an empty result.
    """
    texts = select_texts_by_id(docs)
    total_bytes = (
        collect_aggregates(
            texts, weight=f"sum(octet_length(text) + {_DOCUMENT_BYTES}L)"
        ).weight
        or 1
    )
    n_shards = math.ceil(total_bytes / shard_bytes)
    sharded = with_columns(
        texts, shard=f"int(pmod(xxhash64(doc_id), {n_shards}))"
    ).repartitionById(n_shards, "shard")

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        pieces = pa.Table.from_batches(
            _pieces(shard, tokenizer, sequence_length, eos_token_id)
        )
        local_ids, offsets = _assign_sequences(
            pieces, sequence_length, max_search_steps
        )
        sequence_ids = pa.array((key[0].as_py() << 32) + local_ids)
        return pieces.append_column("sequence_id", sequence_ids).append_column(
            "offset", pa.array(offsets)
        )

    return sharded.groupBy("shard").applyInArrow(pack_shard, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``: its ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _pieces(
    shard: pa.Table, tokenizer: ByteBpe, capacity: int, eos_token_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in shard.to_batches():
        for chunk_slice in iter_chunk_slices(batch["text"], TOKENIZER_CHUNK_BYTES):
            tokens = tokenizer.encode(batch["text"][chunk_slice])
            ids = np.insert(tokens.values, tokens.offsets[1:], eos_token_id).astype(
                "<u4"
            )
            sizes = tokens.sizes + 1
            n_pieces = -(-sizes // capacity)
            doc_indices = row_indices_of(n_pieces)
            piece_indices = ranges(0, n_pieces)
            ends = (
                sizes[doc_indices]
                - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk_slice].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "token_ids": Ragged(ids, offsets_of(ends - starts)).to_binary(),
                }
            )


def _assign_sequences(
    pieces: pa.Table, capacity: int, max_search_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's shard-local sequence id and offset in that sequence, independent of input row order."""
    lengths = pieces["length"].to_numpy()
    doc_order = np.argsort(pieces["doc_id"].to_numpy(), kind="stable")
    local_ids, offsets = np.empty((2, len(pieces)), np.int64)
    for local_id, items in enumerate(
        bin_completion.pack(lengths[doc_order].tolist(), capacity, max_search_steps)
    ):
        piece_indices = doc_order[items]
        local_ids[piece_indices], offsets[piece_indices] = (
            local_id,
            offsets_of(lengths[piece_indices])[:-1],
        )
    return local_ids, offsets
