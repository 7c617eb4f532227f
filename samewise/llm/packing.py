"""Best-fit packing of documents into training sequences (Ding et al., "Fewer Truncations", 2024).

Only documents longer than the context window are split, into window-sized chunks and a remainder.
Chunks are hash-partitioned into shards of bounded size. Each shard has roughly the same length
distribution as the whole corpus, so packing shards independently costs only a few extra sequences each.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.llm.arrays import (
    as_lists,
    as_strings,
    as_struct,
    sizes_to_offsets,
    parent_indices,
    positions_in_list,
)
from samewise.llm.batches import map_documents, make_text_udf
from samewise.llm.byte_pairs import BytePairEncoder
from samewise.llm.merges import ENCODER_SLICE_BYTES
from samewise.storage import new_scratch_path, write_sized

CONTEXT_WINDOW = 2048
ID_BYTES = 4

# Target shard size in chunks or bytes, whichever is reached first. A task holds one shard in memory at a time.
SHARD_PIECES = 50_000
SHARD_BYTES = 64 << 20

_PIECES_SCHEMA = (
    "pieces array<struct<start: long, length: long, doc_tokens: long, ids: binary>>"
)


def chunk_documents(
    docs: DataFrame, encoder: BytePairEncoder, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Tokenize each text and split it into window-sized chunks and a remainder.

    Each chunk has a ``doc_id``, a ``start`` and ``length`` within the document's ``doc_tokens`` tokens, and
    its token ``ids`` as little-endian 32-bit integers. A null or empty text yields one chunk containing
    the end-of-document token. Each row is a separate document, even if its id is null or duplicated.
    """

    def chunk_batch(texts: pa.Array) -> dict:
        ids, id_offsets = encoder.encode_batch(texts)
        token_counts = np.diff(id_offsets)
        chunk_offsets = sizes_to_offsets(-(-token_counts // window))
        doc_indices = parent_indices(chunk_offsets)
        starts = positions_in_list(chunk_offsets) * window
        bounds = np.append(id_offsets[doc_indices] + starts, len(ids))
        chunk_bytes = as_strings(
            ids.astype("<u4").view(np.uint8), bounds * ID_BYTES, pa.binary()
        )
        chunks = as_struct(
            start=starts,
            length=np.diff(bounds),
            doc_tokens=token_counts[doc_indices],
            ids=chunk_bytes,
        )
        return {"pieces": as_lists(chunks, chunk_offsets)}

    return map_documents(
        docs, make_text_udf(chunk_batch, _PIECES_SCHEMA, ENCODER_SLICE_BYTES)
    ).selectExpr("doc_id", "inline(pieces)")


def pack_pieces(
    chunks: DataFrame, window: int = CONTEXT_WINDOW, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, overwriting any such columns.

    Chunks require ``doc_id``, ``start`` and a ``length`` from 1 to ``window``; any other length raises an
    error. Other columns are passed through. Ties on length are broken by ``doc_id`` and
    ``start``. Sequence ids are unique but not consecutive.
    """
    spark = chunks.sparkSession
    staged = write_sized(
        chunks.drop("sequence_id", "offset"), new_scratch_path(spark, "pieces")
    )
    num_shards = max(
        1, math.ceil(staged.rows / shard_pieces), math.ceil(staged.bytes / SHARD_BYTES)
    )
    # Salt the hash with the file row index so that duplicate or null ids do not cause skew.
    shard_id = F.pmod(
        F.xxhash64(
            "doc_id", "start", staged.frame.metadataColumn("_metadata")["row_index"]
        ),
        num_shards,
    )
    sharded = staged.frame.withColumns(
        {"sequence_id": F.shiftleft(shard_id, 32), "offset": F.lit(0).cast("long")}
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        local_ids, offsets = best_fit(shard["length"].to_pylist(), window)
        sequence_ids = shard["sequence_id"].to_numpy() + local_ids
        payload = shard.drop_columns(["sequence_id", "offset"])
        return payload.append_column(
            "sequence_id", pa.array(sequence_ids)
        ).append_column("offset", pa.array(offsets))

    return sharded.groupBy("sequence_id").applyInArrow(pack_shard, sharded.schema)


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Build one training row per sequence: ``sequence_id``, ``n_tokens``, chunk ``offsets`` and padded ``ids``.

    Sequences are padded to the window size unless their length is already a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    concatenated_ids = (
        "aggregate(pieces.ids, X'', (whole, piece) -> concat(whole, piece))"
    )
    padded_bytes = f"int({ID_BYTES} * if(bit_count(n_tokens) = 1, n_tokens, {window}))"
    padded_ids = f"rpad({concatenated_ids}, {padded_bytes}, X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}')"
    return sequences.selectExpr(
        "sequence_id", "n_tokens", "pieces.offset AS offsets", f"{padded_ids} AS ids"
    )


def best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Assign each length, in order, to the fullest open sequence it fits in, or to a new sequence if none fits."""
    open_sequences = CapacitySegmentTree(window)
    num_sequences = 0
    sequence_ids, offsets = [], []
    for length in lengths:
        if length is None or not 0 < length <= window:
            raise ValueError(
                f"a piece of length {length} does not fit a window of {window}"
            )
        sequence_id, capacity = open_sequences.take_tightest(length) or (
            num_sequences,
            window,
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        sequence_ids.append(sequence_id)
        offsets.append(window - capacity)
        if capacity > length:
            open_sequences.add(sequence_id, capacity - length)
    return sequence_ids, offsets


class CapacitySegmentTree:
    """Segment tree of open sequences, with one leaf per remaining capacity.

    Each node stores the maximum available capacity in its subtree, so a search takes O(log window) steps
    regardless of how many sequences are open.
    """

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._waiting: list[list[int]] = [[] for _ in range(window)]

    def add(self, sequence_id: int, capacity: int) -> None:
        self._waiting[capacity].append(sequence_id)
        self._update(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fitting sequence for ``length`` and return its id and remaining capacity, or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        sequence_id = self._waiting[capacity].pop()
        self._update(capacity)
        return sequence_id, capacity

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._waiting[capacity] else 0
        while node > 1:
            node //= 2
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )
