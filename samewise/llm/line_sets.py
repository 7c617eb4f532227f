"""Per-line word sets, ordered rarest word first and reduced to signatures for the similarity join's filters."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samewise.llm import arrays
from samewise.llm.batches import slice_by_bytes, make_text_udf
from samewise.llm.words import Words, set_digests, word_hashes

# Word frequencies are stored in a fixed-size hash table, one byte per slot, which caps the broadcast at 32 MiB.
# Collisions overestimate a word's frequency. That adds candidates but never loses a match,
# since prefix filtering is exact under any consistent global word order.
SLOT_BITS = 25
_CHUNK_BITS = 19
_SINGLETON_LEVEL = 1

# The dtype used to pack prefix words, slots and per-batch counts.
PACKED_WORD_DTYPE = np.dtype("<u4")

BITMAP_WORDS = 4

# Column ``i`` is the bitmap in which only bit ``i`` is set.
_BIT_MASKS = np.kron(np.eye(BITMAP_WORDS, dtype=np.int64), 1 << np.arange(64))

# Sized so that the working arrays for one slice of text fit in the CPU cache.
_SLICE_BYTES = 512 << 10

_LINES_SCHEMA = f"""lines array<struct<size: int, digest: binary, rest: int, prefix: binary,
    {", ".join(f"bits{i}: long" for i in range(BITMAP_WORDS))}>>"""


def compute_word_frequency_levels(texts: DataFrame) -> np.ndarray:
    """Return the log-scaled word count of each hash slot across all texts. Level 1 means exactly one occurrence."""
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "chunk int, slots binary, counts binary"
    )
    chunks = partial_counts.groupBy("chunk").applyInArrow(
        _sum_chunk, "chunk int, levels binary"
    )
    table = np.zeros((1 << SLOT_BITS - _CHUNK_BITS, 1 << _CHUNK_BITS), np.uint8)
    for chunk, levels in chunks.collect():
        table[chunk] = np.frombuffer(
            pa.decompress(levels, 1 << _CHUNK_BITS, "zstd"), np.uint8
        )
    return table.ravel()


def build_line_sets(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per non-blank line, along with the other columns of ``texts``.

    ``line_no`` is zero-based. ``size`` and ``digest`` describe the line's ASCII-lowercased word set.
    ``prefix`` packs its k + 1 rarest words, where k is the most a similar set can lack, omitting
    those that occur nowhere else. ``rest`` counts the words from the first packed word onward. Each
    word flips one bit of the bitmap ``bits0`` to ``bits3``.
    """
    frequency_levels = texts.sparkSession.sparkContext.broadcast(
        compute_word_frequency_levels(texts)
    )
    signature_udf = make_text_udf(
        lambda batch: {
            "lines": _compute_line_signatures(batch, frequency_levels.value, threshold)
        },
        _LINES_SCHEMA,
        _SLICE_BYTES,
    )
    lines = texts.withColumn("text", signature_udf("text")).selectExpr(
        "*", "posexplode(text.lines) AS (line_no, line)"
    )
    return lines.selectExpr("* EXCEPT (text, line)", "line.*").where("size > 0")


def word_overlap(left_col: str, right_col: str) -> Column:
    """Return the intersection size (``shared``) and summed sizes (``both_sizes``) of two lines' word sets."""
    return make_text_udf(
        _compute_overlaps, "shared long, both_sizes long", _SLICE_BYTES
    )(F.concat_ws("\n", left_col, right_col))


def _compute_overlaps(pairs: pa.Array) -> dict:
    words = Words.of(pc.split_pattern(pc.ascii_lower(pairs), "\n").flatten())
    size_sums = np.diff(arrays.run_start_mask(words.codes, words.offsets)[1][::2])
    union_sizes = np.diff(arrays.run_start_mask(words.codes, words.offsets[::2])[1])
    return {"shared": size_sums - union_sizes, "both_sizes": size_sums}


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - SLOT_BITS).astype(np.int32)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (batch["text"] for batch in batches if len(batch)):
        parts = (
            pc.ascii_lower(texts[part]) for part in slice_by_bytes(texts, _SLICE_BYTES)
        )
        word_slots = np.concatenate(
            [_hash_slots(word_hashes(part)[0]) for part in parts]
        )
        slots, counts = np.unique(word_slots, return_counts=True)
        starts = np.flatnonzero(arrays.run_starts(slots >> _CHUNK_BITS))
        chunk_offsets = np.append(starts, len(slots))
        yield pa.record_batch(
            {
                "chunk": slots[starts] >> _CHUNK_BITS,
                "slots": arrays.as_bytes(
                    (slots & (1 << _CHUNK_BITS) - 1).astype(PACKED_WORD_DTYPE),
                    chunk_offsets,
                ),
                "counts": arrays.as_bytes(
                    counts.astype(PACKED_WORD_DTYPE), chunk_offsets
                ),
            }
        )


def _sum_chunk(
    chunk: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(1 << _CHUNK_BITS, np.int64)
    for batch in batches:
        slots, counts = (
            arrays.from_bytes(batch[name], PACKED_WORD_DTYPE)[0].astype(np.int64)
            for name in ("slots", "counts")
        )
        np.add.at(totals, slots, counts)
    used_slots = np.flatnonzero(totals)
    levels = np.zeros(len(totals), np.uint8)
    levels[used_slots] = np.minimum(
        _SINGLETON_LEVEL + 5 * np.log2(totals[used_slots]), 255
    )
    yield pa.record_batch(
        {
            "chunk": pa.array(chunk),
            "levels": [pa.compress(levels, "zstd", asbytes=True)],
        }
    )


def _sort_words_by_frequency(
    words: np.ndarray, offsets: np.ndarray, frequency_levels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each line's distinct words, sorted by frequency level and then hash, with their levels and offsets."""
    levels = frequency_levels.take(_hash_slots(words))
    line_ids = arrays.parent_indices(offsets).view(np.uint64)
    # Sorting one integer key per word is fastest. The key packs the line, level, hash prefix and word index.
    line_bits = len(offsets).bit_length()
    index_mask = np.uint64((1 << len(words).bit_length()) - 1)
    keys = (line_ids << 8 | levels) << 56 - line_bits | words >> 8 + line_bits
    keys = np.sort(keys & ~index_mask | np.arange(len(words), dtype=np.uint64))
    order = (keys & index_mask).view(np.int64)
    is_line_start = arrays.run_starts(line_ids)
    is_distinct = is_line_start | arrays.run_starts(words[order])
    if not np.array_equal(is_distinct, arrays.run_starts(keys | index_mask)):
        # Two words in a line collide on the truncated hash, so fall back to sorting on the full hash.
        order = np.lexsort((words, levels, line_ids))
        is_distinct = is_line_start | arrays.run_starts(words[order])
    distinct_indices = np.flatnonzero(is_distinct)
    order = order[distinct_indices]
    return words[order], levels[order], np.searchsorted(distinct_indices, offsets)


def _compute_line_signatures(
    texts: pa.Array, frequency_levels: np.ndarray, threshold: Fraction
) -> pa.Array:
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    words, levels, offsets = _sort_words_by_frequency(
        *word_hashes(lines.flatten()), frequency_levels
    )
    sizes = np.diff(offsets)
    non_singleton_counts = arrays.list_sums(levels > _SINGLETON_LEVEL, offsets)
    max_missing = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    prefix_lengths = np.clip(
        max_missing + 1 - (sizes - non_singleton_counts), 0, non_singleton_counts
    )
    prefix_offsets = arrays.sizes_to_offsets(prefix_lengths)
    prefix_indices = np.repeat(
        offsets[1:] - non_singleton_counts, prefix_lengths
    ) + arrays.positions_in_list(prefix_offsets)
    non_empty = np.flatnonzero(sizes)
    bitmaps = np.zeros((BITMAP_WORDS, len(sizes)), np.int64)
    bit_indices = (words & 64 * BITMAP_WORDS - 1).view(np.int64)
    for bitmap, masks in zip(bitmaps, _BIT_MASKS, strict=True):
        bitmap[non_empty] = np.bitwise_xor.reduceat(
            masks.take(bit_indices), offsets[non_empty]
        )
    signatures = arrays.as_struct(
        size=sizes,
        digest=set_digests(words, offsets),
        rest=non_singleton_counts,
        prefix=arrays.as_bytes(
            (words[prefix_indices] >> 8).astype(PACKED_WORD_DTYPE), prefix_offsets
        ),
        **{f"bits{i}": bitmap for i, bitmap in enumerate(bitmaps)},
    )
    return arrays.as_lists(signatures, lines.offsets.to_numpy())
