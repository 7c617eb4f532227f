"""Language model scoring with stupid backoff (Brants et al., 2007), implemented as joins on count tables.

For each order, texts are exploded into n-grams, which are hash-partitioned and aggregated into a count
table. Scoring joins the exploded n-grams to that table partition by partition, maps the counts back
to their documents and sums the log scores per document. No table is broadcast or collected.

Two optimisations limit shuffle size and skew. N-grams are pre-aggregated within each block of documents,
so even the most frequent one is shuffled at most once per block. The n-grams for each block and
partition are also packed into a single row of arrays, costing 8 bytes each instead of a full row.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.llm import arrays
from samewise.llm.batches import slice_by_bytes, select_texts
from samewise.llm.words import window_hashes, word_hashes
from samewise.operators.skew import repartition_small_scan
from samewise.storage import checkpoint, checkpoint_sized, shuffle_cleanup

BACKOFF = 0.4

# A task holds one block of text or one partition of n-grams in memory at a time.
MAX_BLOCK_BYTES = 6 << 20
NGRAMS_PER_PARTITION = 1_000_000

_BLOCKS_SCHEMA = "doc_ids array<long>, sizes array<long>, n_words long, vocabulary binary, codes binary"
_NGRAMS_SCHEMA = "block long, partition long, ngrams array<long>, counts array<long>"
_COUNTS_SCHEMA = "partition long, ngrams array<long>, counts array<long>"
_SCORES_SCHEMA = "doc_id long, n_words long, log10_score double, matches array<long>"


@dataclass(frozen=True)
class Corpus:
    """Documents checkpointed as blocks of dictionary-encoded words, for cheap n-gram generation at any order."""

    blocks: DataFrame
    n_words: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = MAX_BLOCK_BYTES) -> "Corpus":
        """Build a corpus by splitting texts on ASCII whitespace, preserving case and punctuation."""
        blocks_df = repartition_small_scan(select_texts(docs)).mapInArrow(
            partial(_encode_blocks, limit=block_bytes), _BLOCKS_SCHEMA
        )
        checkpointed = checkpoint_sized(
            blocks_df.withColumn("block", F.monotonically_increasing_id()),
            words="sum(n_words)",
        )
        return cls(checkpointed.frame, checkpointed.measures["words"] or 0)

    def ngrams(self, order: int, partitions: int) -> DataFrame:
        """Return each block's distinct n-grams as 64-bit hashes with their counts, one row per partition."""
        return self.blocks.mapInArrow(
            partial(_explode_ngrams, order=order, partitions=partitions), _NGRAMS_SCHEMA
        )


@dataclass(frozen=True)
class BackoffModel:
    """N-gram count tables for ``corpus``, one per order from 1 up, all with the same number of hash partitions."""

    corpus: Corpus
    tables: tuple[DataFrame, ...]
    partitions: int

    @classmethod
    def fit(cls, corpus: Corpus, order: int = 3, min_count: int = 2) -> "BackoffModel":
        """Count the n-grams across all documents and keep those that occur at least ``min_count`` times."""
        if order < 1:
            raise ValueError("the order must be at least 1")
        spark = corpus.blocks.sparkSession
        min_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        partitions = max(
            min_partitions, math.ceil(corpus.n_words / NGRAMS_PER_PARTITION)
        )

        def build_count_table(n: int) -> DataFrame:
            by_partition = (
                corpus.ngrams(n, partitions).drop("block").groupBy("partition")
            )
            return checkpoint(
                by_partition.applyInArrow(
                    lambda rows: _sum_counts(rows, min_count), _COUNTS_SCHEMA
                )
            )

        with shuffle_cleanup(spark):
            return cls(
                corpus, tuple(map(build_count_table, range(1, order + 1))), partitions
            )

    def score(self, other: Corpus | None = None, backoff: float = BACKOFF) -> DataFrame:
        """Score ``other``, or by default score the training documents using leave-one-out counts.

        A word's score is ``count(n-gram) / count(its context)`` for the longest known n-gram ending at that
        word, multiplied by ``backoff`` for each longer n-gram that fits in the text. A unigram's context is
        the whole corpus, and an unknown word gets a pseudo-count of ``backoff``. The default ``min_count``
        is lossless for leave-one-out scoring, since an n-gram that occurs once is in no other document.

        Each row, regardless of its id, gets ``n_words``, the summed ``log10_score``, the per-word ``perplexity``
        and ``matches``, the number of words that end a known n-gram of each order. A text with no words has
        a sum of 0 and null perplexity. Duplicate rows contribute to each other's counts like any other copy.
        """
        corpus = other or self.corpus
        n_words = self.corpus.n_words
        order = len(self.tables)
        leave_one_out = other is None

        def lookup_counts(n: int, table: DataFrame) -> DataFrame:
            ngrams_df = corpus.ngrams(n, self.partitions).drop("counts")
            cogrouped = ngrams_df.groupBy("partition").cogroup(
                table.groupBy("partition")
            )
            counts_df = cogrouped.applyInArrow(
                _join_counts, "block long, partition long, counts binary"
            )
            return checkpoint(counts_df).withColumn("order", F.lit(n))

        def sum_scores(block: pa.Table, joined_counts: pa.Table) -> pa.Table:
            return _score_block(
                block, joined_counts, order, n_words, backoff, leave_one_out
            )

        with shuffle_cleanup(corpus.blocks.sparkSession):
            # Run the largest shuffle first, while storage usage is lowest.
            joined_df = reduce(
                DataFrame.union,
                (lookup_counts(n, self.tables[n - 1]) for n in range(order, 0, -1)),
            )
        scores_df = (
            corpus.blocks.groupBy("block")
            .cogroup(joined_df.groupBy("block"))
            .applyInArrow(sum_scores, _SCORES_SCHEMA)
        )
        return scores_df.withColumn(
            "perplexity", F.expr("pow(10, -try_divide(log10_score, n_words))")
        )


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], limit):
            words, offsets = word_hashes(batch["text"][row_slice])
            vocabulary, codes, counts = np.unique(
                words, return_inverse=True, return_counts=True
            )
            # The most frequent words get the shortest varint codes.
            by_frequency = np.argsort(-counts)
            yield pa.record_batch(
                {
                    "doc_ids": arrays.as_lists(
                        batch["doc_id"][row_slice], [0, len(offsets) - 1]
                    ),
                    "sizes": [np.diff(offsets)],
                    "n_words": [len(words)],
                    "vocabulary": [vocabulary[by_frequency].astype("<u8").tobytes()],
                    "codes": arrays.as_varints(
                        np.argsort(by_frequency)[codes], np.array([0, len(words)])
                    ),
                }
            )


def _decode_block(block: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode a single-row block into word hashes and document offsets."""
    codes = arrays.from_varints(block["codes"][0].as_py())
    vocabulary = np.frombuffer(block["vocabulary"][0].as_py(), "<u8")
    return vocabulary[codes], arrays.sizes_to_offsets(
        block["sizes"][0].values.to_numpy()
    )


def _ngrams(
    words: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's n-gram hashes in text order, and the index of each n-gram's last word."""
    end_indices = np.flatnonzero(arrays.positions_in_list(offsets) >= order - 1)
    return window_hashes(words, offsets, order)[end_indices].view(np.int64), end_indices


def _explode_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, partitions: int
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        ngrams, counts = np.unique(
            _ngrams(*_decode_block(block), order)[0], return_counts=True
        )
        # Partitions are hash ranges, so the sorted n-grams form one contiguous run per partition.
        partition_ids = ((ngrams >> 32) + (1 << 31)) * partitions >> 32
        starts = np.flatnonzero(arrays.run_starts(partition_ids))
        offsets = np.append(starts, len(ngrams))
        yield pa.record_batch(
            {
                "block": np.full(len(starts), block["block"][0].as_py()),
                "partition": partition_ids[starts],
                "ngrams": arrays.as_lists(ngrams, offsets),
                "counts": arrays.as_lists(counts, offsets),
            }
        )


def _column(rows: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    return arrays.from_lists(rows[name].combine_chunks())


def _sum_counts(rows: pa.Table, min_count: int) -> pa.Table:
    """Aggregate per-block counts into one count table partition, sorted by n-gram."""
    ngrams = _column(rows, "ngrams")[0]
    counts = _column(rows, "counts")[0]
    sort_indices = np.argsort(ngrams)
    starts = np.flatnonzero(arrays.run_starts(ngrams[sort_indices]))
    totals = np.add.reduceat(counts[sort_indices], starts)
    is_frequent = totals >= min_count
    return pa.table(
        {
            "partition": rows["partition"][:1],
            "ngrams": [ngrams[sort_indices[starts[is_frequent]]]],
            "counts": [totals[is_frequent]],
        }
    )


def _join_counts(exploded: pa.Table, table: pa.Table) -> pa.Table:
    """Left join within one partition, replacing each exploded n-gram with its count, or 0 if unmatched."""
    (ngrams, offsets), known_ngrams = (
        _column(exploded, "ngrams"),
        _column(table, "ngrams")[0],
    )
    counts = np.append(_column(table, "counts")[0], 0)[
        pd.Index(known_ngrams).get_indexer(ngrams)
    ]
    return exploded.select(["block", "partition"]).append_column(
        "counts", arrays.as_varints(counts, offsets)
    )


def _score_block(
    block: pa.Table,
    joined_counts: pa.Table,
    order: int,
    n_words: int,
    backoff: float,
    leave_one_out: bool,
) -> pa.Table:
    """Score a block's words from unigrams upwards, using the ``joined_counts`` of its distinct n-grams."""
    words, offsets = _decode_block(block)
    doc_indices = arrays.parent_indices(offsets)
    doc_lengths = np.diff(offsets)
    context_counts = np.maximum(n_words - leave_one_out * doc_lengths, 1)[doc_indices]
    scores, matches = 1 / context_counts, []
    for n in range(1, order + 1):
        ngrams, end_indices = _ngrams(words, offsets, n)
        codes = np.unique(ngrams, return_inverse=True)[1]
        counts = np.zeros(len(words), np.int64)
        encoded_counts = joined_counts.filter(pc.field("order") == n).sort_by(
            "partition"
        )["counts"]
        counts[end_indices] = arrays.from_varints(b"".join(encoded_counts.to_pylist()))[
            codes
        ]
        if leave_one_out:
            counts[end_indices] -= _within_document_counts(
                codes, doc_indices[end_indices]
            )
        scores[end_indices] *= backoff
        np.divide(counts, context_counts, out=scores, where=counts > 0)
        matches.append(arrays.list_sums(counts > 0, offsets))
        context_counts = np.roll(counts, 1)
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_words": doc_lengths,
            "log10_score": arrays.list_sums(np.log10(scores), offsets),
            "matches": arrays.rows_as_lists(np.column_stack(matches)),
        }
    )


def _within_document_counts(codes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    sort_indices = np.sort(codes << 32 | np.arange(len(codes))) & 0xFFFFFFFF
    run_lengths = np.diff(
        np.flatnonzero(arrays.run_starts((codes << 32 | doc_indices)[sort_indices])),
        append=len(codes),
    )
    counts = np.empty_like(codes)
    counts[sort_indices] = np.repeat(run_lengths, run_lengths)
    return counts
