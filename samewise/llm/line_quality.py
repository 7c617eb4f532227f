"""A quality classifier that labels every line good or bad with a conditional random field (CRF).

Each line is represented by its own shape features and those of the previous and next lines. A
document's quality score is the expected fraction of its characters that are in good lines. Scoring
takes a single pass with no shuffle.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.llm import arrays
from samewise.llm.batches import TextFunction, map_documents, make_text_udf
from samewise.llm.crf import ChainCrf
from samewise.llm.training import MAX_TRAINING_DOCUMENTS, labelled_sample
from samewise.llm.words import Words

MAX_TRAINING_LINES = 50_000
MIN_QUALITY = 0.3

# Each character class yields one feature: the fraction of a line's bytes in that class.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "pauses": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
}
SHAPE_FEATURES = (
    *CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "repeated_words",
    "stuttered_words",
    "ends_sentence",
)


@dataclass(frozen=True)
class LineQualityModel:
    """A CRF fitted on the features from ``with_neighbour_features``."""

    crf: ChainCrf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = MAX_TRAINING_DOCUMENTS,
        max_lines: int = MAX_TRAINING_LINES,
        penalty: float = 3.0,
    ) -> "LineQualityModel":
        """Train on ``labels`` (``doc_id``, and ``label`` 1 for good). Lines inherit their document's label.

        Training uses at most ``max_lines`` lines from at most ``max_documents`` labelled documents.
        Each training sequence concatenates two documents so that the CRF also sees label transitions.
        If there are no labelled lines, every line is good with probability 0.5.
        """
        shapes_udf = make_text_udf(
            lambda texts: {"shapes": Lines.of(texts).shapes_by_text()},
            "shapes array<array<float>>",
        )
        lines = (
            labelled_sample(docs, labels, max_documents)
            .select("doc_id", "label", shapes_udf("text").alias("lines"))
            .selectExpr(
                "doc_id", "label", "posexplode(lines.shapes) AS (position, shape)"
            )
            .orderBy(F.xxhash64("doc_id"), "position")
            .limit(max_lines)
            .toArrow()
        )
        offsets = np.append(
            np.flatnonzero(lines["position"].to_numpy() == 0)[::2], len(lines)
        )
        shapes = (
            pc.list_flatten(lines["shape"]).to_numpy().reshape(-1, len(SHAPE_FEATURES))
        )
        return cls(
            ChainCrf.fit(
                with_neighbour_features(shapes, offsets),
                lines["label"].to_numpy() == 1,
                offsets,
                penalty,
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1 and ``line_scores`` for each row, regardless of its id.

        Blank lines are excluded from the sequence and score null. A text with no words,
        such as a null or empty one, scores 0.
        """
        return map_documents(docs, self._function())

    def keep(self, docs: DataFrame, min_score: float = MIN_QUALITY) -> DataFrame:
        """Filter ``docs`` to the rows that score at least ``min_score``."""
        return docs.where(self._function()("text")["score"] >= min_score)

    def _function(self) -> TextFunction:
        return make_text_udf(
            partial(_score_texts, self.crf), "score double, line_scores array<double>"
        )


def _score_texts(crf: ChainCrf, texts: pa.Array) -> dict:
    lines = Lines.of(texts)
    good_probs = crf.marginals(
        with_neighbour_features(lines.shapes, lines.offsets), lines.offsets
    )
    char_counts = arrays.list_sums(lines.lengths, lines.offsets)
    line_scores = np.zeros(len(lines.has_word))
    line_scores[lines.has_word] = good_probs
    return {
        "score": arrays.list_sums(good_probs * lines.lengths, lines.offsets)
        / np.maximum(char_counts, 1),
        "line_scores": arrays.as_lists(
            pa.array(line_scores, mask=~lines.has_word), lines.all_offsets
        ),
    }


@dataclass(frozen=True)
class Lines:
    """The lines of a batch of texts. ``shapes``, ``lengths`` and ``offsets`` cover only non-blank lines."""

    shapes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    has_word: np.ndarray
    all_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        split = pc.split_pattern(texts, "\n")
        lines = pc.ascii_trim_whitespace(split.flatten())
        all_offsets = split.offsets.to_numpy()
        lengths = pc.utf8_length(lines).to_numpy()
        has_word = lengths > 0
        offsets = arrays.sizes_to_offsets(has_word)[all_offsets]
        return cls(
            extract_shape_features(lines.filter(has_word)),
            lengths[has_word],
            offsets,
            has_word,
            all_offsets,
        )

    def shapes_by_text(self) -> pa.Array:
        return arrays.as_lists(arrays.rows_as_lists(self.shapes), self.offsets)


def extract_shape_features(lines: pa.Array) -> np.ndarray:
    """Compute the ``SHAPE_FEATURES`` of non-blank lines. No feature depends on a vocabulary."""
    data, byte_offsets = arrays.from_strings(lines)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES.values(), 1):
        class_lookup[list(characters.encode())] = class_id
    class_ids = class_lookup[data]
    features = {
        name: np.diff(
            np.searchsorted(np.flatnonzero(class_ids == class_id), byte_offsets)
        )
        / np.diff(byte_offsets)
        for class_id, name in enumerate(CHARACTER_CLASSES, 1)
    }

    words = Words.of(lines)
    lengths = words.lengths()
    repeats_previous = ~arrays.run_starts(words.codes)
    repeats_previous[words.offsets[:-1]] = False
    features |= {
        "log_words": np.log(words.counts),
        "log_word_length": np.log(
            arrays.list_sums(lengths, words.offsets) / words.counts
        ),
        "short_words": arrays.list_sums(lengths <= 3, words.offsets) / words.counts,
        "repeated_words": 1
        - np.diff(arrays.run_start_mask(words.codes, words.offsets)[1]) / words.counts,
        "stuttered_words": arrays.list_sums(repeats_previous, words.offsets)
        / words.counts,
        "ends_sentence": np.isin(data[byte_offsets[1:] - 1], list(b".!?")),
    }
    return np.column_stack([features[name] for name in SHAPE_FEATURES]).astype(
        np.float32
    )


def with_neighbour_features(shapes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features to each line's, reusing its own where a neighbour is missing."""
    line_idx = np.arange(len(shapes))
    chain_idx = arrays.parent_indices(offsets)
    prev_idx = np.maximum(line_idx - 1, offsets[chain_idx])
    next_idx = np.minimum(line_idx + 1, offsets[chain_idx + 1] - 1)
    return np.hstack([shapes, shapes[prev_idx], shapes[next_idx]], dtype=np.float64)
