"""Toxicity scoring with a weighted lexicon, matched against folded text using an Aho-Corasick automaton.

Scoring takes a single pass with no shuffle, and its cost is independent of the lexicon size.
"""

import sys
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.llm.arrays import run_start_mask, from_lists, list_sums, parent_indices
from samewise.llm.batches import (
    TextFunction,
    map_documents,
    slice_by_bytes,
    make_text_udf,
)
from samewise.llm.folding import AMBIGUOUS_IL, fold, fold_batch
from samewise.llm.training import (
    MAX_TRAINING_DOCUMENTS,
    labelled_sample,
    minimise_lbfgs,
    sigmoid,
)
from samewise.llm.words import Words
from samewise.storage import checkpoint

# Benign phrases containing a word that is often used as an insult or a threat.
EXCEPTION_PHRASES = (
    "circus clown*",
    "clown fish",
    "dumb terminal*",
    "dumb waiter*",
    "garbage collect*",
    "idiot proof",
    "kill switch*",
    "killer whale*",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)

# Weight sums are normalised per this many words. It is also added to each word count to smooth scores of short texts.
LENGTH_UNIT = 100
STEM_LENGTHS = range(4, 9)

# Accumulate the loss in batches of this many examples to keep intermediate arrays small.
_FIT_BATCH_ROWS = 256

_SCORES_SCHEMA = (
    "score double, n_words long, hits array<struct<term: string, occurrences: long>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus exception phrases that suppress any match inside them.

    A term or exception is a word or phrase; a trailing ``*`` makes its last word a prefix match. A
    text's score is ``sigmoid(bias + 100 * sum of the weights of all hits / (100 + word count))``.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    bias: float = -3.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        exceptions: Sequence[str] = EXCEPTION_PHRASES,
        max_documents: int = MAX_TRAINING_DOCUMENTS,
    ) -> "Lexicon":
        """Learn terms and weights from ``labels`` (``doc_id`` and ``label``, where 1 means toxic).

        Trains on at most ``max_documents`` labelled documents. Words and stems that occur in more toxic
        than clean texts become features of a logistic regression, whose L1 penalty drops those that only
        co-occur with stronger ones. Texts are deduplicated so that duplicates skew neither the terms nor
        the bias. Returns an empty lexicon if there are fewer than two distinct toxic texts.
        """
        sample = _deduplicate_texts(labelled_sample(docs, labels, max_documents))
        terms = _find_candidate_terms(sample)
        if not terms:
            return cls({}, exceptions)
        matched = sample.withColumn(
            "found", _make_term_hits_udf(terms, exceptions)("text")
        )
        examples = (
            matched.select("doc_id", "label", "found.*").toArrow().sort_by("doc_id")
        )
        weights, bias = _fit_weights(examples, terms)
        return cls(
            {
                term: float(weight)
                for term, weight in zip(terms, weights)
                if weight > 0.01
            },
            exceptions,
            bias,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1), ``n_words`` and ``hits`` for every row, regardless of its id.

        A null or empty text gets the same score as a text with no hits.
        """
        return map_documents(docs, self._function())

    def _function(self) -> TextFunction:
        matcher = PhraseMatcher(self.weights, self.exceptions)
        weights = dict(self.weights)
        bias = self.bias

        def score_batch(texts: pa.Array) -> dict:
            folded = fold_batch(texts).to_pylist()
            hits = [sorted(matcher.count(text).items()) for text in folded]
            n_words = np.array([text.count(" ") for text in folded])
            totals = np.array(
                [
                    sum(weights[term] * count for term, count in doc_hits)
                    for doc_hits in hits
                ]
            )
            return {
                "score": sigmoid(bias + totals * _length_factor(n_words)),
                "n_words": n_words,
                "hits": pa.array(
                    hits,
                    pa.list_(
                        pa.struct({"term": pa.string(), "occurrences": pa.int64()})
                    ),
                ),
            }

        return make_text_udf(score_batch, _SCORES_SCHEMA)


class PhraseMatcher:
    """Finds all terms and exceptions in a single scan of a folded text.

    The automaton treats i, l and ``AMBIGUOUS_IL`` as equivalent. Each candidate is then verified character
    by character, so ``1oser`` and ``1diot`` are detected but ``fall`` does not match ``fail``.
    """

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]) -> None:
        patterns_by_key = {}
        for phrase, term in [
            *((term, term) for term in terms),
            *((phrase, None) for phrase in exceptions),
        ]:
            if not fold(phrase):
                raise ValueError(f"the phrase {phrase!r} has no word")
            pattern = fold(phrase) + ("" if phrase.endswith("*") else " ")
            patterns_by_key.setdefault(_collapse_ambiguous_letters(pattern), []).append(
                (pattern, term)
            )
        self._automaton = ahocorasick.Automaton()
        for key, patterns in patterns_by_key.items():
            self._automaton.add_word(key, patterns)
        self._automaton.make_automaton()

    def count(self, folded: str) -> Counter:
        """Count occurrences of each term, excluding those inside an exception phrase."""
        matches = sorted(self._matches(f"{folded} "), key=lambda match: match[0])
        starts = [start for start, _, term in matches if term is None]
        max_stops = list(
            accumulate(
                (stop for _, stop, term in matches if term is None), max, initial=0
            )
        )
        return Counter(
            term
            for start, stop, term in matches
            if term and stop > max_stops[bisect_right(starts, start)]
        )

    def _matches(self, text: str) -> Iterator[tuple[int, int, str | None]]:
        """Yield (start, end of the last word, term) for each match. The term is None for exceptions."""
        for end_index, patterns in (
            self._automaton.iter(_collapse_ambiguous_letters(text))
            if len(self._automaton)
            else ()
        ):
            for pattern, term in patterns:
                start = end_index + 1 - len(pattern)
                candidate = text[start : end_index + 1]
                if candidate == pattern or all(
                    char in (expected, AMBIGUOUS_IL)
                    for char, expected in zip(candidate, pattern)
                ):
                    yield start, text.index(" ", end_index), term


def _collapse_ambiguous_letters(text: str) -> str:
    return text.replace("i", AMBIGUOUS_IL).replace("l", AMBIGUOUS_IL)


def _length_factor(n_words: np.ndarray) -> np.ndarray:
    return LENGTH_UNIT / (LENGTH_UNIT + n_words)


def _deduplicate_texts(sample: DataFrame) -> DataFrame:
    """Keep the document with the lowest id per text and label, without shuffling the text column."""
    min_ids = sample.groupBy("label", F.sha2("text", 256)).agg(
        F.min("doc_id").alias("doc_id")
    )
    return sample.join(
        F.broadcast(checkpoint(min_ids.select("doc_id"))), "doc_id", "left_semi"
    )


def _find_candidate_terms(sample: DataFrame) -> list[str]:
    """Return the sorted words and stems that occur in at least two toxic texts and in fewer clean than toxic ones.

    A stem needs multiple continuations in toxic texts, so ``pathetic`` alone does not make ``path*`` a candidate.
    """
    counts = sample.mapInArrow(
        _term_counts, "term string, toxic long, clean long, lowest long, highest long"
    )
    totals = counts.groupBy("term").agg(
        F.expr("sum(toxic) AS toxic"),
        F.expr("sum(clean) AS clean"),
        F.expr("min(lowest) < max(highest) AS branches"),
    )
    candidates = totals.where(
        "toxic >= 2 AND toxic > clean AND (branches OR NOT endswith(term, '*'))"
    )
    return sorted(row.term for row in candidates.select("term").collect())


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            words = Words.of(fold_batch(batch["text"][chunk]))
            is_toxic = batch["label"][chunk].to_numpy() == 1
            for stem_length in (None, *STEM_LENGTHS):
                yield _count_prefixes(words, is_toxic, stem_length)


def _count_prefixes(
    words: Words, is_toxic: np.ndarray, stem_length: int | None
) -> pa.RecordBatch:
    """Count the toxic and clean texts containing each word, or each stem of ``stem_length`` if given.

    ``lowest`` and ``highest`` are the min and max code point following a stem in toxic texts; 0 means end of word.
    """
    encoded = pc.utf8_slice_codeunits(
        words.vocabulary, 0, stem_length
    ).dictionary_encode()
    word_to_term = encoded.indices.to_numpy()
    terms = encoded.dictionary
    codes, offsets = run_start_mask(word_to_term[words.codes], words.offsets)
    toxic_mask = is_toxic[parent_indices(offsets)]
    min_next_char = np.full(len(terms), sys.maxunicode)
    max_next_char = np.zeros(len(terms), np.int64)
    if stem_length:
        toxic_codes = np.unique(words.codes[is_toxic[parent_indices(words.offsets)]])
        next_chars = pc.utf8_slice_codeunits(
            words.vocabulary.take(toxic_codes), stem_length, stem_length + 1
        )
        code_points = (
            next_chars.to_numpy(zero_copy_only=False)
            .astype("U1")
            .view(np.uint32)
            .astype(np.int64)
        )
        np.minimum.at(min_next_char, word_to_term[toxic_codes], code_points)
        np.maximum.at(max_next_char, word_to_term[toxic_codes], code_points)
    counts = {
        "term": pc.binary_join_element_wise(terms, "*" if stem_length else "", ""),
        "toxic": np.bincount(codes[toxic_mask], minlength=len(terms)),
        "clean": np.bincount(codes[~toxic_mask], minlength=len(terms)),
        "lowest": min_next_char,
        "highest": max_next_char,
    }
    return pa.record_batch(counts).filter(
        pc.greater_equal(pc.utf8_length(terms), stem_length or 1)
    )


def _make_term_hits_udf(terms: list[str], exceptions: Sequence[str]) -> TextFunction:
    """Build a UDF returning word count and hits. Terms are encoded as indices, as a long text can match thousands."""
    matcher = PhraseMatcher(terms, exceptions)
    term_ids = {term: index for index, term in enumerate(terms)}

    def count_hits(texts: pa.Array) -> dict:
        folded = fold_batch(texts).to_pylist()
        counts = [matcher.count(text) for text in folded]
        return {
            "n_words": np.array([text.count(" ") for text in folded]),
            "terms": pa.array(
                [[term_ids[term] for term in doc_hits] for doc_hits in counts],
                pa.list_(pa.int32()),
            ),
            "occurrences": pa.array(
                [list(doc_hits.values()) for doc_hits in counts], pa.list_(pa.int32())
            ),
        }

    return make_text_udf(
        count_hits, "n_words long, terms array<int>, occurrences array<int>"
    )


def _fit_weights(
    examples: pa.Table, terms: list[str], l1: float = 0.1, l2: float = 0.01
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression. Weights are parameterised as squares to keep them non-negative."""
    batches = examples.combine_chunks().to_batches(_FIT_BATCH_ROWS)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1] ** 2, params[-1]
        loss = l1 * weights.sum() + l2 * (weights @ weights + bias**2) / 2
        weight_grad = l1 + l2 * weights
        bias_grad = l2 * bias
        for batch in batches:
            labels = batch["label"].to_numpy()
            factors = _length_factor(batch["n_words"].to_numpy())
            (term_ids, offsets), counts = (
                from_lists(batch["terms"]),
                batch["occurrences"].flatten().to_numpy(),
            )
            logits = bias + factors * list_sums(
                counts * weights.take(term_ids), offsets
            )
            errors = sigmoid(logits) - labels
            loss += (np.logaddexp(0, logits) - labels * logits).sum()
            weight_grad += np.bincount(
                term_ids,
                counts * np.repeat(factors * errors, np.diff(offsets)),
                len(terms),
            )
            bias_grad += errors.sum()
        return loss, np.append(2 * params[:-1] * weight_grad, bias_grad)

    best_params = minimise_lbfgs(objective, np.ones(len(terms) + 1))
    return best_params[:-1] ** 2, float(best_params[-1])
