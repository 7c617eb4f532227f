"""Record linkage between two tables based on their attribute tokens."""

import hashlib
import json
import re
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession

from samewise.functions.text import TOKEN_PATTERN, content_tokens
from samewise.operators.evaluation import evaluate_marked, mark_gold
from samewise.operators.profiles import (
    Attributes,
    ProfileForm,
    attribute_names,
    profile_text,
    record_profiles,
    record_tokens,
    with_tokens,
)
from samewise.operators.similarity import (
    EXACT,
    MinHash,
    SearchMethod,
    SetMatches,
    TokenSets,
    similar_sets,
)
from samewise.operators.similarity.index import SimilarityIndex
from samewise.operators.similarity.join import check_max_distance, link_sets
from samewise.operators.similarity.rare_tokens import PrefixFilter, TokenOrder
from samewise.operators.vocabulary import Vocabulary, union_corpus
from samewise.plans.result import LinkageResult
from samewise.sources.filesystem import HadoopFileSystem
from samewise.sources.reports import publish_report
from samewise.storage import checkpoint_sized, scratch, write_table


def english_stop_words() -> tuple[str, ...]:
    """Return Spark's default English stop words. Requires an active session."""
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


@dataclass(frozen=True)
class RecordLinkage:
    """A linkage job for record tables whose first column is the id.

    Two records are linked if the Jaccard distance between the token sets of their profiles is below
    ``max_distance``. A ``vocabulary_factor`` below 1 ignores the rarest tokens of both sources.
    """

    attributes: Attributes
    stop_words: Collection[str]
    max_distance: float = 0.45
    form: ProfileForm = ProfileForm.LABELLED
    vocabulary_factor: float = 1.0
    method: SearchMethod = EXACT

    def __post_init__(self) -> None:
        check_max_distance(self.max_distance)
        if not self.vocabulary_factor > 0:
            raise ValueError(
                f"the vocabulary factor must be positive, not {self.vocabulary_factor}"
            )

    def tokens(self, records: DataFrame) -> DataFrame:
        """Return ``id``, ``profile`` and ``tokens`` for each distinct profile."""
        return record_tokens(records, self.attributes, self.stop_words, self.form)

    def token_column(self, records: DataFrame) -> Column:
        """Return an expression that tokenizes each row of ``records``, which may be a streaming DataFrame."""
        text = profile_text(
            attribute_names(records, self.attributes), self.form, records.columns[0]
        )
        return content_tokens(text, self.stop_words)

    def method_for(self, *sources: DataFrame) -> SearchMethod:
        """Return the search method. By default, attribute names are excluded from MinHash signatures."""
        if not (
            isinstance(self.method, MinHash)
            and self.method.unsigned is None
            and self.form.has_labels
        ):
            return self.method
        names = " ".join(
            name
            for records in sources
            for name in attribute_names(records, self.attributes)
        )
        return replace(
            self.method,
            unsigned=tuple(re.findall(TOKEN_PATTERN, names.lower(), re.ASCII)),
        )

    def matches(self, records_a: DataFrame, records_b: DataFrame) -> SetMatches:
        """Find the matching token sets between two sources."""
        sets, _ = self._token_sets(self.tokens(records_a), self.tokens(records_b))
        return similar_sets(
            sets, self.max_distance, self.method_for(records_a, records_b)
        )

    def links(self, records_a: DataFrame, records_b: DataFrame) -> DataFrame:
        """Return each linked ``id_a`` and ``id_b`` with the minimum ``distance`` between their rows."""
        return self.matches(records_a, records_b).id_pairs()

    def run(
        self,
        records_a: DataFrame,
        records_b: DataFrame,
        output: str,
        gold: DataFrame | None = None,
    ) -> LinkageResult:
        """Link two sources and write the ``links`` table and a report to the new folder ``output``.

        After a MinHash search, ``n_agree`` is the number of hash tables in which a link's best row pair collided.
        Intermediate results are removed when the run ends.
        """
        spark = records_a.sparkSession
        HadoopFileSystem(spark).require_absent(output)
        with scratch(spark):
            links, report = self._reported_links(records_a, records_b)
            links = write_table(links, f"{output}/links")
        if gold is not None:
            report |= evaluate_marked(mark_gold(links, gold)).first().asDict()
        return LinkageResult(links, publish_report(spark, output, report))

    def save_index(self, catalogue: DataFrame, folder: str) -> None:
        """Index a catalogue, so that later runs can link records to it without reading it."""
        settings = self._index_settings()
        SimilarityIndex.build(self.tokens(catalogue), self.max_distance).save(
            folder, settings
        )

    def load_index(self, spark: SparkSession, folder: str) -> SimilarityIndex:
        """Load an index that was saved with the same settings."""
        return SimilarityIndex.load(
            spark, folder, self.max_distance, self._index_settings()
        )

    def _reported_links(self, *sources: DataFrame) -> tuple[DataFrame, dict]:
        """Return the links and a report of the profile counts and vocabulary size."""
        sets, report = self._token_sets(
            *(
                with_tokens(
                    record_profiles(records, self.attributes, self.form),
                    self.stop_words,
                )
                for records in sources
            )
        )
        method = self.method_for(*sources)
        if method == EXACT:
            method = PrefixFilter(TokenOrder.fit(sets))
            report["vocabulary_size"] = method.order.n_tokens
        else:
            report["vocabulary_size"] = sets.count_tokens()
        return link_sets(sets, self.max_distance, method), report

    def _index_settings(self) -> dict:
        if self.vocabulary_factor < 1:
            raise ValueError(
                "a pruned vocabulary depends on both sources, so it cannot be indexed"
            )
        attributes = (
            self.attributes
            if isinstance(self.attributes, int | None)
            else list(self.attributes)
        )
        stop_words_hash = hashlib.sha256(
            json.dumps(sorted(self.stop_words)).encode()
        ).hexdigest()
        return {
            "attributes": attributes,
            "form": self.form.value,
            "stop_words": stop_words_hash,
        }

    def _token_sets(self, left: DataFrame, right: DataFrame) -> tuple[TokenSets, dict]:
        """Return the token sets to compare and the profile count for each side."""
        if self.vocabulary_factor >= 1:
            sets = TokenSets.of(left, right)
            return sets, {f"profiles_{side}": sets.count_rows(side) for side in "ab"}
        profiles_a = checkpoint_sized(left)
        profiles_b = checkpoint_sized(right)
        vocabulary = Vocabulary.fit(
            union_corpus(profiles_a.frame, profiles_b.frame)
        ).pruned(self.vocabulary_factor)
        if vocabulary.n_tokens and not vocabulary.size:
            raise ValueError(
                f"the factor {self.vocabulary_factor} leaves none of {vocabulary.n_tokens} tokens"
            )
        sets = TokenSets.of(
            vocabulary.restrict(profiles_a.frame), vocabulary.restrict(profiles_b.frame)
        )
        return sets, {"profiles_a": profiles_a.rows, "profiles_b": profiles_b.rows}
