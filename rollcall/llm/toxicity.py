"""Document toxicity scoring using ordinal regression on word and stem features.

A model is fitted on a bounded sample of labelled documents, then applied to every document on the
executors. Feature weights are non-negative, so only offensive content raises a score, and a text
with no known features is treated as clean.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import compress
from math import fsum, log2

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    explode,
    sqrt,
    try_divide,
)

from rollcall.llm.ordinal import SparseMatrix, fit_ordinal, sigmoid
from rollcall.llm.sequences import word_hashes
from rollcall.llm.tables import select_with_doc_key, text_predicate, text_or_empty
from rollcall.operators.rowwise import Rows, map_rows
from rollcall.sources.scratch import materialize, materialized

WORD_PATTERN = re.compile(r"\w+")
STEM_LENGTHS = (4, 6)
# Long texts are more likely to contain a word by chance, so their counts are down-weighted.
TYPICAL_WORD_COUNT = 200
LENGTH_DAMPING = 0.35
# Damping could mask an offensive passage, so longer texts are also scored in windows with 50% overlap.
WINDOW_WORDS = 400

SAMPLE_ROWS = 40_000
MIN_ENRICHMENT = 3
MIN_Z_SCORE = 3
L1_PENALTY = 0.1
L2_PENALTY = 0.01
MAX_TOXIC_PROBABILITY = 0.5
SCORE_SCHEMA = (
    "doc_id long, severity double, grade int, toxic_chance double, toxic boolean"
)


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model: sorted feature hashes, their weights, and thresholds between ``grades``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def chances(self, text: str) -> np.ndarray:
        """Return each grade's probability, using the maximum score of the text and its windows."""
        exceedance_probs = sigmoid(max(self._scores(_tokenize(text))) - self.thresholds)
        return np.append(1, exceedance_probs) - np.append(exceedance_probs, 0)

    def _scores(self, words: list[str]) -> Iterator[float]:
        counts = _feature_counts(words)
        indices, is_known = _lookup_feature_indices(counts, self.features)
        weights = dict(
            zip(compress(counts, is_known.tolist()), self.weights[indices].tolist())
        )

        def score(term_counts: Mapping[str, int], n_words: int) -> float:
            matched = term_counts.keys() & weights.keys()
            return fsum(
                weights[term] * log2(1 + term_counts[term]) for term in matched
            ) / _length_damping_factor(n_words)

        yield score(counts, len(words))
        if len(words) > WINDOW_WORDS and weights:
            # Only words that share a prefix with a known feature can contribute to a window's score.
            prefixes = {name[: STEM_LENGTHS[0]] for name in weights}
            candidate_words = {
                word for word in set(words) if word[: STEM_LENGTHS[0]] in prefixes
            }
            last_start = len(words) - WINDOW_WORDS
            for start in (*range(0, last_start, WINDOW_WORDS // 2), last_start):
                window = filter(
                    candidate_words.__contains__, words[start : start + WINDOW_WORDS]
                )
                yield score(_feature_counts(window), WINDOW_WORDS)


@dataclass(frozen=True)
class Examples:
    """A feature matrix of labelled documents. Grade 0 is clean; higher grades are more toxic."""

    features: np.ndarray
    values: SparseMatrix
    grades: np.ndarray

    def fit(self) -> SeverityModel:
        """Fit a model. If clean or toxic examples are missing, it scores all text as clean."""
        grades, levels = np.unique(self.grades, return_inverse=True)
        if len(grades) < 2 or grades[0] > 0:
            return SeverityModel(
                self.features[:0], np.zeros(0), np.zeros(0), np.zeros(1, int)
            )
        weights, thresholds = fit_ordinal(self.values, levels, L1_PENALTY, L2_PENALTY)
        return SeverityModel(
            self.features[weights > 0], weights[weights > 0], thresholds, grades
        )

    def graded_by_evidence(self) -> "Examples":
        """Convert binary labels to grades: 2 for toxic texts above their median score, 1 for the rest.

        Use this when labels only indicate whether a text is toxic. Scores come from a preliminary
        model fitted on those binary labels.
        """
        binary_labels = (self.grades > 0).astype(int)
        if binary_labels.all() or not binary_labels.any():
            return self
        scores = self.values.times(
            fit_ordinal(self.values, binary_labels, L1_PENALTY, L2_PENALTY)[0]
        )
        return replace(
            self,
            grades=binary_labels
            * (1 + (scores > np.median(scores[binary_labels == 1]))),
        )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> Examples:
    """Return a deterministic sample of at most ``sample_rows`` distinct labelled texts.

    ``labels`` has a ``doc_id`` and an integer ``grade``. Null IDs and null or negative grades are
    ignored; if an ID or text has several grades, the highest is used. Every feature significantly
    enriched in the sample's toxic texts is collected to the driver, with no cap on their number.
    """

    def extract_features(rows: Rows) -> Rows:
        for grade, text in rows:
            yield grade > 0, _hash_features(_feature_counts(_tokenize(text)))

    def encode(rows: Rows) -> Rows:
        for grade, text in rows:
            yield grade, *_vectorize_text(text, features)

    with materialized(_sample_labelled_texts(docs, labels, sample_rows)) as sample:
        toxic_fraction = (
            sample.agg(avg((col("grade") > 0).cast("int"))).first()[0] or 0.0
        )
        doc_features = map_rows(
            sample, extract_features, "toxic boolean, features array<long>"
        )
        features = _select_enriched_features(doc_features, toxic_fraction)
        encoded = map_rows(
            sample, encode, "grade int, columns array<int>, values array<double>"
        )
        table = encoded.toArrow().combine_chunks()

    entries = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    row_indices = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["columns"]).to_numpy()
    )
    feature_matrix = SparseMatrix((len(table), len(features)), row_indices, *entries)
    return Examples(features, feature_matrix, table["grade"].to_numpy())


def score_toxicity(
    docs: DataFrame,
    model: SeverityModel,
    max_probability: float = MAX_TOXIC_PROBABILITY,
) -> DataFrame:
    """Return each row's ``doc_id``, expected ``severity``, median ``grade`` and ``toxic_chance``.

    A document is ``toxic`` if the probability of a grade above 0 exceeds ``max_probability``. Null
    or empty texts are scored like any text with no known features. A long text takes the grade of
    its highest-scoring window if that exceeds the full-text score. Duplicate rows are each scored,
    and empty input produces no rows.
    """

    def score_texts(rows: Rows) -> Rows:
        for doc_id, text in rows:
            grade_probs = model.chances(text)
            median_grade = model.grades[np.searchsorted(np.cumsum(grade_probs), 0.5)]
            toxic_prob = float(1 - grade_probs[0])
            yield doc_id, grade_probs @ model.grades, median_grade, toxic_prob, toxic_prob > max_probability

    return map_rows(
        docs.select("doc_id", text_or_empty().alias("text")), score_texts, SCORE_SCHEMA
    )


def drop_toxic(
    docs: DataFrame,
    model: SeverityModel,
    max_probability: float = MAX_TOXIC_PROBABILITY,
) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` would flag as toxic, preserving all columns."""

    def is_toxic(text: str) -> bool:
        return bool(1 - model.chances(text)[0] > max_probability)

    return docs.filter(~text_predicate(is_toxic))


def _tokenize(text: str) -> list[str]:
    return WORD_PATTERN.findall(text.lower())


def _feature_counts(words: Iterable[str]) -> dict[str, int]:
    """Count the occurrences of each word and stem."""
    word_counts = Counter(words)
    counts = dict(word_counts)
    for length in STEM_LENGTHS:
        for word, count in word_counts.items():
            if len(word) >= length:
                stem = word[:length] + "-"
                counts[stem] = counts.get(stem, 0) + count
    return counts


def _length_damping_factor(n_words: int) -> float:
    return (1 + n_words / TYPICAL_WORD_COUNT) ** LENGTH_DAMPING


def _hash_features(names: Collection[str]) -> np.ndarray:
    return word_hashes(list(names)).view(np.int64)


def _lookup_feature_indices(
    names: Collection[str], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of known names in the sorted ``features``, and a mask of known names."""
    hashes = _hash_features(names)
    indices = np.searchsorted(features, hashes)
    is_known = indices < len(features)
    is_known[is_known] = features[indices[is_known]] == hashes[is_known]
    return indices[is_known].astype(np.int32), is_known


def _vectorize_text(text: str, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode a text as a sparse vector: indices into ``features`` and length-damped log counts."""
    counts = _feature_counts(words := _tokenize(text))
    indices, is_known = _lookup_feature_indices(counts, features)
    return indices, np.log2(
        1 + np.fromiter(counts.values(), float)[is_known]
    ) / _length_damping_factor(len(words))


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    """Return the grade and text of the ``sample_rows`` labelled texts with the smallest hashes."""
    max_grade = F.max("grade").cast("int").alias("grade")
    doc_grades = labels.filter(col("grade") >= 0).groupBy("doc_id").agg(max_grade)
    texts = select_with_doc_key(docs, "doc_id", text_or_empty().alias("text"))
    text_grades = texts.join(doc_grades, "doc_id").groupBy("text_hash").agg(max_grade)
    sampled_grades = materialize(text_grades.orderBy("text_hash").limit(sample_rows))
    return (
        texts.join(broadcast(sampled_grades), "text_hash")
        .dropDuplicates(["text_hash"])
        .select("grade", "text")
    )


def _select_enriched_features(
    doc_features: DataFrame, toxic_fraction: float
) -> np.ndarray:
    """Return the sorted hashes of features that are significantly overrepresented in toxic texts."""
    text_count = col("texts")
    toxic_count = col("toxic")
    stddev = sqrt(text_count * toxic_fraction * (1 - toxic_fraction))
    enriched = (
        doc_features.select("toxic", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.count("*").alias("texts"), count_if("toxic").alias("toxic"))
        .filter(toxic_count > 1)
        .filter(
            toxic_count * (1 - toxic_fraction)
            >= MIN_ENRICHMENT * (text_count - toxic_count) * toxic_fraction
        )
        .withColumn(
            "z_score", try_divide(toxic_count - text_count * toxic_fraction, stddev)
        )
        .filter(col("z_score") >= MIN_Z_SCORE)
    )
    return np.sort(enriched.select("feature").toArrow()["feature"].to_numpy())
