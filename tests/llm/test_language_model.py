"""Test context-tree weighting scores against a bit-by-bit, pure-Python reference."""

import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from math import exp, inf, lgamma, log, log10, pi, prod
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rollcall.llm import context_tree, language_model, queries
from rollcall.llm.language_model import score_texts
from rollcall.session import session_settings
from tests.llm.corpus import documents, make_edge_case_records, prose, stored
from tests.support import dicts

COUNT_COLUMNS = ("held_out", "n_tokens", "n_known", "train_tokens")


def tokenize(text: str | None) -> list[bytes]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), b"E"]


def count_ngrams(text: str | None, depth: int) -> Counter:
    padded = b"S" * depth + b" ".join(tokenize(text))
    return Counter(padded[end - depth : end + 1] for end in range(depth, len(padded)))


def to_bit_decisions(ngram: bytes) -> list[tuple[bytes, str, int]]:
    bits = f"{ngram[-1]:08b}"
    return [(ngram[:-1], bits[:pos], int(bits[pos])) for pos in range(8)]


class ReferenceContextTree:
    """Reference model where P(bit) is the weighted P(training data + bit) / P(training data)."""

    def __init__(self, texts: list[str | None], depth: int):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.log_children = defaultdict(float)
        for ngram, count in sum(
            (count_ngrams(text, depth) for text in texts), Counter()
        ).items():
            for context, bit_prefix, bit in to_bit_decisions(ngram):
                for start in range(depth + 1):
                    self.counts[context[start:], bit_prefix][bit] += count
        for context, bit_prefix in sorted(self.counts, key=lambda node: -len(node[0])):
            if context:
                self.log_children[context[1:], bit_prefix] += self.log_weighted(
                    context, bit_prefix
                )

    def log_weighted(self, context, bit_prefix, bit=None, child_log_ratio=0.0) -> float:
        zeros, ones = self.counts[context, bit_prefix]
        zeros = zeros + (bit == 0)
        ones = ones + (bit == 1)
        log_kt = (
            lgamma(zeros + 0.5)
            + lgamma(ones + 0.5)
            - lgamma(zeros + ones + 1)
            - log(pi)
        )
        if len(context) == self.depth:
            return log_kt
        smaller, greater = sorted(
            [log_kt, self.log_children[context, bit_prefix] + child_log_ratio]
        )
        return greater + log((1 + exp(smaller - greater)) / 2)

    def score(self, text: str | None) -> float:
        total = 0.0
        for ngram, count in count_ngrams(text, self.depth).items():
            for context, bit_prefix, bit in to_bit_decisions(ngram):
                log_ratio = 0.0
                for node in (
                    (context[start:], bit_prefix) for start in range(self.depth + 1)
                ):
                    log_ratio = self.log_weighted(
                        *node, bit, log_ratio
                    ) - self.log_weighted(*node)
                total += count * log_ratio
        return total / log(10)


def reference_baselines(records: list[tuple], is_held_out) -> list[tuple]:
    counts = Counter(
        token
        for doc_id, text in records
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    smoothed_total = counts.total() + len(counts) + 1
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            smoothed_total - len(counts) - 1,
            sum(
                log10((counts[token] + 1) / smoothed_total) for token in tokenize(text)
            ),
        )
        for doc_id, text in records
    ]


def assert_close(result, columns: tuple[str, ...], expected: list[tuple]) -> None:
    def sort_by_doc_id(records):
        return sorted(
            (inf if doc_id is None else doc_id, *rest) for doc_id, *rest in records
        )

    actual = [
        tuple(row[name] for name in ("doc_id", *columns)) for row in dicts(result)
    ]
    np.testing.assert_allclose(
        sort_by_doc_id(actual), sort_by_doc_id(expected), rtol=1e-9
    )


def test_kt_estimate_equals_product_of_add_half_probabilities():
    bits = [0, 1, 1, 0, 1, 1, 1]
    probabilities = (
        Fraction(2 * bits[:i].count(bit) + 1, 2 * i + 2) for i, bit in enumerate(bits)
    )

    log_probs = context_tree.kt_log_probability(
        np.array([2.0, 0.0]), np.array([5.0, 0.0])
    )

    assert np.exp(log_probs) == pytest.approx([float(prod(probabilities)), 1])


@pytest.mark.parametrize(("depth", "common_bytes"), [(2, 0), (4, 20_000)])
def test_scores_match_reference_regardless_of_batching(
    spark, monkeypatch, depth, common_bytes
):
    def is_held_out(doc_id):
        return doc_id is not None and doc_id % 2 == 1

    records = [
        *make_edge_case_records(),
        (1, "Unseen QUIZ ÉÀ s e S E"),
        (2, "a A\ta\n\nS E e "),
    ]
    docs = documents(spark, records)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 5_000)
    monkeypatch.setattr(context_tree, "CHUNK_GRAMS", 300)

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}
    ):
        result = score_texts(docs, col("doc_id") % 2 != 0, depth, common_bytes)

    tree = ReferenceContextTree(
        [text for doc_id, text in records if not is_held_out(doc_id)], depth
    )
    expected = [
        (*baseline, count_ngrams(text, depth).total(), tree.score(text))
        for baseline, (_, text) in zip(
            reference_baselines(records, is_held_out), records
        )
    ]
    assert_close(result, (*COUNT_COLUMNS, "base_score", "n_bytes", "score"), expected)


def test_held_out_text_has_lower_bits_per_byte_than_reversed_text(spark):
    records = [(doc_id, prose(doc_id, 400)) for doc_id in range(30)] + [
        (30, prose(29, 400)[::-1])
    ]

    scores = score_texts(documents(spark, records), col("doc_id") >= 29)

    bits_per_byte = {row["doc_id"]: row["bits_per_byte"] for row in dicts(scores)}
    assert bits_per_byte[29] < 2.3 and bits_per_byte[30] > 2 * bits_per_byte[29]


def test_untrained_model_scores_eight_bits_per_byte_and_empty_input_returns_no_rows(
    spark,
):
    docs = documents(spark, [(1, "two words"), (2, None)])

    untrained_scores = score_texts(docs, lit(True))

    expected = [(1, True, 3, 0, 0, 0.0, 8.0), (2, True, 1, 0, 0, 0.0, 8.0)]
    assert_close(
        untrained_scores, (*COUNT_COLUMNS, "base_score", "bits_per_byte"), expected
    )
    assert not dicts(score_texts(docs.limit(0)))


def test_query_holds_out_one_seventh_and_scores_low_bits_per_byte(spark, small_dir):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 == 2

    result = queries.text_likelihoods(spark, small_dir)

    records = stored(small_dir, "documents", "doc_id", "text")
    assert_close(
        result,
        (*COUNT_COLUMNS, "base_score"),
        reference_baselines(records, is_held_out),
    )
    assert median(row["bits_per_byte"] for row in dicts(result) if row["held_out"]) < 3
