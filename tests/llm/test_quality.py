"""Tests that text counts match the reference SQL and compression bands reject repetition and noise."""

import base64
import random
import statistics

import pytest

from rollcall.llm import queries
from rollcall.llm.quality import (
    IQR_MULTIPLIER,
    MIN_QUARTILE_RANGE,
    CompressionBands,
    assess_quality,
    fit_compression_bands,
)
from rollcall.llm.statements import TEXT_COUNTS_SQL
from tests.llm.corpus import (
    documents,
    make_edge_case_records,
    query_documents,
    prose,
    stored,
)
from tests.support import to_multiset, dicts, get_sample_data_dir, rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def make_random_base64(n_words):
    """Generate synthetic text of random Base64 words."""
    rng = random.Random(n_words)
    return " ".join(
        base64.b64encode(rng.randbytes(18)).decode() for _ in range(n_words)
    )


def make_similar_words(n_words):
    """Generate nearly identical words with no repeated word trigram."""
    return " ".join(f"the-same-long-word-with-a-number-{i}" for i in range(n_words))


def test_counts_match_hand_computed_values(spark):
    text = "é b c\n\n \né b c\n \né b c \n<#>\x0bx\xa0y"

    assert rows(
        assess_quality(documents(spark, [(1, text)])), *COUNT_COLUMNS
    ) == to_multiset([(11, 15, 3, 1, 9)])


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_repeated, n_unique):
        repeated_words = [f"r{i}" for i in range(n_repeated)]
        return " ".join(
            [*repeated_words, *(f"s{i}" for i in range(n_unique)), *repeated_words]
        )

    texts = [make_text(0, 49), make_text(0, 50), make_text(25, 50), make_text(25, 49)]

    actual = rows(
        assess_quality(documents(spark, enumerate(texts))), "doc_id", "base_failed"
    )

    assert actual == to_multiset(enumerate([True, False, False, True]))


def test_bands_reject_documents_that_pass_base_rules(spark):
    expected_faults = {
        make_similar_words(200): "repetitive",
        make_random_base64(60): "incompressible",
        make_random_base64(3000): "incompressible",
        f"{prose(1, 900)} {make_similar_words(110)}": "repetitive_chunks",
        f"{make_random_base64(300)} {make_similar_words(150)}": "incompressible_chunks",
        f"{prose(2, 3000)} {make_random_base64(50)}": None,
        **{prose(size, size): None for size in (50, 200, 1000, 50_000)},
    }

    actual = dicts(
        assess_quality(documents(spark, enumerate(expected_faults))).orderBy("doc_id")
    )

    assert not any(row["base_failed"] for row in actual)
    assert [row["band_fault"] for row in actual] == list(expected_faults.values())
    assert [row["kept"] for row in actual] == [
        fault is None for fault in expected_faults.values()
    ]


def test_handles_edge_cases_and_empty_input(spark):
    result_df = assess_quality(documents(spark, make_edge_case_records()))

    expected = [
        (doc_id, bool(text and text.strip()))
        for doc_id, text in make_edge_case_records()
    ]
    assert rows(result_df, "doc_id", "kept") == to_multiset(expected)
    assert rows(
        result_df.filter("doc_id = 901"), *COUNT_COLUMNS, "ratio"
    ) == to_multiset([(0, 0, 0, 0, 0, None)])
    assert assess_quality(documents(spark, [])).isEmpty()


def test_fitted_bands_adapt_to_corpus_and_ignore_duplicates(spark):
    high_entropy = [(doc_id, make_random_base64(100 + doc_id)) for doc_id in range(200)]
    duplicates = [(doc_id, make_similar_words(110)) for doc_id in range(1000, 2000)]
    docs_df = documents(spark, high_entropy + duplicates)

    bands = fit_compression_bands(
        documents(spark, high_entropy + duplicates + make_edge_case_records())
    )

    assert assess_quality(docs_df).filter("kept").isEmpty()
    assert rows(assess_quality(docs_df, bands).filter("kept"), "doc_id") == to_multiset(
        zip(range(200))
    )


def test_ratios_and_limits_match_reference_quartiles_despite_near_duplicates(spark):
    texts = [
        prose(doc_id, 500).encode()[:2048].decode(errors="ignore")
        for doc_id in range(201)
    ]
    compress = CompressionBands().compressor().compress
    ratios = [len(compress(text.encode())) / len(text.encode()) for text in texts]
    q1, _, q3 = statistics.quantiles(ratios, method="inclusive")
    margin = IQR_MULTIPLIER * max(q3 - q1, MIN_QUARTILE_RANGE)
    near_duplicates = [
        f"{make_similar_words(57)} {i % 10}" + "!" * (i // 10) for i in range(100)
    ]
    docs_df = documents(spark, enumerate(texts + near_duplicates))

    bands = fit_compression_bands(docs_df)

    assert bands.limits_at(2048) == pytest.approx([q1 - margin, q3 + margin], abs=0.005)
    result_df = assess_quality(docs_df, bands)
    assert rows(result_df.filter("doc_id <= 200"), "doc_id", "ratio") == to_multiset(
        enumerate(ratios)
    )
    assert set(rows(result_df.filter("doc_id > 200"), "band_fault")) == {
        ("repetitive",)
    }


def test_fit_returns_default_bands_with_too_few_documents(spark):
    assert (
        fit_compression_bands(documents(spark, make_edge_case_records()))
        == CompressionBands()
    )
    assert fit_compression_bands(documents(spark, [])) == CompressionBands()


def test_fitted_bands_reject_low_quality_documents_more_often(spark):
    data_dir = get_sample_data_dir("sf0.1")
    docs_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )

    result_df = (
        assess_quality(docs_df, fit_compression_bands(docs_df))
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )

    confusion_matrix = rows(result_df, "quality", "kept")
    assert confusion_matrix[0, False] > 0.25 * confusion_matrix[0, True]
    assert confusion_matrix[1, False] < 0.005 * confusion_matrix[1, True]


def test_query_matches_reference_sql_and_keeps_high_quality_documents(
    spark, medium_dir
):
    labels = stored(medium_dir, "labels", "doc_id", "quality")
    high_quality_ids = {doc_id for doc_id, quality in labels if quality}
    expected = query_documents(medium_dir, TEXT_COUNTS_SQL)

    actual = queries.text_quality(spark, medium_dir).toArrow()

    assert rows(actual, *expected.column_names) == rows(expected)
    assert all(
        row["kept"] != row["base_failed"]
        for row in dicts(actual)
        if row["doc_id"] in high_quality_ids
    )
