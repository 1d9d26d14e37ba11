"""Test that mix targets match a reference allocation and each source is sampled to its budget."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import length, lit, xxhash64

from rollcall.llm import queries
from rollcall.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    assign_round_robin_weights,
)
from tests.llm.corpus import documents, make_edge_case_records, prose, stored
from tests.support import to_multiset, dicts, rows


def count_words(text):
    return len((text or "").encode().split())


def reference_targets(records):
    sizes = Counter()
    for _, text, source in records:
        sizes[source] += count_words(text)
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets, remaining = {}, Fraction(3, 2) * sizes.total()
    while True:
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not capped_sources:
            return sizes, targets | shares
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            remaining -= targets[name]
            del weights[name]


def assert_plan_matches_targets(plan, records):
    sizes, targets = reference_targets(records)
    plan_by_doc_id = {row["doc_id"]: row for row in dicts(plan)}
    sampled_words = Counter()
    assert len(plan_by_doc_id) == len(records)
    for doc_id, text, source in records:
        row, epochs = plan_by_doc_id[doc_id], targets[source] // max(sizes[source], 1)
        assert (row["size"], row["source_size"]) == (count_words(text), sizes[source])
        assert row["target"] == pytest.approx(float(targets[source]))
        assert epochs * row["size"] <= row["taken"] <= min(epochs + 1, 2) * row["size"]
        sampled_words[source] += row["taken"]
    assert all(
        abs(sampled_words[source] - targets[source]) <= 0.5 for source in targets
    )


def make_skewed_records():
    sources = ["hot"] * 6 + ["Z", "a", "", "é", "😀", "～", None]
    records = [
        (doc_id, prose(doc_id, doc_id % 40), sources[doc_id % 13])
        for doc_id in range(400)
    ]
    return [*records, (400, None, "silent")]


def test_plan_matches_sequential_sampling_in_hash_order(spark):
    records = make_skewed_records()
    docs, (sizes, targets) = documents(spark, records), reference_targets(records)
    sort_key = xxhash64(lit(MixConfig().seed), "doc_id", "text")
    ordered_rows = docs.orderBy(sort_key).select("doc_id", "text", "source").collect()

    plan = plan_mix(docs, assign_round_robin_weights(docs, (5, 2, 1)))

    sampled_words = Counter()
    for source in filter(sizes.get, sizes):
        doc_sizes = [
            (doc_id, count_words(text))
            for doc_id, text, doc_source in ordered_rows
            if doc_source == source
        ]
        remaining = int(targets[source] + Fraction(1, 2))
        doc_iter = cycle(doc_sizes)
        while remaining:
            doc_id, size = next(doc_iter)
            sampled_words[doc_id] += min(size, remaining)
            remaining -= min(size, remaining)
    assert rows(plan, "doc_id", "taken") == to_multiset(
        (doc_id, sampled_words[doc_id]) for doc_id, *_ in records
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    weights = assign_round_robin_weights(
        documents(spark, make_skewed_records()), (5, 2, 1)
    )

    sorted_sources = ["", "Z", "a", "hot", "silent", "é", "～", "😀", None]
    assert rows(weights) == to_multiset(zip(sorted_sources, cycle([5, 2, 1])))


def test_plan_meets_targets_regardless_of_partitioning(spark):
    docs = documents(spark, make_skewed_records())
    weights = assign_round_robin_weights(docs, (5, 2, 1))

    plan = plan_mix(docs, weights)

    assert_plan_matches_targets(plan, make_skewed_records())
    assert rows(
        plan_mix(docs.repartition(5), weights, MixConfig(range_rows=7))
    ) == rows(plan)
    assert rows(plan_mix(docs, weights, MixConfig(seed=1))) != rows(plan)


def test_mixed_word_counts_match_plan(spark):
    texts = {doc_id: text for doc_id, text, _ in make_skewed_records()}
    docs = documents(spark, make_skewed_records()).withColumn("n_chars", length("text"))
    weights = assign_round_robin_weights(docs, (5, 2, 1))

    mixed = dicts(mix_documents(docs, weights))
    sampled_words = Counter()

    for row in mixed:
        sampled_words[row["doc_id"]] += count_words(row["text"])
        assert texts[row["doc_id"]].startswith(row["text"])
        assert row["n_chars"] == len(row["text"])
    assert sampled_words == Counter(
        {row["doc_id"]: row["taken"] for row in dicts(plan_mix(docs, weights))}
    )
    assert len({(row["doc_id"], row["epoch"]) for row in mixed}) == len(mixed)


def test_excludes_unweighted_sources_and_caps_epochs(spark):
    docs = documents(
        spark, [(1, "a b", "wanted"), (2, "c d e f", "unlisted"), (3, "g", "muted")]
    )
    weight_rows = [("wanted", 1), ("muted", -1), ("absent", 9)]
    weights = spark.createDataFrame(weight_rows, ["source", "weight"])

    assert rows(plan_mix(docs, weights), "doc_id", "taken") == to_multiset(
        [(1, 4), (2, 0), (3, 0)]
    )


@pytest.mark.parametrize(
    "records", [make_edge_case_records(), [(1, "a b c d")] * 3, [(1, None)], []]
)
def test_handles_edge_case_rows_and_empty_tables(spark, records):
    docs = documents(spark, records)
    weights = assign_round_robin_weights(docs, (1,))

    plan = dicts(plan_mix(docs, weights))
    mixed = mix_documents(docs, weights)

    sampled_words = sum(row["taken"] for row in plan)
    assert len(plan) == len(records)
    assert sampled_words == pytest.approx(
        1.5 * sum(count_words(text) for _, text in records), abs=1.5
    )
    assert sum(count_words(row["text"]) for row in dicts(mixed)) == sampled_words
    assert sorted(mixed.columns) == sorted(docs.columns)


def test_query_meets_targets(spark, medium_dir):
    records = stored(medium_dir, "documents", "doc_id", "text", "source")

    assert_plan_matches_targets(queries.source_mix(spark, medium_dir), records)
