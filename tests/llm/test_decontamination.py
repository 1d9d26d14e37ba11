"""Test that tiling matches a naive greedy search and that seed filtering misses no matches."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollcall.llm import queries
from rollcall.llm.decontamination import (
    drop_contaminated,
    flag_contaminated,
    unchecked_items,
)
from rollcall.llm.tiling import greedy_string_tiling
from tests.llm.corpus import documents, make_edge_case_records, prose, stored
from tests.support import to_multiset, dicts, rows

WORDS = st.lists(st.integers(1, 3), max_size=45)


def reference_greedy_tiling(item, text, min_match):
    item, text, tiles = list(item), list(text), []
    while True:
        lengths = {}
        for item_pos in reversed(range(len(item))):
            for text_pos, word in enumerate(text):
                if word is not None and word == item[item_pos]:
                    lengths[item_pos, text_pos] = (
                        lengths.get((item_pos + 1, text_pos + 1), 0) + 1
                    )
        length = max(lengths.values(), default=0)
        if length < min_match:
            return tiles
        item_pos, text_pos = min(
            starts for starts in lengths if lengths[starts] == length
        )
        tiles.append((item_pos, text_pos, length))
        item[item_pos : item_pos + length] = text[text_pos : text_pos + length] = [
            None
        ] * length


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@given(WORDS, WORDS, WORDS, st.integers(1, 5))
def test_tiling_matches_reference(shared_words, item_words, text_words, min_match):
    item = item_words + shared_words
    text = shared_words + text_words + shared_words

    tiles = greedy_string_tiling(np.array(item), np.array(text), min_match)

    assert tiles == reference_greedy_tiling(item, text, min_match)


def test_tiling_handles_long_runs_of_one_word():
    assert greedy_string_tiling(np.ones(5000, int), np.ones(50_000, int), 4) == [
        (0, 0, 5000)
    ]


@pytest.mark.parametrize("broadcast_chars", [10**6, 1])
def test_detects_reordered_and_partial_items(spark, broadcast_chars):
    words = [f"w{i}" for i in range(40)]

    def join_spans(*spans):
        return " FILLER, ".join(" ".join(words[start:end]) for start, end in spans)

    records = [
        (1, f"{prose(1, 50)} {join_spans((0, 40)).upper()}!"),
        (2, join_spans((30, 40), (20, 30), (10, 20), (0, 10))),
        (3, join_spans((5, 15), (25, 35))),
        (4, join_spans((5, 15), (25, 34))),
        (5, join_spans(*((start, start + 3) for start in range(38)))),
        (6, join_spans(*[(0, 10)] * 4)),
        (7, "He said: five short words, all here."),
        (8, "five short words all gone, too short"),
    ]
    items = [
        (10, join_spans((0, 40))),
        (11, "five short words all here"),
        (12, "too short"),
    ]
    docs = documents(spark, records)
    benchmark = make_benchmark_df(spark, items + items[:1])

    flagged_df = flag_contaminated(docs, benchmark, broadcast_chars=broadcast_chars)
    clean_df = drop_contaminated(docs, benchmark, broadcast_chars=broadcast_chars)

    flags = dicts(flagged_df.orderBy("doc_id"))
    leaks = [
        [(leak["item_id"], leak["coverage"]) for leak in row["leaks"]] for row in flags
    ]
    assert leaks == [[(10, 1)], [(10, 1)], [(10, 0.5)], [], [], [], [(11, 1)], []]
    assert [tile["text_start"] for tile in flags[1]["leaks"][0]["tiles"]] == [
        33,
        22,
        11,
        0,
    ]
    assert rows(clean_df, "doc_id") == to_multiset([(4,), (5,), (6,), (8,)])


def test_detects_long_contiguous_match_despite_low_coverage(spark):
    words = [f"w{i}" for i in range(1000)]
    texts = [words[100:150], words[100:149], words[100:149] + words[500:549]]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = make_benchmark_df(spark, [(1, " ".join(words))])

    flagged_df = flag_contaminated(docs, benchmark).filter("contaminated")

    assert rows(flagged_df.selectExpr("doc_id", "leaks[0].coverage")) == to_multiset(
        [(0, 0.05)]
    )
    assert rows(drop_contaminated(docs, benchmark), "doc_id") == to_multiset(
        [(1,), (2,)]
    )


@pytest.mark.parametrize("broadcast_chars", [10**6, 1])
def test_handles_short_items_cjk_text_and_shared_instruction(
    spark, caplog, broadcast_chars
):
    # These questions are synthetic.
    question = "水在几度结冰？请说明原因。"
    instruction = prose(0, 17)
    items = [(1, question), (2, "Define osmotic pressure"), (3, "Yes")]
    items += [
        (item_id, f"{instruction} {prose(item_id, 8)}") for item_id in range(10, 60)
    ]
    texts = [
        f"今天老师问{question}大家都不会",
        "Yes: define osmotic pressure.",
        instruction,
        items[9][1],
    ]
    docs = documents(spark, enumerate(texts))
    benchmark = make_benchmark_df(spark, items)

    flagged_df = flag_contaminated(docs, benchmark, broadcast_chars=broadcast_chars)

    assert rows(flagged_df.select("doc_id", "leaks.item_id")) == to_multiset(
        enumerate([[1], [2], [], [16]])
    )
    assert rows(unchecked_items(benchmark)) == to_multiset([(3, "Yes")])
    assert "1 benchmark items are too short" in caplog.text


@pytest.mark.parametrize("broadcast_chars", [10**6, 1])
def test_handles_edge_case_documents_and_benchmark_items(spark, broadcast_chars):
    docs = documents(spark, make_edge_case_records())
    last_words = " ".join(prose(904, 30_000).split()[-30:])
    items = [(1, None), (2, ""), (3, "?!"), (None, prose(907, 30)), (4, last_words)]

    flagged_df = flag_contaminated(
        docs, make_benchmark_df(spark, items), broadcast_chars=broadcast_chars
    )
    clean_df = drop_contaminated(
        docs, make_benchmark_df(spark, items), broadcast_chars=broadcast_chars
    )

    assert rows(flagged_df.filter("contaminated"), "doc_id") == to_multiset(
        [(904,), (906,)]
    )
    assert rows(flagged_df.filter("NOT contaminated"), "doc_id") == rows(
        clean_df, "doc_id"
    )
    assert clean_df.columns == docs.columns
    assert clean_df.count() == len(make_edge_case_records()) - 2


@pytest.mark.parametrize("items", [[], [(1, "?")]])
def test_handles_empty_tables(spark, items):
    docs = documents(spark, [(1, "some text")])
    benchmark = make_benchmark_df(spark, items)

    assert rows(flag_contaminated(docs, benchmark)) == to_multiset([(1, False, [])])
    assert drop_contaminated(docs, benchmark).count() == 1
    assert flag_contaminated(docs.limit(0), benchmark).isEmpty()


def test_query_matches_all_pairs_tiling(spark, small_dir):
    def read_tokenized(table_name, id_col):
        records = stored(small_dir, table_name, id_col, "text")
        return [
            (record_id, re.findall(r"\w+", text.casefold()))
            for record_id, text in records
        ]

    expected = []
    items = sorted(read_tokenized("benchmark", "item_id"))
    for doc_id, text in read_tokenized("documents", "doc_id"):
        leaks = {}
        for item_id, item in items:
            covered = sum(
                length for *_, length in reference_greedy_tiling(item, text, 4)
            )
            if covered >= max(10, len(item) / 2):
                leaks[item_id] = covered / len(item)
        max_coverage = max(leaks.values(), default=0)
        expected.append((doc_id, bool(leaks), max_coverage, ",".join(map(str, leaks))))

    assert rows(queries.benchmark_leaks(spark, small_dir)) == to_multiset(expected)
    assert any(row[1] for row in expected)
