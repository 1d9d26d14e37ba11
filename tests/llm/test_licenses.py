"""Test that license matching with the rare-word index agrees with a brute-force search."""

import re

import pytest

from rollcall.llm import queries
from rollcall.llm.license_templates import BASE_TEMPLATES, TEMPLATES, LicenseTemplate
from rollcall.llm.licenses import find_licenses, compute_idf
from tests.llm.corpus import documents, make_edge_case_records, stored
from tests.support import to_multiset, dicts, rows

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def reference_phrase_positions(text):
    words = re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )
    return len(words), [
        (start, label)
        for start in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]


def get_label_scores(result):
    return {
        row["doc_id"]: {match["label"]: match["score"] for match in row["matches"]}
        for row in dicts(result)
    }


def test_matches_base_phrases_at_boundaries_and_in_edge_case_rows(spark):
    texts = [
        "MIT License",
        "license mit. CC cc-BY by; GNU general\npublic_LICENSE apache",
        "public license, gnu general public licenses, mit élicense, MİT license",
        "apache license " * 2000,
    ]
    records = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[0]),
        *make_edge_case_records(),
    ]

    actual = dicts(find_licenses(documents(spark, records), BASE_TEMPLATES))

    assert to_multiset(
        (
            row["doc_id"],
            row["n_words"],
            [(match["start"], match["label"]) for match in row["matches"]],
        )
        for row in actual
    ) == to_multiset(
        (doc_id, *reference_phrase_positions(text)) for doc_id, text in records
    )


def test_each_template_matches_its_own_text_in_a_block_comment(spark):
    records = [
        (i, "/* " + template.wording.replace(" ", "\n * "))
        for i, template in enumerate(TEMPLATES)
    ]

    scores = get_label_scores(find_licenses(documents(spark, records)))

    assert [scores[i][template.label] for i, template in enumerate(TEMPLATES)] == [
        1
    ] * len(TEMPLATES)


def test_key_phrases_are_required_and_other_words_are_scored_by_position(spark):
    template = LicenseTemplate(
        "zoo", "alpaca bison [camel of dingo] emu ferret [gecko]"
    )
    texts = [
        "x alpaca bison camel of dingo emu ferret gecko",
        "x alpaca OTHER camel of dingo emu ferret gecko",
        "x alpaca bison camel OTHER dingo emu ferret gecko",
        "x alpaca bison camel of dingo emu ferret OTHER",
        "x ferret emu camel of dingo bison alpaca gecko",
        *["of"] * 5,
    ]
    docs = documents(spark, enumerate(texts))

    scores = get_label_scores(find_licenses(docs, [template]))

    assert scores[0] == {"zoo": 1}
    assert 0.7 < scores[1]["zoo"] < 0.9
    assert scores[2] == scores[3] == {}
    assert scores[4] == {"zoo": 0.5}
    assert get_label_scores(find_licenses(docs, [template], min_score=0.51))[4] == {}


def test_rarer_words_have_higher_idf(spark):
    docs = documents(spark, [(1, "the the MIT"), (2, "The end"), (3, "the")])

    idf = compute_idf(docs, {"the", "mit", "gnu"})

    assert 0 < idf["the"] < idf["mit"] < idf["gnu"]


def test_rejects_template_without_key_phrase():
    with pytest.raises(ValueError, match="key phrases"):
        LicenseTemplate("vague", "some words")


def test_handles_empty_table(spark):
    assert find_licenses(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_search(spark, medium_dir):
    expected = []
    for doc_id, text in stored(medium_dir, "documents", "doc_id", "text"):
        n_words, matches = reference_phrase_positions(text)
        starts = [start for start, _ in matches] or [None]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append((doc_id, n_words, len(matches), starts[0], starts[-1], labels))

    result = queries.license_labels(spark, medium_dir).toArrow()

    assert rows(result, *result.column_names[:6]) == to_multiset(expected)
    assert ("gpl", "gpl,gpl-3.0", 1) in rows(result, "base_labels", "labels", "score")
    assert all((row["score"] > 0) == bool(row["labels"]) for row in dicts(result))
