"""Detect license notices with a positional inverted index of their rare words, in pure Spark SQL.

The first pass over the corpus computes the inverse document frequency (IDF) of each template word.
The index stores the highest-IDF words of each template and each key phrase, with their offsets.
The second pass looks up every occurrence of these words in each document. Postings that imply the
same start position for the same template are grouped into a candidate, which matches if all its key
phrases are in position and enough of the template's rare words are present. Common words are never
exploded into separate rows.
"""

import math
import string
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from rollcall.llm.license_templates import (
    LICENSE_WORD_PATTERN,
    TEMPLATES,
    LicenseTemplate,
)
from rollcall.llm.tables import DOC_KEY, select_with_doc_key, text_or_empty
from rollcall.operators.skew import skew_aware_join
from rollcall.sources.scratch import materialize

RARE_WORDS_PER_TEMPLATE = 6
# A word whose IDF is below this fraction of its template's highest IDF is too common to index.
MIN_RARITY = 0.25
MIN_SCORE = 0.5


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and all template ``matches`` in its text.

    Each match holds the ``start`` of its first key phrase (a 0-based word offset), ``template_no``,
    ``label`` and ``score``: the IDF-weighted fraction of the template's rare words found in their
    expected positions. Words outside key phrases may be substituted. Punctuation and ASCII case are
    ignored. A null or empty text has no words and no matches; duplicate rows get identical results.
    Long texts are not truncated, and empty input yields no rows.
    """
    idf = compute_idf(
        docs, {word for template in templates for word in template.words()}
    )
    postings = [
        posting
        for template_no, template in enumerate(templates)
        for posting in _build_postings(template_no, template, idf)
    ]
    max_phrase_length = max(
        len(phrase) for template in templates for phrase in template.key_phrases()
    )
    hits = _find_index_hits(
        col("words"),
        sorted({posting["word"] for posting in postings}),
        max_phrase_length,
    )
    docs_with_hits = materialize(
        select_with_doc_key(docs, "doc_id", _tokenize_text().alias("words")).select(
            *DOC_KEY,
            "doc_id",
            size("words").cast("long").alias("n_words"),
            hits.alias("hits")
        )
    )
    # The index is safe to broadcast: it has a few rows per template, regardless of corpus size.
    entries = (
        struct(*(lit(v).alias(k) for k, v in posting.items())) for posting in postings
    )
    index = broadcast(docs.sparkSession.range(1).select(inline(array(*entries))))
    return skew_aware_join(
        docs_with_hits,
        _match_templates(docs_with_hits, index, min_score),
        DOC_KEY,
        "left",
    ).select("doc_id", "n_words", coalesce("matches", array()).alias("matches"))


def compute_idf(docs: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute each word's smoothed IDF, which is positive even if the word occurs in every row."""
    present_words = array_intersect(lit(sorted(vocabulary)), _tokenize_text())
    # Append an empty-string sentinel to every row so that its count gives the total row count.
    grouped_by_word = docs.select(
        explode(array_append(present_words, "")).alias("word")
    ).groupBy("word")
    doc_frequencies = dict(grouped_by_word.count().collect())
    total_docs = doc_frequencies.get("", 0)
    return {
        word: math.log((total_docs + 1) / (doc_frequencies.get(word, 0) + 0.5))
        for word in vocabulary
    }


def _tokenize_text() -> Column:
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(LICENSE_WORD_PATTERN), 0)


def _build_postings(
    template_no: int, template: LicenseTemplate, idf: Mapping[str, float]
) -> Iterator[dict]:
    """Yield postings for a template's rare words, storing each key ``phrase`` on its rarest word."""
    words = template.words()
    phrases = template.key_phrases()

    def sort_by_idf_desc(offsets: range) -> list[int]:
        return sorted(offsets, key=lambda offset: -idf[words[offset]])

    phrase_by_anchor = {sort_by_idf_desc(phrase)[0]: phrase for phrase in phrases}
    rarest_offsets = sort_by_idf_desc(range(len(words)))[:RARE_WORDS_PER_TEMPLATE]
    min_idf = MIN_RARITY * idf[words[rarest_offsets[0]]]
    indexed_offsets = sorted(
        {
            *(offset for offset in rarest_offsets if idf[words[offset]] >= min_idf),
            *phrase_by_anchor,
        }
    )
    # Use integer weights so that sums do not depend on aggregation order.
    weights = {
        offset: math.ceil(1000 * idf[words[offset]]) for offset in indexed_offsets
    }
    for offset in indexed_offsets:
        phrase = phrase_by_anchor.get(offset, range(offset, offset))
        yield {
            "word": words[offset],
            "offset": offset - phrases[0].start,
            "weight": weights[offset],
            "phrase": " ".join(words[phrase.start : phrase.stop]),
            "phrase_words": len(phrase),
            "phrase_offset": offset - phrase.start,
            "template_no": template_no,
            "label": template.label,
            "template_weight": sum(weights.values()),
            "template_phrases": len(phrases),
        }


def _find_index_hits(
    words: Column, indexed_words: list[str], max_phrase_length: int
) -> Column:
    """Return each indexed word in a document with its ``position`` and surrounding ``context``."""

    def build_hit(position: Column) -> Column:
        context_start = greatest(position - max_phrase_length + 1, lit(0))
        return struct(
            get(words, position).alias("word"),
            position.alias("position"),
            F.slice(words, context_start + 1, 2 * max_phrase_length - 1).alias(
                "context"
            ),
            (position - context_start).alias("context_offset"),
        )

    positions = transform(
        words, lambda word, position: when(word.isin(indexed_words), position)
    )
    return transform(array_compact(positions), build_hit)


def _match_templates(
    docs_with_hits: DataFrame, index: DataFrame, min_score: float
) -> DataFrame:
    """Join hits to the index, group them by template and implied start, and verify each candidate."""
    phrase_start = col("context_offset") - col("phrase_offset") + 1
    candidate_phrase = when(
        phrase_start > 0, F.slice("context", phrase_start, col("phrase_words"))
    )
    is_phrase_match = (col("phrase_words") > 0) & (
        array_join(candidate_phrase, " ") == col("phrase")
    )
    template_columns = ["template_no", "label", "template_weight", "template_phrases"]
    start = (col("position") - col("offset")).cast("long").alias("start")
    match_struct = struct("start", "template_no", "label", "score")
    return (
        docs_with_hits.select(*DOC_KEY, inline("hits"))
        .join(index, "word")
        .select(
            *DOC_KEY,
            *template_columns,
            start,
            "offset",
            "weight",
            is_phrase_match.alias("in_place")
        )
        .distinct()
        .groupBy(*DOC_KEY, *template_columns, "start")
        .agg(
            (F.sum("weight") / col("template_weight")).alias("score"),
            count_if("in_place").alias("phrases"),
        )
        .filter(
            (col("phrases") == col("template_phrases")) & (col("score") >= min_score)
        )
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list(match_struct)).alias("matches"))
    )
