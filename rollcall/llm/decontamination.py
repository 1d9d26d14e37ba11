"""Detect benchmark contamination in a corpus, even if an item's sentences are reordered or split up.

A *seed* is a word n-gram whose length is the minimum tile length. Document seeds are joined to
benchmark seeds to find candidate pairs. If the shared seeds cover enough of an item, the pair is
verified with string tiling, and the fraction of the item covered by tiles determines the result.

The benchmark's size is measured first. A small benchmark is broadcast as an index, so no text is
shuffled. For a larger one, only a fixed-size bitmap filter is broadcast; seeds that pass the filter
are joined as DataFrames, and a second scan fetches the candidate texts for tiling. Seeds shared by
many items are excluded from both the index and the bitmap to avoid join explosion.
"""

import logging

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from rollcall.llm.seed_index import (
    BenchmarkItem,
    ContaminationRule,
    SeedIndex,
    tokenize,
)
from rollcall.llm.sequences import word_hashes
from rollcall.llm.tables import (
    DOC_KEY,
    join_with_auto_broadcast,
    select_with_doc_key,
    text_predicate,
    row_struct,
    text_or_empty,
)
from rollcall.llm.tiling import karp_rabin_hashes
from rollcall.operators.rowwise import Rows, map_rows
from rollcall.operators.skew import skew_aware_join
from rollcall.sources.scratch import materialize, materialized
from rollcall.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

MAX_BROADCAST_CHARS = 8 << 20
BITMAP_BITS = 1 << 27
LEAK_SCHEMA = (
    "doc long, text_hash long, item_id long, coverage double, "
    "tiles array<struct<item_start: int, text_start: int, length: int>>"
)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    broadcast_chars: int = MAX_BROADCAST_CHARS,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its ``leaks`` sorted by ``item_id``.

    Each leak holds the item's ``coverage`` and the matching ``tiles``, whose positions are 0-based
    offsets into the output of ``tokenize``. ``benchmark`` must have ``item_id`` and ``text``
    columns; its duplicate rows count once. Null and empty texts on either side never match, and
    long texts are not truncated. An empty corpus yields no rows, and an empty benchmark yields no
    leaks. ``broadcast_chars`` limits the size of the broadcast index and does not affect results.
    """
    items, total_chars = _prepare_benchmark_items(benchmark, rule)
    if total_chars > broadcast_chars:
        leaks = _find_leaks_by_join(docs, items, rule)
    elif total_chars:
        leaks = _find_leaks_by_index(docs, _build_seed_index(items, rule))
    else:
        leaks = create_empty_df(docs.sparkSession, LEAK_SCHEMA)

    leak_struct = struct("item_id", "coverage", "tiles")
    leaks_by_doc = leaks.groupBy(*DOC_KEY).agg(
        sort_array(collect_set(leak_struct)).alias("leaks")
    )
    return skew_aware_join(
        select_with_doc_key(docs, "doc_id"), leaks_by_doc, DOC_KEY, "left"
    ).select(
        "doc_id",
        col("leaks").isNotNull().alias("contaminated"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    broadcast_chars: int = MAX_BROADCAST_CHARS,
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, preserving all columns."""
    items, total_chars = _prepare_benchmark_items(benchmark, rule)
    if total_chars > broadcast_chars:
        contaminated_keys = materialize(
            _find_leaks_by_join(docs, items, rule).select(*DOC_KEY).distinct()
        )
        return join_with_auto_broadcast(
            select_with_doc_key(docs, row_struct()),
            contaminated_keys,
            DOC_KEY,
            "left_anti",
        ).select("row.*")
    return (
        docs.filter(~text_predicate(_build_seed_index(items, rule).has_leak))
        if total_chars
        else docs
    )


def unchecked_items(
    benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the benchmark rows that are too short to check. Decontamination logs their count."""
    return benchmark.filter(text_predicate(rule.is_too_short))


def _hash_seeds(hashes: np.ndarray, length: int) -> np.ndarray:
    return karp_rabin_hashes(hashes, length).view(np.int64)


def _prepare_benchmark_items(
    benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, int]:
    """Return the checkable items with their boilerplate seed offsets, and their total characters."""

    def extract_seeds(rows: Rows) -> Rows:
        for item_hash, item_id, text in rows:
            seeds = _hash_seeds(word_hashes(tokenize(text)), rule.min_match)
            yield item_hash, item_id, None if rule.is_too_short(text) else text, seeds

    hashed_items = benchmark.select(
        xxhash64("text"), "item_id", text_or_empty().alias("text")
    )
    schema = "item_hash long, item_id long, wording string, seeds array<long>"
    items_with_seeds = materialize(map_rows(hashed_items, extract_seeds, schema))
    text_length = F.length("wording")
    total_chars, unchecked_count = items_with_seeds.agg(
        F.sum(text_length), count_if(text_length.isNull())
    ).first()
    if unchecked_count:
        logger.warning(
            "%d benchmark items are too short to check; see unchecked_items",
            unchecked_count,
        )

    seeds = items_with_seeds.select(
        "item_hash", posexplode("seeds").alias("start", "seed")
    )
    items_per_seed = seeds.groupBy("seed").agg(
        count_distinct("item_hash").alias("items")
    )
    boilerplate_seeds = skew_aware_join(
        seeds, items_per_seed.filter(col("items") > rule.max_sharing_items), ["seed"]
    )
    boilerplate_starts = boilerplate_seeds.groupBy("item_hash").agg(
        collect_set("start").alias("stock_starts")
    )
    items = (
        items_with_seeds.dropna(subset="wording")
        .drop("seeds")
        .join(boilerplate_starts, "item_hash", "left")
    )
    return (
        items.withColumn("stock_starts", coalesce("stock_starts", array())),
        total_chars or 0,
    )


def _build_seed_index(items: DataFrame, rule: ContaminationRule) -> SeedIndex:
    rows = items.select("item_id", "wording", "stock_starts").collect()
    return SeedIndex(
        [
            BenchmarkItem(item_id, tokenize(text), starts)
            for item_id, text, starts in rows
        ],
        rule,
    )


def _find_leaks_by_index(docs: DataFrame, index: SeedIndex) -> DataFrame:
    def find_leaks(rows: Rows) -> Rows:
        for doc, text_hash, text in rows:
            for leak in index.leaks(text):
                yield doc, text_hash, *leak

    return materialize(
        map_rows(
            select_with_doc_key(docs, text_or_empty().alias("text")),
            find_leaks,
            LEAK_SCHEMA,
        )
    )


def _find_leaks_by_join(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Join on seeds, then tile the pairs that could match enough of an item's non-boilerplate words."""

    def extract_distinctive_seeds(rows: Rows) -> Rows:
        for item_hash, text, starts in rows:
            item = BenchmarkItem(None, tokenize(text), starts)
            is_distinctive = item.own_words(rule.min_match)
            length = min(rule.min_match, len(item.words))
            seeds = _hash_seeds(word_hashes(item.words), length)[
                sliding_window_view(is_distinctive, length).any(1)
            ]
            yield item_hash, length, int(
                min(rule.words_needed(is_distinctive.sum()), rule.long_match)
            ), seeds

    def probe_bitmap(rows: Rows) -> Rows:
        for doc, text_hash, text in rows:
            hashes = word_hashes(tokenize(text))
            seeds = np.unique(
                np.concatenate([_hash_seeds(hashes, length) for length in seed_lengths])
            )
            word_index, bit_index = np.divmod(seeds % BITMAP_BITS, 64)
            yield doc, text_hash, seeds[bitmap.value[word_index] >> bit_index & 1 == 1]

    def verify_candidates(rows: Rows) -> Rows:
        for doc, text_hash, text, item_id, item_text, starts in rows:
            for leak in SeedIndex(
                [BenchmarkItem(item_id, tokenize(item_text), starts)], rule
            ).leaks(text):
                yield doc, text_hash, *leak

    texts = select_with_doc_key(docs, text_or_empty().alias("text"))
    exploded_seed = explode("seed")
    unique_items = items.select("item_hash", "wording", "stock_starts").dropDuplicates(
        ["item_hash"]
    )
    schema = "item_hash long, length int, needed int, seed array<long>"
    with materialized(
        map_rows(unique_items, extract_distinctive_seeds, schema).withColumn(
            "seed", exploded_seed
        )
    ) as item_seeds:
        seed_lengths = [
            length for (length,) in item_seeds.select("length").distinct().collect()
        ]
        bitmap = docs.sparkSession.sparkContext.broadcast(
            _build_seed_bitmap(item_seeds)
        )
        doc_seeds = map_rows(
            texts, probe_bitmap, "doc long, text_hash long, seed array<long>"
        )
        candidate_pairs = materialize(
            doc_seeds.withColumn("seed", exploded_seed)
            .join(item_seeds, "seed")
            .groupBy(*DOC_KEY, "item_hash")
            .agg((F.sum("length") >= F.min("needed")).alias("may_leak"))
            .filter("may_leak")
        )
    candidate_texts = texts.join(candidate_pairs, list(DOC_KEY)).join(
        items, "item_hash"
    )
    candidate_texts = candidate_texts.select(
        *DOC_KEY, "text", "item_id", "wording", "stock_starts"
    )
    return materialize(map_rows(candidate_texts, verify_candidates, LEAK_SCHEMA))


def _build_seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """Build a bitmap of 64-bit words in which each ``seed`` sets bit ``seed % BITMAP_BITS``."""
    bit_position = pmod("seed", lit(BITMAP_BITS)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_position % 64)
    word_indices, word_values = (
        seeds.groupBy(shiftright(bit_position, 6))
        .agg(bit_or(bit_mask))
        .toArrow()
        .columns
    )
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[word_indices.to_numpy()] = word_values.to_numpy()
    return bitmap
