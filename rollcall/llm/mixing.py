"""Mix corpus sources according to target weights, with exact word budgets.

Each document gets a deterministic sampling key (``draw``), a seeded hash of its id and text. A
source contributes zero or more full epochs, followed by a partial epoch that takes documents in key
order until the word budget is met, truncating the last one. That cutoff is found with prefix sums
of word counts over key ranges, so no single task has to sort a large source. The cutoff table has
one row per source and can be applied without shuffling the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    when,
    xxhash64,
)

from rollcall.llm.tables import (
    WORD_PATTERN,
    join_with_auto_broadcast,
    row_struct,
    text_or_empty,
    replace_text,
)
from rollcall.operators.skew import with_running_aggregates, scan_in_ranges, sum_before
from rollcall.sources.scratch import materialize

WORD_END_PATTERN = r"(?<=\S)(?=\s)"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    Attributes:
        volume: Target size of the mix, as a multiple of the corpus word count.
        max_epochs: Maximum number of passes over any source.
        seed: Seed for the sampling key.
        range_rows: Target number of a source's documents sorted per task. Does not affect results.
    """

    volume: float = 1.5
    max_epochs: float = 2
    seed: int = 0
    range_rows: int = 4096


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("source_key", _source_key())
    ranked = scan_in_ranges(sources, [], ["source_key"], rank=sum_before(lit(1)))
    weight = get(lit(list(weight_cycle)), (col("rank") % len(weight_cycle)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the number of words sampled from each row across all epochs.

    Returns ``doc_id``, ``size`` (word count), the source's ``source_size`` and ``target``, and
    ``taken`` (words sampled). For each source, ``taken`` sums to the rounded target. Any budget a
    source cannot fill within ``max_epochs`` is redistributed to the other sources by weight.

    ``weights`` must have ``source`` and ``weight`` columns. Null is treated as a regular source.
    Sources without a positive weight contribute no words, and a source with multiple weights uses
    the maximum.

    Null text counts as zero words, and long text is counted in full. Duplicate rows are counted
    separately; at the cutoff, they split the remaining words equally, rounded down. Empty input
    returns no rows.
    """
    word_counts = materialize(
        _with_sampling_key(docs, config, "doc_id", _count_words(text_or_empty()))
    )
    sampled_words = col("epochs") * col("size") + _partial_epoch_words(col("size"))
    return join_with_auto_broadcast(
        word_counts,
        _compute_epoch_cutoffs(word_counts, weights, config),
        ["source_key"],
        "inner",
    ).select("doc_id", "size", "source_size", "target", sampled_words.alias("taken"))


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mix described by :func:`plan_mix`, with one row per document and ``epoch``.

    All input columns are preserved, except that an existing ``epoch`` column is replaced. The text
    at each source's cutoff is truncated after the last sampled word. Rows with no words are dropped.
    """
    cutoffs = _compute_epoch_cutoffs(
        materialize(_with_sampling_key(docs, config, _count_words(text_or_empty()))),
        weights,
        config,
    )
    text = col("row.text")
    epochs = col("epochs")
    cutoff_words = col("cut_words").cast("int")
    num_copies = epochs + (_partial_epoch_words(lit(1)) > 0).cast("int")
    is_cutoff = (col("epoch") == epochs) & (col("draw") == col("cut_draw"))
    truncated_text = array_join(
        F.slice(split(text, WORD_END_PATTERN, cutoff_words + 1), 1, cutoff_words), ""
    )
    row = when(is_cutoff, replace_text(docs, truncated_text)).otherwise(col("row"))
    return (
        join_with_auto_broadcast(
            _with_sampling_key(docs.drop("epoch"), config, row_struct()),
            cutoffs,
            ["source_key"],
            "inner",
        )
        .filter(text.rlike(WORD_PATTERN) & (num_copies > 0))
        .withColumn("epoch", explode(sequence(lit(0), num_copies - 1)))
        .select(row.alias("row"), "epoch")
        .select("row.*", "epoch")
    )


def _source_key() -> Column:
    """Return a non-null join key that preserves source order, with nulls last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))


def _count_words(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long").alias("size")


def _with_sampling_key(
    docs: DataFrame, config: MixConfig, *columns: Column | str
) -> DataFrame:
    sampling_key = xxhash64(
        lit(config.seed), col("doc_id").cast("long"), text_or_empty()
    )
    return docs.select(
        _source_key().alias("source_key"), sampling_key.alias("draw"), *columns
    )


def _partial_epoch_words(word_count: Column) -> Column:
    sampling_key = col("draw")
    cutoff_key = col("cut_draw")
    return (
        when(sampling_key < cutoff_key, word_count)
        .when(sampling_key == cutoff_key, col("cut_words"))
        .otherwise(0)
    )


def _compute_source_targets(
    word_counts: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's target word count by weighted water-filling.

    The allocation per unit of weight increases until no additional source reaches its cap.
    """
    source_weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.max("weight").alias("weight")
    )
    sources = materialize(
        word_counts.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"), count("*").alias("source_rows"))
        .join(source_weights, "source_key", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    weight = col("weight")
    max_words = col("source_size") * float(config.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= words_per_weight * weight
        remaining_budget = config.volume * F.sum("source_size") - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            remaining_budget / F.sum(when(~is_capped & (weight > 0), weight))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(max_words, words_per_weight * weight)
            )
        words_per_weight = next_words_per_weight


def _compute_epoch_cutoffs(
    word_counts: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's number of full ``epochs`` and the cutoff of its partial epoch.

    ``cut_draw`` is the last document's sampling key and ``cut_words`` the words to keep from it.
    """
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    sources = materialize(
        _compute_source_targets(word_counts, weights, config).select(
            "source_key",
            "source_size",
            "target",
            call_function("div", budget, epoch_size).alias("epochs"),
            (budget % epoch_size).alias("rest"),
            ceil(col("source_rows") / config.range_rows).alias("ranges"),
        )
    )
    key_totals = word_counts.groupBy("source_key", "draw").agg(
        F.sum("size").alias("size"), count("*").alias("copies")
    )
    with_budgets = join_with_auto_broadcast(
        key_totals,
        sources.select("source_key", "rest", "ranges"),
        ["source_key"],
        "inner",
    )
    range_id = floor((col("draw") / 2.0**64 + 0.5) * col("ranges"))
    prefix_sums = with_running_aggregates(
        with_budgets, ["source_key"], ["draw"], range_id, before=sum_before(col("size"))
    )
    remaining_words = col("rest") - col("before")
    cutoffs = prefix_sums.filter(remaining_words.between(1, col("size"))).select(
        "source_key",
        col("draw").alias("cut_draw"),
        call_function("div", remaining_words, col("copies")).alias("cut_words"),
    )
    return materialize(
        sources.drop("rest", "ranges").join(cutoffs, "source_key", "left")
    )
