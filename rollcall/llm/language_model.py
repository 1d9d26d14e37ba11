"""Score each text's likelihood under a context-tree model of the corpus and a unigram baseline.

Both scores are sums over *units*: byte n-grams for the context tree and words for the baseline. The
first pass counts every unit in every text and turns the counts into a score table. The second pass
scores the most frequent units map-side from a size-limited broadcast, and the rest with a join.
The models therefore need no pruning however large they grow, and hot keys are never shuffled.
"""

from collections.abc import Iterator, Mapping
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from rollcall.llm.context_tree import score_ngrams
from rollcall.llm.tables import text_or_empty
from rollcall.operators.rowwise import Batches, Columns, map_batches
from rollcall.sources.scratch import ScratchFolder, materialize, scratch_scope

CONTEXT_DEPTH = 4
MAX_BROADCAST_BYTES = 4 << 20
ENTRY_BYTES = 24
BLOCK_BYTES = 2 << 20
# Sentinels for start padding and the end-of-text token. Neither can occur in lowercased text.
START, END = "S", "E"

TOTAL_COLUMN_TYPES = {"n_tokens": "long", "n_known": "long", "n_bytes": "long"}
TOTAL_COLUMN_TYPES |= {"base_score": "double", "score": "double"}
COUNT_SCHEMA = "word string, gram long, count long, uses long"
PARTIAL_SUM_SCHEMA = f"""
    row_no long, doc_id long, held_out boolean, word array<string>, gram array<long>,
    {", ".join(f"{name} double" for name in TOTAL_COLUMN_TYPES)}"""
COUNT_COLUMN_BY_KIND = {"word": "n_tokens", "gram": "n_bytes"}


def score_texts(
    docs: DataFrame,
    held_out: Column | None = None,
    depth: int = CONTEXT_DEPTH,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, and score every row.

    Each text is ASCII-lowercased, split into words and terminated with an end token. ``score`` is
    the log10 probability of these tokens under context-tree weighting with ``depth`` bytes of
    context. They are encoded as ``n_bytes`` bytes with a space after each word, and
    ``bits_per_byte`` expresses the score as a code length. ``base_score`` is their log10 probability
    under a unigram model with add-one smoothing, trained on ``train_tokens`` tokens. ``n_known``
    counts the text's tokens that were seen in training.

    A null, empty or blank text has only the end token. Long texts are processed in blocks without
    truncation. Duplicate rows are each trained on and scored, null IDs are preserved, and a null
    ``held_out`` is treated as false. With no training data, each byte costs 8 bits. Empty input
    yields no rows. ``broadcast_bytes`` limits each model's broadcast and does not affect results.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = docs.select(
        "doc_id", is_held_out.alias("held_out"), text_or_empty().alias("text")
    )
    result_folder = ScratchFolder(docs.sparkSession)
    with scratch_scope():
        counts = materialize(_count_units(texts, depth))
        word_counts, ngram_counts = (
            counts.filter(col(kind).isNotNull()) for kind in COUNT_COLUMN_BY_KIND
        )
        word_scores, train_tokens = _compute_unigram_scores(word_counts)
        models = {
            "word": word_scores,
            "gram": materialize(score_ngrams(ngram_counts, depth)),
        }
        totals = result_folder.store(
            _sum_unit_scores(texts, models, depth, broadcast_bytes)
        )
    return totals.select(
        "*",
        lit(train_tokens).cast("long").alias("train_tokens"),
        (-col("score") / log10(lit(2)) / col("n_bytes")).alias("bits_per_byte"),
    )


def _count_units(texts: DataFrame, depth: int) -> DataFrame:
    """Count each ``word`` and ``gram`` in the training texts (``count``) and all texts (``uses``)."""

    def count_per_block(batches: Batches) -> Columns:
        for block, kind, units, row_indices in _iter_units(batches, depth):
            encoded = units.dictionary_encode()
            unit_ids = encoded.indices.to_numpy()
            total_counts = np.bincount(unit_ids)
            held_out_ids = unit_ids[
                block["held_out"].to_numpy(zero_copy_only=False)[row_indices]
            ]
            train_counts = total_counts - np.bincount(
                held_out_ids, minlength=len(total_counts)
            )
            yield {
                kind: encoded.dictionary,
                "count": train_counts,
                "uses": total_counts,
            }

    partial_counts = map_batches(texts.drop("doc_id"), count_per_block, COUNT_SCHEMA)
    return partial_counts.groupBy(*COUNT_COLUMN_BY_KIND).agg(
        *(F.sum(name).alias(name) for name in ("count", "uses"))
    )


def _compute_unigram_scores(word_counts: DataFrame) -> tuple[DataFrame, int]:
    """Return each word's contribution to the baseline score, and the number of training tokens."""
    count = col("count")
    train_tokens, vocab_size = word_counts.agg(
        zeroifnull(F.sum(count)), count_if(count > 0)
    ).first()
    base_score = log10((count + 1) / (train_tokens + vocab_size + 1)).alias(
        "base_score"
    )
    n_known = (count > 0).cast("double").alias("n_known")
    return word_counts.select("word", "uses", n_known, base_score), train_tokens


def _split_by_frequency(
    model: DataFrame, kind: str, broadcast_bytes: int
) -> tuple[pa.Table, DataFrame]:
    """Use a histogram to split the most frequent units that fit in ``broadcast_bytes`` from the rest."""
    bucket = floor(8 * log2("uses"))
    entry_size = lit(ENTRY_BYTES) + (octet_length(kind) if kind == "word" else 0)
    frequent_buckets = []
    remaining_bytes = broadcast_bytes
    for bucket_id, bucket_bytes in sorted(
        model.groupBy(bucket).agg(F.sum(entry_size)).collect(), reverse=True
    ):
        if (remaining_bytes := remaining_bytes - bucket_bytes) >= 0:
            frequent_buckets.append(bucket_id)
    frequent, rare = (
        model.filter(bucket.isin(frequent_buckets) == is_frequent).drop("uses")
        for is_frequent in (True, False)
    )
    return frequent.toArrow().combine_chunks(), rare


def _sum_unit_scores(
    texts: DataFrame, models: Mapping[str, DataFrame], depth: int, broadcast_bytes: int
) -> DataFrame:
    """Look up each row's units in the models and sum their score columns per row."""
    splits = {
        kind: _split_by_frequency(model, kind, broadcast_bytes)
        for kind, model in models.items()
    }
    broadcast_models = texts.sparkSession.sparkContext.broadcast(
        {kind: splits[kind][0] for kind in splits}
    )

    def score_frequent_units(batches: Batches) -> Columns:
        for block, kind, units, row_indices in _iter_units(batches, depth):
            frequent = broadcast_models.value[kind]
            lookup_indices = (
                pc.index_in(units, value_set=frequent[kind])
                .fill_null(len(frequent))
                .to_numpy()
            )
            is_rare = lookup_indices == len(frequent)
            offsets = np.searchsorted(row_indices[is_rare], np.arange(len(block) + 1))
            columns = {name: block[name] for name in ("row_no", "doc_id", "held_out")}
            columns[kind] = pa.ListArray.from_arrays(offsets, units.filter(is_rare))
            columns[COUNT_COLUMN_BY_KIND[kind]] = np.bincount(
                row_indices, minlength=len(block)
            )
            for name in frequent.drop_columns(kind).column_names:
                values = np.append(frequent[name].to_numpy(), 0)
                columns[name] = np.bincount(
                    row_indices, values[lookup_indices], len(block)
                )
            yield columns

    # Materialize the partial sums before the shuffle so that a task retry cannot change row IDs.
    texts_with_ids = texts.withColumn("row_no", monotonically_increasing_id())
    partial_sums = materialize(
        map_batches(texts_with_ids, score_frequent_units, PARTIAL_SUM_SCHEMA)
    )
    broadcast_models.unpersist()
    rare_scores = (
        partial_sums.select("row_no", explode(kind).alias(kind)).join(
            rare.hint("merge"), kind
        )
        for kind, (_, rare) in splits.items()
    )
    score_dfs = (df.drop(*COUNT_COLUMN_BY_KIND) for df in (partial_sums, *rare_scores))
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), score_dfs)
        .groupBy("row_no")
        .agg(
            *(F.max(name).alias(name) for name in ("doc_id", "held_out")),
            *(
                F.sum(name).cast(data_type).alias(name)
                for name, data_type in TOTAL_COLUMN_TYPES.items()
            ),
        )
        .drop("row_no")
    )


def _iter_units(batches: Batches, depth: int) -> Iterator[tuple]:
    """Yield ``(block, kind, units, row_indices)`` chunks, mapping each unit to its row in the block."""
    for block in _iter_blocks(batches):
        texts = pc.ascii_lower(block["text"].cast(pa.string()))
        terminated_texts = pc.binary_join_element_wise(texts, END, " ")
        tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated_texts))
        yield block, "word", tokens.flatten(), pc.list_parent_indices(tokens).to_numpy()
        for ngrams, row_indices in _iter_ngrams(pc.binary_join(tokens, " "), depth):
            yield block, "gram", ngrams, row_indices


def _iter_blocks(batches: Batches) -> Batches:
    """Slice batches into blocks with at most ``BLOCK_BYTES`` of text, not counting the first row."""
    for batch in batches:
        block_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // BLOCK_BYTES
        _, starts, lengths = np.unique(block_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts.tolist(), lengths.tolist())


def _iter_ngrams(texts: pa.Array, depth: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the n-gram ending at each byte of the texts and its row index, in bounded chunks."""
    padded = pc.binary_join_element_wise(START * 7, texts, "")
    offsets = np.append(0, np.cumsum(pc.binary_length(padded).to_numpy()))
    windows = np.ndarray(offsets[-1] - 7, "<u8", padded.buffers()[2], strides=1)
    for start in range(0, len(windows), 2 * BLOCK_BYTES):
        ngrams = (windows[start : start + 2 * BLOCK_BYTES] >> 8 * (7 - depth)).view(
            np.int64
        )
        lengths = np.diff(offsets.clip(start, start + len(ngrams)))
        row_indices = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
        in_text = ngrams >> 8 * depth != ord(START)
        yield pa.array(ngrams[in_text]), row_indices[in_text]
