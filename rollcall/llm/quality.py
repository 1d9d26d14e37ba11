"""Text quality filters based on word counts, repetition and compression ratio.

Prose compresses to a predictable fraction of its size. Repetitive text compresses much better, and
random or encoded data much worse. Short texts compress less than long ones, so the limits depend on
length. Fixed-size chunks are also measured, since the overall ratio can hide a bad section. The
default limits suit any alphabetic prose; fit them to a corpus to tighten them or for other scripts.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from math import log2
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, xxhash64

from rollcall.llm.sequences import ngram_hashes
from rollcall.llm.tables import text_or_empty
from rollcall.operators.rowwise import Rows, map_rows

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
# (length in bytes, min ratio, max ratio). The limits leave a margin around alphabetic prose at
# zstd level 3, and from 256 bytes up they are below the ratio of random Base64.
PROSE_LIMITS = (
    (1, 0.45, 10.0),
    (32, 0.45, 1.40),
    (128, 0.38, 1.02),
    (256, 0.33, 0.90),
    (512, 0.27, 0.80),
    (1024, 0.24, 0.72),
    (4096, 0.20, 0.62),
    (16384, 0.17, 0.57),
    (65536, 0.15, 0.55),
)
# Limits are fitted from a histogram with two length buckets per doubling and ratio bins of 0.001.
CLASSES_PER_OCTAVE = 2
RATIO_STEPS = 1000
PASSAGE_BYTES = 32
BLOCK_BYTES = 1 << 16
IQR_MULTIPLIER = 2.5
MIN_CLASS_TEXTS = 50
MIN_QUARTILE_RANGE = 0.01
METRICS_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, ratio double, odd_chunk_share double, band_fault string"
)

RatioLimit = tuple[float, float, float]


@dataclass(frozen=True)
class CompressionBands:
    """Allowed compression ratios by text length, interpolated between ``limits`` on log length."""

    limits: Sequence[RatioLimit] = PROSE_LIMITS
    level: int = 3
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3

    def limits_at(self, sizes: np.ndarray | float) -> list[np.ndarray]:
        """Return the minimum and maximum allowed ratios for texts of the given sizes."""
        lengths, *bounds = zip(*self.limits)
        return [np.interp(np.log(sizes), np.log(lengths), bound) for bound in bounds]

    def compressor(self) -> zstandard.ZstdCompressor:
        """Create a compressor with the settings that the limits were calibrated for."""
        return zstandard.ZstdCompressor(self.level, write_content_size=False)

    def judge(
        self, data: bytes, compressor: zstandard.ZstdCompressor
    ) -> tuple[float | None, float, str | None]:
        """Return a text's ratio, its share of bytes in outlier chunks, and any failure reason."""
        if not data:
            return None, 0.0, None
        starts = range(0, len(data), self.chunk_bytes)
        parts = [data, *(data[start : start + self.chunk_bytes] for start in starts)]
        sizes = np.array([len(part) for part in parts])
        ratios = np.array([len(compressor.compress(part)) for part in parts]) / sizes

        min_ratios, max_ratios = self.limits_at(sizes)
        too_low = ratios < min_ratios
        too_high = ratios > max_ratios
        low_share, high_share = (
            sizes[1:] @ mask[1:] / len(data) for mask in (too_low, too_high)
        )
        failure_reason = None
        if too_low[0] or too_high[0]:
            failure_reason = "repetitive" if too_low[0] else "incompressible"
        elif low_share + high_share > self.max_odd_chunk_share:
            failure_reason = (
                "repetitive_chunks"
                if low_share >= high_share
                else "incompressible_chunks"
            )
        return ratios[0], low_share + high_share, failure_reason


def assess_quality(
    docs: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Compute quality metrics for each row's text and flag whether it is ``kept``.

    Words are split on ASCII whitespace. In addition to ``doc_id`` and ``n_words``, the result has

    - ``word_chars`` and ``n_symbols``: the number of code points in words, and of ``SYMBOLS``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words in trigrams that occur more than once;
    - ``base_failed``: whether there are fewer than 50 words, or more than half are repeated;
    - ``ratio``, ``odd_chunk_share`` and ``band_fault``, from :meth:`CompressionBands.judge`.

    A text is kept if it passes both the base rules and the compression check. A null or empty text
    has zero counts and a null ratio, and is not kept. Rows are evaluated independently, so
    duplicate rows and null ids have no effect. Long texts are not truncated, and empty input
    returns no rows.
    """

    def compute_metrics(rows: Rows) -> Rows:
        compressor = bands.compressor()
        for doc_id, data in rows:
            yield doc_id, *_compute_text_counts(data), *bands.judge(data, compressor)

    texts_df = docs.select("doc_id", text_or_empty().cast("binary").alias("data"))
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return (
        map_rows(texts_df, compute_metrics, METRICS_SCHEMA)
        .withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & col("band_fault").isNull())
    )


def fit_compression_bands(
    docs: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    bands: CompressionBands = CompressionBands(),
) -> CompressionBands:
    """Return ``bands`` with limits fitted to a corpus of mostly clean, homogeneous text.

    In each length bucket, the limits are ``iqr_multiplier`` interquartile ranges outside the
    quartiles. Texts are deduplicated by MinHash first, so that exact or near duplicates of one
    text cannot narrow the limits around it.

    Null and empty texts are ignored. Buckets with fewer than ``MIN_CLASS_TEXTS`` texts are
    interpolated from their neighbours; outside the fitted range, the limits widen in proportion to
    those of ``bands``. If no bucket has enough texts, ``bands`` is returned unchanged.
    """

    def assign_buckets(rows: Rows) -> Rows:
        compressor = bands.compressor()
        for text_hash, data in rows:
            ratio_bin = round(RATIO_STEPS * len(compressor.compress(data)) / len(data))
            yield _compute_minhash(data), text_hash, round(
                CLASSES_PER_OCTAVE * log2(len(data))
            ), ratio_bin

    texts_df = docs.filter(text_or_empty() != "").select(
        xxhash64("text"), col("text").cast("binary")
    )
    bucketed_df = map_rows(
        texts_df,
        assign_buckets,
        "family long, text_hash long, length_class int, step int",
    )
    ratio_bin = min_by("step", "text_hash").alias("step")
    deduplicated_df = bucketed_df.groupBy("family", "length_class").agg(ratio_bin)
    # Safe to collect: the number of histogram bins is bounded regardless of corpus size.
    histogram = sorted(
        deduplicated_df.groupBy("length_class", "step").count().collect()
    )
    limits = []
    for length_bucket, bucket_rows in groupby(histogram, itemgetter(0)):
        _, ratio_bins, counts = np.array(list(bucket_rows)).T
        if counts.sum() >= MIN_CLASS_TEXTS:
            quartile_indices = np.searchsorted(
                np.cumsum(counts), counts.sum() * np.array([0.25, 0.75])
            )
            q1, q3 = (ratio_bins[quartile_indices] / RATIO_STEPS).tolist()
            margin = iqr_multiplier * max(q3 - q1, MIN_QUARTILE_RANGE)
            length = 2 ** (length_bucket / CLASSES_PER_OCTAVE)
            limits.append((length, q1 - margin, q3 + margin))
    return (
        replace(bands, limits=_extrapolate_limits(limits, bands)) if limits else bands
    )


def _compute_minhash(data: bytes) -> int:
    """Return the minimum hash of a text's byte shingles, which near duplicates likely share."""
    codes = np.frombuffer(data, np.uint8)
    shingle_size = min(PASSAGE_BYTES, len(data))
    starts = range(0, len(data) - shingle_size + 1, BLOCK_BYTES)
    blocks = (codes[start : start + BLOCK_BYTES + shingle_size - 1] for start in starts)
    return min(int(ngram_hashes(block, shingle_size).min()) for block in blocks)


def _extrapolate_limits(
    limits: list[RatioLimit], bands: CompressionBands
) -> tuple[RatioLimit, ...]:
    """Scale ``bands`` to extend the upper limit to shorter texts and the lower to longer ones."""
    (first_size, first_low, first_high), (last_size, last_low, last_high) = (
        limits[0],
        limits[-1],
    )
    high_scale = first_high / bands.limits_at(first_size)[1]
    low_scale = last_low / bands.limits_at(last_size)[0]
    shorter = [
        (size, first_low, high_scale * high)
        for size, _, high in bands.limits
        if size < first_size
    ]
    longer = [
        (size, low_scale * low, last_high)
        for size, low, _ in bands.limits
        if size > last_size
    ]
    return (*shorter, *limits, *longer)


def _compute_text_counts(data: bytes) -> tuple[int, int, int, int, int]:
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, ngrams), int, len(ngrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW)))
