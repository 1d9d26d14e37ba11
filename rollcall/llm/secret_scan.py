"""Incremental secret scanning in pure Spark SQL, backed by a content-addressed scan cache.

Each file version is keyed by the SHA-256 of its text, its *blob*. The cache records which rule
versions each blob was scanned with and the offsets of their matches; it stores no secrets. A run
scans only the (blob, rule version) pairs missing from the cache, then joins the findings back to
all paths. As a result, duplicates are scanned once, a new snapshot only scans its new texts, and
adding or changing a rule only runs that rule.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    element_at,
    flatten,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from rollcall.llm.secret_rules import RULES, SecretRule
from rollcall.llm.tables import (
    join_with_auto_broadcast,
    row_struct,
    text_or_empty,
    replace_text,
)
from rollcall.operators.skew import skew_aware_join
from rollcall.sources.folders import Folder
from rollcall.sources.scratch import materialize, materialized

PLACEHOLDER = "[REDACTED]"
BLOCK_CHARS = 256
CACHE_ENTRY_SCHEMA = (
    "blob binary, rule_versions array<long>, "
    "findings array<struct<rule_version: long, start: long, end: long>>"
)


@dataclass(frozen=True)
class ScanCache:
    """A directory of scan results, to which each run atomically appends one batch."""

    folder: Folder

    def entries(self) -> DataFrame:
        """Read the applied ``rule_versions`` and ``findings`` per ``blob`` and committed batch."""
        batch_paths = [
            (self.folder / f"batch={batch_id}").path
            for batch_id in self.folder.committed("batch")
        ]
        return self.folder.spark.read.schema(CACHE_ENTRY_SCHEMA).parquet(*batch_paths)

    def add(self, entries: DataFrame) -> None:
        """Commit ``entries`` as the next batch."""
        batch_id = max(self.folder.committed("batch"), default=0) + 1
        (self.folder / f"batch={batch_id}").publish(entries)


def find_secrets(
    docs: DataFrame,
    cache: ScanCache,
    rules: Sequence[SecretRule] = RULES,
    path_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``path_columns``, its ``blob``, and the ``spans`` of secrets in its text.

    ``path_columns`` identify a file version, e.g. a file name and a commit. Each span has a
    ``kind``, a ``start`` and an exclusive ``end``, in code points. Spans are sorted by start, then
    by rule order; spans from different rules may overlap. Null text is treated as empty, and null
    or duplicate paths are reported like any others. Long texts are scanned in full. Empty input
    returns no rows and writes nothing to the cache.
    """
    path_blobs = _update_scan_cache(docs, cache, rules, path_columns)
    return skew_aware_join(
        path_blobs, _load_secret_spans(cache, rules), ["blob"], "left"
    ).select("path.*", "blob", coalesce("spans", array()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    cache: ScanCache,
    rules: Sequence[SecretRule] = RULES,
    path_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Replace the secrets found by :func:`find_secrets` with ``PLACEHOLDER``.

    All rows and columns are preserved. Rows without secrets are unchanged, including null texts.
    """
    _update_scan_cache(docs, cache, rules, path_columns)
    spans = col("spans")
    redacted = replace_text(docs, _redact_spans(col("row.text"), spans))
    return (
        join_with_auto_broadcast(
            docs.select(_blob_hash(), row_struct()),
            _load_secret_spans(cache, rules),
            ["blob"],
        )
        .select(when(spans.isNull(), col("row")).otherwise(redacted).alias("row"))
        .select("row.*")
    )


def _blob_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("blob")


def _update_scan_cache(
    docs: DataFrame,
    cache: ScanCache,
    rules: Sequence[SecretRule],
    path_columns: Sequence[str],
) -> DataFrame:
    """Scan and cache the cache misses, using one path per blob. Return all (path, blob) rows."""
    path_struct = struct(*path_columns).alias("path")
    path_blobs = materialize(docs.select(path_struct, _blob_hash()))
    cached_versions = (
        cache.entries()
        .groupBy("blob")
        .agg(flatten(collect_list("rule_versions")).alias("seen"))
    )
    missing_versions = array_except(
        _rule_versions_array(rules), coalesce("seen", array())
    )
    cache_misses = (
        path_blobs.groupBy("blob")
        .agg(F.min(xxhash64("path")).alias("path_hash"))
        .join(cached_versions, "blob", "left")
        .select("blob", "path_hash", missing_versions.alias("rule_versions"))
        .filter(size("rule_versions") > 0)
    )
    with materialized(cache_misses) as pending:
        if not pending.isEmpty():
            texts = docs.select(
                _blob_hash(),
                xxhash64(path_struct).alias("path_hash"),
                text_or_empty().alias("text"),
            )
            with materialized(
                _scan_blobs(
                    _select_pending_texts(texts, path_blobs, pending, rules), rules
                )
            ) as scan_results:
                findings = coalesce("findings", array()).alias("findings")
                entries = pending.join(scan_results, "blob", "left")
                cache.add(entries.select("blob", "rule_versions", findings))
    return path_blobs


def _select_pending_texts(
    texts: DataFrame,
    path_blobs: DataFrame,
    pending: DataFrame,
    rules: Sequence[SecretRule],
) -> DataFrame:
    """Return the texts that have pending ``rule_versions``.

    Most texts need the same rules: all of them on the first run, and none or only the new ones
    afterwards. The most common set is used as a default and only the exceptions are joined. As
    long as those are small enough to broadcast, no text is shuffled.
    """
    join_keys = ["blob", "path_hash"]
    rule_versions = col("rule_versions")
    distinct_keys = path_blobs.select(
        "blob", xxhash64("path").alias("path_hash")
    ).distinct()
    versions_by_key = distinct_keys.join(pending, join_keys, "left")
    versions_by_key = materialize(
        versions_by_key.withColumn("rule_versions", coalesce(rule_versions, array()))
    )
    most_common = (
        versions_by_key.groupBy(rule_versions).count().orderBy(desc("count")).first()[0]
    )
    default_versions = array(*map(lit, most_common)).cast("array<long>")
    return (
        join_with_auto_broadcast(
            texts, versions_by_key.filter(rule_versions != default_versions), join_keys
        )
        .withColumn("rule_versions", coalesce(rule_versions, default_versions))
        .filter(size(rule_versions) > 0)
    )


def _rule_versions_array(rules: Sequence[SecretRule]) -> Column:
    return array(*(lit(rule.version) for rule in rules)).cast("array<long>")


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Apply each blob's pending ``rule_versions`` and return the blobs that have ``findings``.

    Spark's regex functions do not return offsets for all matches. Since a text alternates between
    gaps and matches, the offsets are computed as a running sum of their lengths.
    """
    matches_per_rule = [
        struct(
            lit(rule.version).cast("long").alias("rule_version"), _match_lengths(rule)
        )
        for rule in rules
    ]
    match_window = Window.partitionBy("blob", "rule_version").orderBy("match_no")
    end = F.sum(col("match.gap") + col("match.length")).over(match_window)
    finding = struct(
        "rule_version", (col("end") - col("match.length")).alias("start"), "end"
    )
    return (
        blobs.select("blob", inline(array(*matches_per_rule)))
        .select(
            "blob", "rule_version", posexplode("matches").alias("match_no", "match")
        )
        .distinct()
        .withColumn("end", end)
        .filter(col("match.is_secret"))
        .groupBy("blob")
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )


def _match_lengths(rule: SecretRule) -> Column:
    """Return match and preceding gap lengths, or null unless the rule is pending and matches."""
    text, pattern = col("text"), lit(rule.pattern)
    parts = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.value_group).alias("value"),
    )

    def to_lengths(part: Column) -> Column:
        return struct(
            F.length(part["gap"]).alias("gap"),
            F.length(part["whole"]).alias("length"),
            (F.length(part["value"]) >= rule.min_length).alias("is_secret"),
        )

    is_pending = array_contains("rule_versions", rule.version)
    should_extract = is_pending & text.contains(rule.hint) & text.rlike(rule.pattern)
    return when(should_extract, transform(parts, to_lengths)).alias("matches")


def _load_secret_spans(cache: ScanCache, rules: Sequence[SecretRule]) -> DataFrame:
    """Load the ``spans`` of each blob that has findings for the current rule versions."""
    rule_position = array_position(
        _rule_versions_array(rules), col("rule_version")
    ).cast("int")
    kinds = array(*(lit(rule.kind) for rule in rules)).cast("array<string>")

    def to_span(finding: Column) -> Column:
        kind = element_at(kinds, finding["rule_no"]).alias("kind")
        return struct(
            kind, finding["start"].alias("start"), finding["end"].alias("end")
        )

    sorted_findings = sort_array(collect_set(struct("start", "rule_no", "end")))
    return materialize(
        cache.entries()
        .select("blob", inline("findings"))
        .withColumn("rule_no", rule_position)
        .filter(col("rule_no") > 0)
        .groupBy("blob")
        .agg(transform(sorted_findings, to_span).alias("spans"))
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each run of adjacent or overlapping spans with a single placeholder.

    With starts and ends sorted independently, the text to keep lies between the n-th end and the
    next start.
    """
    gaps = arrays_zip(
        concat(array(lit(0)), sort_array(spans["end"])).alias("start"),
        concat(spans["start"], array(F.length(text))).alias("end"),
    )

    def should_keep(gap: Column, gap_idx: Column) -> Column:
        return (gap["start"] < gap["end"]) | (gap_idx == 0) | (gap_idx == size(spans))

    def join_gaps(blocks: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            first_block, last_block = (
                (gap[bound] / BLOCK_CHARS).cast("int") for bound in ("start", "end")
            )
            block_text = array_join(
                F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
            )
            offset = gap["start"] % BLOCK_CHARS
            length = gap["end"] - gap["start"]
            return substring(block_text, (offset + 1).cast("int"), length.cast("int"))

        return array_join(
            transform(F.filter(gaps, should_keep), extract_gap), PLACEHOLDER
        )

    # substring() scans from the start of the string, so split the text into blocks first. Binding
    # the blocks to a lambda argument evaluates the split once instead of once per gap.
    text_blocks = regexp_extract_all(text, lit(f"(?s).{{1,{BLOCK_CHARS}}}"), 0)
    return transform(array(text_blocks), join_gaps)[0]
