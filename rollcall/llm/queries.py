"""Predefined queries that run the corpus operators on a directory of tables."""

from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    translate,
    when,
)

from rollcall.llm.clustering import MAX_LONG, cluster_embeddings
from rollcall.llm.decontamination import flag_contaminated
from rollcall.llm.extraction import extract_articles
from rollcall.llm.language_model import score_texts
from rollcall.llm.license_templates import BASE_TEMPLATES
from rollcall.llm.licenses import find_licenses
from rollcall.llm.merkle import MerkleManifest
from rollcall.llm.mixing import plan_mix, assign_round_robin_weights
from rollcall.llm.quality import assess_quality, fit_compression_bands
from rollcall.llm.repeated_bytes import flag_repeated_bytes, remove_repeated_bytes
from rollcall.llm.repeated_words import remove_repeated_passages
from rollcall.llm.secret_rules import BASE_RULES
from rollcall.llm.secret_scan import ScanCache, find_secrets
from rollcall.llm.simhash import near_duplicate_groups
from rollcall.llm.toxicity import (
    SeverityModel,
    sample_labelled_examples,
    score_toxicity,
)
from rollcall.plans.inputs import table_path
from rollcall.sources.scratch import ScratchFolder, materialize

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def train_severity_model(docs: DataFrame, data_dir: str) -> SeverityModel:
    """Train a three-grade model (clean, mild, severe) on the data directory's ``toxic`` labels."""
    labels_df = read_table(docs.sparkSession, data_dir, "labels")
    grades_df = labels_df.select("doc_id", col("toxic").alias("grade"))
    return sample_labelled_examples(docs, grades_df).graded_by_evidence().fit()


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    articles_df = extract_articles(read_table(spark, data_dir, "pages"))
    return articles_df.withColumn("n_chars", length("text").cast("long"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and fitted bands."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = read_table(spark, data_dir)
    return assess_quality(docs, fit_compression_bands(docs)).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "ratio",
        "odd_chunk_share",
        "band_fault",
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and whether it is toxic."""
    docs = read_table(spark, data_dir)
    return score_toxicity(docs, train_severity_model(docs, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all repeated substrings of 400 bytes or more.

    ``has_repeat`` is true if anything was removed, or if the remaining text still contains a
    repeat of about 50 words.
    """
    cleaned_df = remove_repeated_bytes(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        _count(col("removed")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        col("kept").alias("text"),
    )
    flagged_df = flag_repeated_bytes(
        materialize(cleaned_df).withColumn("text", col("text").cast("string"))
    )
    return flagged_df.withColumn(
        "has_repeat", col("has_repeat") | (col("n_removed") > 0)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for deduplicating 20-word passages, keeping the first."""
    return remove_repeated_passages(read_table(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest coverage."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_table(spark, data_dir), benchmark_df).select(
        "doc_id",
        "contaminated",
        coalesce(array_max("leaks.coverage"), lit(0.0)).alias("coverage"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words taken per document for a 150% mix with round-robin source weights 5, 2, 1."""
    docs = read_table(spark, data_dir)
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-kind counts and a digest."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        read_table(spark, data_dir), ScanCache(ScratchFolder(spark))
    ).select(
        "doc_id",
        *(_count(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, with match positions for the four most common families."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches", lambda match: match["template_no"] < len(BASE_TEMPLATES)
    )
    return find_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _count(base_matches).alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on 6/7 of the corpus."""
    scores_df = score_texts(
        read_table(spark, data_dir), held_out=_id_checksum() % 7 == 2
    )
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scores_df.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "bits_per_byte"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster (k=8), distance, cluster and total inertia, and centroid digest.

    An inertia that overflows a long is null.
    """

    def long_or_null(value: int) -> Column:
        return lit(value if value <= MAX_LONG else None).cast("long")

    clustering = cluster_embeddings(read_table(spark, data_dir, "embeddings"))
    inertias = clustering.inertias()
    cluster = col("cluster")
    serialized_centroids = (
        ",".join(map(str, centroid)) for centroid in clustering.centroids.tolist()
    )
    digests = array(
        *(lit(sha256(text.encode()).hexdigest()) for text in serialized_centroids)
    )
    return clustering.members.select(
        "*",
        array(*map(long_or_null, inertias))
        .cast("array<long>")[cluster]
        .alias("cluster_inertia"),
        long_or_null(sum(inertias)).alias("inertia"),
        digests.cast("array<string>")[cluster].alias("centroid_sha256"),
    )


def tamper_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each document's Merkle proof after lowercasing a fifth of the documents."""
    docs = read_table(spark, data_dir)
    manifest = MerkleManifest(ScratchFolder(spark) / "manifest").build(docs)
    tampered_text = when(
        _id_checksum() % 5 == 0, translate("text", ascii_uppercase, ascii_lowercase)
    )
    audit_df = manifest.audit(
        docs.withColumn("text", tampered_text.otherwise(col("text")))
    )
    hashed_df = audit_df.withColumn("proof", sha2("proof", 256))
    return hashed_df.withColumnRenamed("proof", "proof_sha256")


def _id_checksum() -> Column:
    return crc32(col("doc_id").cast("string"))


def _count(values: Column) -> Column:
    return size(values).cast("long")
