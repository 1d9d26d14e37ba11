"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. All stages preserve the input columns; the last one adds
``epoch``, overwriting any existing column of that name. Empty input produces empty output, and null
text is treated as an empty string.
"""

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.decontamination import drop_contaminated
from rollcall.llm.mixing import mix_documents, assign_round_robin_weights
from rollcall.llm.queries import SOURCE_WEIGHTS, read_table, train_severity_model
from rollcall.llm.secret_scan import ScanCache, redact_secrets
from rollcall.llm.simhash import drop_near_duplicates
from rollcall.llm.toxicity import drop_toxic
from rollcall.sources.folders import Folder
from rollcall.sources.scratch import ScratchFolder, scratch_scope

SECRET_LEDGER_CONF_KEY = "spark.rollcall.secretLedger"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the labels. Keep all if there are no labels."""
    return drop_toxic(docs, train_severity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Exact copies cluster, as do all wordless texts."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing half of a benchmark item in any order, or a long passage of one."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with placeholders. No rows are dropped; rows without secrets are unchanged.

    If ``SECRET_LEDGER_CONF_KEY`` is set to a directory, previously scanned texts are not rescanned.
    """
    cache_path = spark.conf.get(SECRET_LEDGER_CONF_KEY, None)
    return redact_secrets(
        docs,
        ScanCache(Folder(spark, cache_path) if cache_path else ScratchFolder(spark)),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share, dropping texts without words."""
    return mix_documents(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output to Parquet.

    Each checkpoint is deleted once the next is written, so shared storage holds at most two.
    """
    docs = read_table(spark, sf_dir)
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = ScratchFolder(spark)
        with scratch_scope():
            docs = checkpoint.store(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        previous_checkpoint = checkpoint
    return docs
