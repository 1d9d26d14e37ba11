"""What the corpus operators share: document keys, and joins and filters that move no text."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import NumericType

from rollcall.operators.skew import skew_aware_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY = ("doc", "text_hash")
MAX_DOC_ID = 2**63 - 1
MAX_BROADCAST_BYTES = 8 << 20
ROW_OVERHEAD_BYTES = 64


def text_or_empty() -> Column:
    """The column ``text``, empty where it is null."""
    return coalesce(col("text"), lit(""))


def select_with_doc_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """The given columns, after the two ``KEY`` columns that identify and order the documents."""
    doc = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
    return docs.select(
        doc.alias("doc"), xxhash64(text_or_empty()).alias("text_hash"), *columns
    )


def row_struct() -> Column:
    """All columns as one struct ``row``, where their names cannot clash with an operator's."""
    return struct("*").alias("row")


def replace_text(docs: DataFrame, text: Column) -> Column:
    """The ``row`` of ``docs`` with another text. Its ``n_chars`` follows, if that is a number."""
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns and isinstance(
        docs.schema["n_chars"].dataType, NumericType
    ):
        row = row.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    return row


def join_with_auto_broadcast(
    rows: DataFrame, stored: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join wide ``rows`` to a stored table that has one row per key.

    The table is measured first. Up to ``MAX_BROADCAST_BYTES`` it is broadcast, and the rows stay
    where they are. Beyond that both sides are shuffled, in a way that lets Spark split a hot key.
    """
    row_bytes = octet_length(to_json(struct("*"))) + ROW_OVERHEAD_BYTES
    size = stored.select(row_bytes.alias("bytes")).agg(F.sum("bytes")).first()[0] or 0
    if size <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(stored), list(on), how)
    return skew_aware_join(rows, stored, on, how)


def text_predicate(test: Callable[[str], bool]) -> Column:
    """Whether each row's text passes a test in Python, so that rows are filtered where they lie."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([test(text.as_py()) for text in texts], pa.bool_())

    run.__name__ = test.__name__
    return arrow_udf(run, "boolean")(text_or_empty())
