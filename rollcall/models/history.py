"""Per-camera history features, computed out of fold to prevent target leakage."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when

from rollcall.functions.times import HOUR, period_index

NUM_FOLDS = 5


def assign_fold(split: datetime) -> Column:
    """Assign folds round-robin by hour before ``split``; all later rows form a holdout fold."""
    training_fold = pmod(period_index("ts", HOUR), lit(NUM_FOLDS))
    return when(col("ts") < split, training_fold).otherwise(NUM_FOLDS).cast("int")


def is_training() -> Column:
    """Return whether a row's ``fold`` is a training fold."""
    return col("fold") < NUM_FOLDS


def out_of_fold_sums(tiles: DataFrame, **exprs: Column) -> DataFrame:
    """Per camera and fold, sum each expression over the camera's training tiles in other folds."""
    grouped = tiles.filter(is_training()).groupBy(
        "camera_id", col("fold").alias("own_fold")
    )
    return (
        grouped.agg(*(F.sum(expr).alias(name) for name, expr in exprs.items()))
        .withColumn("fold", explode(sequence(lit(0), lit(NUM_FOLDS))))
        .filter(col("fold") != col("own_fold"))
        .groupBy("camera_id", "fold")
        .agg(*(F.sum(name).alias(name) for name in exprs))
    )
