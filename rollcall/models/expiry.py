"""Early prediction of which manifests will miss their deadline."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    log1p,
    size,
    zeroifnull,
)

from rollcall.functions.times import MINUTE, is_received_within
from rollcall.models.history import assign_fold, is_training, out_of_fold_sums
from rollcall.operators.feeds import delivered_tiles, get_latest_manifests
from rollcall.operators.join import match
from rollcall.operators.skew import skew_aware_join
from rollcall.schemas import DEFAULT_WAIT, MANIFEST_KEY, TILE_KEY
from rollcall.sources.scratch import materialize

# Pseudo-counts of overdue and lost tiles, which set the loss rate of a camera with no history.
PRIOR_OVERDUE = 3.0
PRIOR_LOST = 2.0


def predict_expiry(
    manifests: DataFrame,
    arrivals: DataFrame,
    split: datetime,
    predict_after: timedelta = MINUTE,
    wait: timedelta = DEFAULT_WAIT,
) -> DataFrame:
    """Predict expiry for manifests still pending ``predict_after`` past their event time.

    A logistic regression is trained on event times before ``split`` and scores the rest. Features
    capture how much of the camera list is overdue and how often those cameras' overdue tiles were
    lost in the training period. Each row has the probability ``p_expired`` and, for evaluation,
    the actual outcome ``expired``.
    """
    overdue = _overdue_tiles(manifests, arrivals, predict_after, wait)
    overdue = materialize(overdue.withColumn("fold", assign_fold(split)))
    examples = materialize(_build_features(overdue))
    train_df = examples.filter(is_training())
    test_df = examples.filter(~is_training())

    train_count, expired_count = train_df.agg(count("*"), count_if("expired")).first()
    if 0 < expired_count < train_count:
        estimator = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4)
        model = estimator.fit(
            train_df.withColumn("label", col("expired").cast("double"))
        )
        test_df = model.transform(test_df)
        probability = vector_to_array("probability")[1]
    else:
        probability = lit((expired_count + 1) / (train_count + 2))
    return test_df.select(*MANIFEST_KEY, "expired", probability.alias("p_expired"))


def _overdue_tiles(
    manifests: DataFrame, arrivals: DataFrame, predict_after: timedelta, wait: timedelta
) -> DataFrame:
    """Return entries missing at prediction time, flagged ``lost`` if still missing after ``wait``."""

    def is_missing_after(limit: timedelta) -> Column:
        return ~coalesce(is_received_within(limit, "first_received_at"), lit(False))

    entries = get_latest_manifests(
        manifests.filter(is_received_within(predict_after))
    ).select(
        *MANIFEST_KEY,
        size("cameras").alias("required"),
        explode(array_distinct("cameras")).alias("camera_id"),
    )
    overdue = match(entries, delivered_tiles(arrivals)).filter(
        is_missing_after(predict_after)
    )
    return overdue.select(*entries.columns, is_missing_after(wait).alias("lost"))


def _build_features(overdue: DataFrame) -> DataFrame:
    tiles = overdue.select(*TILE_KEY, "fold", "lost").distinct()
    history = out_of_fold_sums(
        tiles, was_overdue=lit(1), was_lost=col("lost").cast("int")
    )
    overdue_count = zeroifnull("was_overdue")
    lost_count = zeroifnull("was_lost")
    loss_rate = (lost_count + PRIOR_LOST) / (overdue_count + PRIOR_OVERDUE)
    loss_log_odds = log(loss_rate / (1 - loss_rate))
    features = array(
        F.max(loss_log_odds),
        F.min(loss_log_odds),
        log1p(F.min(overdue_count - lost_count)),
        log(count("*")),
        count("*") / col("required"),
    )
    return (
        skew_aware_join(overdue, history, ["camera_id", "fold"], "left")
        .groupBy(*MANIFEST_KEY, "fold", "required")
        .agg(
            bool_or("lost").alias("expired"),
            array_to_vector(features).alias("features"),
        )
    )
