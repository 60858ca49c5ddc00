"""Predict the probability that an available facility fills up in the next hour, backtested on the archive's last week."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayflow.functions.clock import (
    HOUR,
    LOCAL_ZONE,
    floor_time,
    period_number,
    shift_time,
)
from bayflow.functions.measures import clamp_non_negative
from bayflow.operators.readings import start_of_last_days, filter_has_free_count
from bayflow.plans.models.seasonal import (
    TEST_DAYS,
    closing_mean,
    hierarchical_mean,
    with_calendar_features,
)
from bayflow.schemas import FREE, ID
from bayflow.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)

# (grouping key, prior weight) pairs, from coarsest to finest: see hierarchical_mean.
_FACILITY_HOUR_KEY = (ID, "local_hour")
_COUNT_LEVELS = ((_FACILITY_HOUR_KEY, 0.5), ((*_FACILITY_HOUR_KEY, "is_weekend"), 0.5))
_HOURLY_RATE_LEVELS = (
    ((ID,), 10.0),
    (_FACILITY_HOUR_KEY, 2.0),
    ((*_FACILITY_HOUR_KEY, "is_weekend"), 2.0),
)
_OVERALL_RATE_LEVELS = (((ID,), 50.0),)
_PRIOR_RATE = 0.03

_REGULARISATION = 0.001
_MAX_ITERATIONS = 20


def backtest(readings: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Score every non-full facility hour in the last seven days with a logistic regression trained on earlier days.

    To avoid leakage, an hour is used for training only if the next hour, which sets its label, precedes the test period.
    """
    test_start = start_of_last_days(readings, TEST_DAYS)
    examples = _build_examples(readings).withColumn(
        "is_training", shift_time("hour_start", HOUR) < test_start
    )
    examples = checkpoint_dataframe(
        _with_features(with_calendar_features(examples, time_zone))
    )
    scored = _with_probability(
        examples.filter(F.col("hour_start") >= test_start),
        examples.filter("is_training"),
    )
    predictions = scored.select(
        ID, "hour_start", "lowest_free", "became_full", "probability"
    )
    log.info("Full-risk backtest: %s", scores(predictions))
    return predictions


def scores(predictions: DataFrame) -> dict[str, float | None]:
    """Return the ROC AUC (None unless both classes are present) and the mean squared error (Brier score)."""
    labelled = predictions.withColumn("label", F.col("became_full").cast("double"))
    positive_rate, mse = labelled.agg(
        F.avg("label"), F.avg((F.col("probability") - F.col("label")) ** 2)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    return {
        "roc_area": (
            evaluator.evaluate(labelled) if positive_rate not in (None, 0, 1) else None
        ),
        "squared_error": mse,
    }


def _build_examples(readings: DataFrame) -> DataFrame:
    """Build a labelled example for each facility hour that was never full and has readings in the next hour."""
    hourly_stats = (
        filter_has_free_count(readings)
        .groupBy(ID, floor_time("date", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_readings"),
            F.min(FREE).alias("lowest_free"),
            F.avg(FREE).alias("mean_free"),
            closing_mean(F.col(FREE)).alias("closing_free"),
        )
    )
    next_hour_window = (
        Window.partitionBy(ID)
        .orderBy(period_number("hour_start", HOUR))
        .rangeBetween(1, 1)
    )
    with_next_hour = hourly_stats.withColumn(
        "next_lowest", F.min("lowest_free").over(next_hour_window)
    )
    examples = with_next_hour.filter(
        (F.col("lowest_free") > 0) & F.col("next_lowest").isNotNull()
    )
    return examples.withColumn("became_full", F.col("next_lowest") <= 0)


def _with_features(examples: DataFrame) -> DataFrame:
    """Add features for free spaces and their trend, typical next-hour availability, and historical fill-up rates.

    Counts are log-transformed to handle facilities of any size and dampen spikes. The reading count is a feature
    because each reading could report a spurious zero.
    """
    log_min = F.log1p("lowest_free")
    log_closing = F.log1p("closing_free")
    next_min = clamp_non_negative("next_lowest")
    targets = {
        "label": F.col("became_full").cast("double"),
        "next_level": F.log1p(next_min),
        "relative_change": F.log1p(next_min) - log_closing,
        "change": next_min - F.col("lowest_free"),
    }
    features = F.array(
        log_min,
        log_closing,
        log_closing - F.log1p("mean_free"),
        F.log("n_readings"),
        hierarchical_mean("next_level", _COUNT_LEVELS, log_min),
        hierarchical_mean("relative_change", _COUNT_LEVELS, F.lit(0.0)),
        F.log1p(
            clamp_non_negative(
                F.col("lowest_free")
                + hierarchical_mean("change", _COUNT_LEVELS, F.lit(0.0))
            )
        ),
        F.log(hierarchical_mean("label", _HOURLY_RATE_LEVELS, F.lit(_PRIOR_RATE))),
        F.log(hierarchical_mean("label", _OVERALL_RATE_LEVELS, F.lit(_PRIOR_RATE))),
    )
    training_targets = {
        name: F.when(F.col("is_training"), target) for name, target in targets.items()
    }
    return examples.withColumns(training_targets).withColumn("features", features)


def _with_probability(examples: DataFrame, training_df: DataFrame) -> DataFrame:
    """Add the predicted ``probability``, using the smoothed base rate if the training set has fewer than two classes."""
    n_examples, n_full = training_df.agg(
        F.count("*"), F.count_if("became_full")
    ).first()
    if n_full in (0, n_examples):
        return examples.withColumn(
            "probability", F.lit((n_full + _PRIOR_RATE) / (n_examples + 1))
        )
    vectors = training_df.select(
        "label", array_to_vector(F.col("features")).alias("features")
    )
    model = LogisticRegression(regParam=_REGULARISATION, maxIter=_MAX_ITERATIONS).fit(
        vectors
    )
    terms = (
        float(weight) * F.get("features", index)
        for index, weight in enumerate(model.coefficients)
    )
    return examples.withColumn(
        "probability", 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    )
