"""Fraud probability scoring for flagged payments, so that analysts can prioritise their reviews."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    log,
    when,
)

from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.detection.definitions import is_round_amount
from txnrisk.detection.scoring import SCORE_COLUMNS
from txnrisk.functions.clock import timestamp_literal
from txnrisk.models import behaviour
from txnrisk.operators.joins import prefilter_history
from txnrisk.operators.sizing import materialize_if_large
from txnrisk.sources.schemas import ACCOUNTS, MERCHANTS
from txnrisk.sources.scratch import materialize

_REGULARISATION = 0.02
_TOLERANCE = 1e-4

# Task completion order varies and causes floating-point noise in the fit; rounding keeps reruns reproducible.
_PROBABILITY_DECIMALS = 6


def alert_triage(
    txns: DataFrame,
    accounts: DataFrame,
    merchants: DataFrame,
    verdicts: DataFrame,
    training_end: datetime,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
) -> DataFrame:
    """Predict a `fraud_probability` for each payment in `verdicts` using logistic regression.

    `split_name` is 'train' for labelled payments made before `training_end`, 'test' for later ones, and otherwise
    'unlabelled'. The model is fitted on the training split only; unless it has both classes, every probability is 0.5.
    """
    flagged_accounts = (
        prefilter_history(txns, verdicts, "transaction_id")
        .select("account_id")
        .distinct()
    )
    histories = prefilter_history(
        txns, materialize_if_large(flagged_accounts, "flagged-accounts"), "account_id"
    )
    flagged = behaviour.build_payment_features(histories, merchants, config).join(
        verdicts, "transaction_id"
    )
    time_split = when(
        col("txn_time") < timestamp_literal(training_end), "train"
    ).otherwise("test")
    examples = flagged.join(
        accounts.select("account_id", "account_type"), "account_id", "left"
    ).select(
        "transaction_id",
        "verdict",
        when(isnull("verdict"), "unlabelled").otherwise(time_split).alias("split_name"),
        array(
            *(
                coalesce(feature.cast("double"), lit(0.0))
                for feature in _feature_columns(config)
            )
        ).alias("signals"),
    )
    examples = materialize(examples, "triage-examples").withColumn(
        "features", array_to_vector(col("signals"))
    )

    training = examples.filter("split_name = 'train'").withColumn(
        "label", col("verdict").cast("double")
    )
    probability = lit(0.5)
    if training.agg(F.min("verdict") != F.max("verdict")).first()[0]:
        examples = (
            LogisticRegression(regParam=_REGULARISATION, tol=_TOLERANCE)
            .fit(training)
            .transform(examples)
        )
        probability = F.round(
            vector_to_array(col("probability"))[1], _PROBABILITY_DECIMALS
        )
    return examples.select(
        "transaction_id",
        "verdict",
        "split_name",
        probability.alias("fraud_probability"),
    )


def _feature_columns(config: RiskConfig) -> list[Column]:
    return [
        *(col(name) > 0 for name in SCORE_COLUMNS),
        behaviour.log_amount(),
        greatest(behaviour.log_amount_ratio(), lit(0.0)),
        behaviour.log_seconds_since_previous(),
        # Cap at twice the velocity limit: higher counts indicate a high-volume account rather than a riskier payment.
        log(least("txn_count_10m", lit(2 * config.velocity_max_count))),
        behaviour.is_night(),
        is_round_amount(config),
        col("on_watchlist"),
        col("has_device"),
        col("status") == "success",
        col("location_city") != col("prev_city"),
        *(
            col("category") == category
            for category in MERCHANTS.field("category").allowed
        ),
        *(
            col("account_type") == account_type
            for account_type in ACCOUNTS.field("account_type").allowed
        ),
    ]
