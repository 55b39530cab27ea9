"""Named queries that train a model and return its predictions.

Both train only on rows dated before the start of last month. Later labelled rows are also scored,
with the actual value next to the prediction, so every run includes a holdout evaluation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketlens.functions.columns import is_true
from marketlens.functions.money import cents
from marketlens.functions.periods import Period
from marketlens.models.refunds import train_refund_model, with_unit_price
from marketlens.models.tags import train_tag_model
from marketlens.operators.joins import drop_null_keys
from marketlens.session import materialize
from marketlens.settings import DEFAULT_RUN_DATE
from marketlens.sources.tables import Tables


def message_tag_model(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Predict a topic tag for every message outside the training set."""
    messages = drop_null_keys(
        Tables(spark, data_dir).support_messages, ["message_content"]
    )
    train_df, test_df = _split_train_test(messages, "tag_name", "date", run_date)
    if model := train_tag_model(train_df):
        predictions = model.suggest(test_df)
    else:
        predictions = test_df.limit(0).withColumns(
            {"predicted_tag": lit(""), "confidence": lit(0.0)}
        )
    return predictions.select("source", "id", "tag_name", "predicted_tag", "confidence")


def missing_refund_estimate(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate refunds for Amazon returns with no refund amount, whose cost the reports omit."""
    tables = Tables(spark, data_dir)
    returns = tables.amazon_returns.select(
        "id",
        "request_date",
        "order_id",
        "asin",
        "market_place",
        "qty",
        "refunded_amount",
    )
    priced_returns = materialize(
        with_unit_price(returns, tables.order_transaction, tables.listing_data)
    )
    train_df, test_df = _split_train_test(
        priced_returns, "refunded_amount", "request_date", run_date
    )
    if model := train_refund_model(train_df):
        predictions = model.estimate(test_df)
    else:
        predictions = test_df.limit(0).withColumn("estimated_refund", lit(0.0))
    actual_refund = cents("refunded_amount").alias("actual_refund")
    return predictions.select("id", "market_place", actual_refund, "estimated_refund")


def _split_train_test(
    df: DataFrame, label_col: str, day: str, run_date: date
) -> tuple[DataFrame, DataFrame]:
    cutoff = Period.last_completed("month", run_date).start
    is_training = col(label_col).isNotNull() & (col(day) < lit(cutoff))
    return df.where(is_training), df.where(~is_true(is_training))
