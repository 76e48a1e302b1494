"""Models trained on the shop's history, with the most recent days held out as a test set."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillback.functions.times import start_of_day
from tillback.models import forecast, response, segments, suggestions
from tillback.queries.defaults import NOW, VOUCHER_SETTINGS
from tillback.settings import Settings
from tillback.sources.tables import ShopTables


def recovery_propensity(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Predict the probability that each message is followed by an order within a week.

    A one-week gap separates the training and test sends so their label windows do not overlap.
    """
    test_period = (start_of_day(now, -16), start_of_day(now, -7))
    tables = ShopTables.from_folder(spark, folder)
    return response.recovery_propensity(tables, start_of_day(now, -23), test_period)


def voucher_uplift(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    settings: Settings = VOUCHER_SETTINGS,
) -> DataFrame:
    """Estimate a voucher's conversion uplift per eligible cart and whether it is profitable."""
    return response.voucher_uplift(ShopTables.from_folder(spark, folder), now, settings)


def product_suggestions(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Return five recommendations to show alongside each product in a message."""
    return suggestions.product_suggestions(
        ShopTables.from_folder(spark, folder), start_of_day(now, -7)
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by their carts, orders, messages and voucher use."""
    return segments.customer_segments(ShopTables.from_folder(spark, folder))


def abandonment_forecast(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Return actual and forecast abandoned carts per shop and day for the held-out last full week."""
    tables = ShopTables.from_folder(spark, folder)
    return forecast.abandonment_forecast(tables, start_of_day(now, -7).date())
