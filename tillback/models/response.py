"""Propensity and voucher uplift models for the recovery of emailed carts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillback.functions.times import timestamp_ntz_lit, seconds_between
from tillback.operators.audience import eligible_carts
from tillback.operators.carts import cart_totals
from tillback.operators.recovery import filter_matured_messages, with_recovering_order
from tillback.operators.relational import lookup_join, union_all
from tillback.operators.send_log import campaign_messages
from tillback.operators.timeline import with_cumulative_measures
from tillback.operators.vouchers import with_offer
from tillback.settings import Settings
from tillback.sources.scratch import materialize
from tillback.sources.tables import ShopTables

# Log-transform amounts and counts so outliers such as shared accounts do not dominate the fit.
BASE_TERMS = (
    "log1p(greatest(cart_value, 0))",
    "log1p(line_count)",
    "log1p(greatest(cart_age_hours, 0))",
    "log1p(earlier_orders)",
    "log1p(earlier_messages)",
)

# Interaction terms let the voucher effect vary with discount, cart value and prior purchase.
VOUCHER_TERMS = (
    "voucher",
    "voucher * percent",
    "voucher * log1p(greatest(cart_value, 0))",
    "voucher * sign(earlier_orders)",
)

# One-hot encoded, so each shop and language seen in training gets its own coefficient.
CATEGORICAL_COLUMNS = ("id_shop", "id_lang")


@dataclass(frozen=True)
class RecoveryModel:
    """Logistic regression on SQL ``terms`` and categoricals. ``fitted`` is None without training data."""

    terms: Sequence[str]
    fitted: PipelineModel | None

    def with_chance(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted order probability to the output of :func:`build_send_features`."""
        if self.fitted is None:
            return df.withColumn(output_col, F.lit(0.0))
        predictions = self.fitted.transform(_with_model_inputs(df, self.terms))
        return predictions.select(
            *df.columns, vector_to_array("probability")[1].alias(output_col)
        )


def recovery_propensity(
    tables: ShopTables, train_until: datetime, test_period: tuple[datetime, datetime]
) -> DataFrame:
    """Score each cart message by the probability that an order follows within a week.

    Trains only on sends before ``train_until``. ``fold`` labels the train and test splits.
    """
    messages = campaign_messages(tables.log_email).filter("id_cart IS NOT NULL")
    sent_at, (test_from, test_until) = F.col("date_add"), test_period
    fold = (
        F.when(sent_at < timestamp_ntz_lit(train_until), "train")
        .when(
            (sent_at >= timestamp_ntz_lit(test_from))
            & (sent_at < timestamp_ntz_lit(test_until)),
            "test",
        )
        .otherwise("other")
    )
    labeled = build_send_features(messages, tables).join(
        _recovery_labels(messages, tables), "id_log_email"
    )
    examples = materialize(labeled.withColumn("fold", fold))
    terms = (*BASE_TERMS, "CAST(id_cart_rule > 0 AS INT)")
    model = fit_recovery_model(examples.filter("fold = 'train'"), terms)
    return model.with_chance(examples, "score").select(
        "id_log_email", "fold", "recovered", "score"
    )


def voucher_uplift(tables: ShopTables, now: datetime, settings: Settings) -> DataFrame:
    """Estimate each eligible cart's recovery probability with and without its scope's voucher.

    A single model (S-learner) is fitted on past messages with and without vouchers, then scores
    both scenarios. The uplift is causal only if voucher assignment has no unobserved confounders.
    ``expected_gain`` is the incremental revenue net of the discount, and ``offer_voucher`` is true
    when it is positive. Empty carts are excluded because they are never emailed.
    """
    matured = filter_matured_messages(tables.log_email, now).filter(
        "id_cart IS NOT NULL"
    )
    eligible = with_offer(
        eligible_carts(tables, now, settings), settings.scopes
    ).select(
        "id_cart",
        "id_customer",
        timestamp_ntz_lit(now).alias("date_add"),
        F.expr("CAST(coalesce(reduction_percent, 0) AS DOUBLE) AS percent"),
    )
    labels = _recovery_labels(matured, tables)
    labeled = _with_voucher_features(matured, tables.cart_rule).join(
        labels, "id_log_email"
    )
    features = materialize(
        build_send_features(materialize(union_all([labeled, eligible])), tables)
    )

    model = fit_recovery_model(
        features.filter("recovered IS NOT NULL"), BASE_TERMS + VOUCHER_TERMS
    )
    scored_carts = (
        features.filter("recovered IS NULL AND line_count > 0")
        .withColumn("voucher", F.lit(0))
        .transform(model.with_chance, "chance_without")
        .withColumn("voucher", F.expr("CAST(percent > 0 AS INT)"))
        .transform(model.with_chance, "chance_with")
    )
    gain_expr = "cart_value * (chance_with * (1 - percent / 100) - chance_without)"
    return scored_carts.selectExpr(
        "id_cart",
        "id_customer",
        "cart_value",
        "chance_without",
        "chance_with",
        "chance_with - chance_without AS uplift",
        f"{gain_expr} AS expected_gain",
        f"{gain_expr} > 0 AS offer_voucher",
    )


def build_send_features(sends: DataFrame, tables: ShopTables) -> DataFrame:
    """Add cart features and point-in-time customer history (strictly before ``date_add``) to sends."""
    orders = tables.shop_order.filter("valid").withColumn("earlier_orders", F.lit(1))
    messages = campaign_messages(tables.log_email).withColumn(
        "earlier_messages", F.lit(1)
    )
    history = union_all([orders, messages]).filter("id_customer > 0")
    measures = {"earlier_orders": F.sum, "earlier_messages": F.sum}
    sends_with_history = with_cumulative_measures(
        sends, history, "id_customer", "date_add", measures
    )

    totals = cart_totals(tables.cart_product, tables.product)
    carts = tables.cart.selectExpr(
        "id_cart", "id_shop", "id_lang", "date_add AS created"
    )
    cart_features = carts.join(totals, "id_cart", "left")
    return (
        lookup_join(sends_with_history, cart_features, "id_cart", "left")
        .withColumn("cart_age_hours", seconds_between("created", "date_add") / 3600)
        .fillna(0, [*measures, "line_count", "cart_value", "cart_age_hours"])
        .drop("created")
    )


def fit_recovery_model(train_df: DataFrame, terms: Sequence[str]) -> RecoveryModel:
    """Regress ``recovered`` on the terms, shop and language. With no data, the model predicts 0."""
    if train_df.isEmpty():
        return RecoveryModel(terms, None)
    name_cols, index_cols, onehot_cols = (
        [f"{c}_{suffix}" for c in CATEGORICAL_COLUMNS]
        for suffix in ("name", "at", "flags")
    )
    stages = [
        StringIndexer(inputCols=name_cols, outputCols=index_cols, handleInvalid="keep"),
        OneHotEncoder(inputCols=index_cols, outputCols=onehot_cols),
        VectorAssembler(
            inputCols=[*_alias_terms(terms), *onehot_cols], outputCol="features"
        ),
        LogisticRegression(family="binomial", regParam=0.002, tol=1e-5),
    ]
    labeled = _with_model_inputs(train_df, terms).withColumn(
        "label", F.expr("double(recovered)")
    )
    return RecoveryModel(terms, Pipeline(stages=stages).fit(labeled))


def _alias_terms(terms: Sequence[str]) -> dict[str, str]:
    return {f"term_{index}": term for index, term in enumerate(terms)}


def _with_model_inputs(df: DataFrame, terms: Sequence[str]) -> DataFrame:
    numeric_exprs = (
        f"double({term}) AS {name}" for name, term in _alias_terms(terms).items()
    )
    categorical_exprs = (
        f"coalesce(string({name}), 'unknown') AS {name}_name"
        for name in CATEGORICAL_COLUMNS
    )
    return df.selectExpr("*", *numeric_exprs, *categorical_exprs)


def _recovery_labels(messages: DataFrame, tables: ShopTables) -> DataFrame:
    sends = messages.select("id_log_email", "id_cart", "date_add")
    attributed = with_recovering_order(sends, tables.shop_order)
    return attributed.selectExpr("id_log_email", "ordered_at IS NOT NULL AS recovered")


def _with_voucher_features(messages: DataFrame, cart_rule: DataFrame) -> DataFrame:
    """Add ``voucher`` (0 or 1) and its ``percent``, imputing the mean for purged vouchers."""
    valid_rules = cart_rule.filter("reduction_percent > 0 AND reduction_percent <= 100")
    discounts = valid_rules.selectExpr(
        "id_cart_rule", "CAST(reduction_percent AS DOUBLE) AS percent"
    )
    mean_percent = discounts.selectExpr("coalesce(avg(percent), 0)").scalar()
    return lookup_join(messages, discounts, "id_cart_rule", "left").withColumns(
        {
            "voucher": F.expr("CAST(id_cart_rule > 0 AS INT)"),
            "percent": F.coalesce("percent", mean_percent),
        }
    )
