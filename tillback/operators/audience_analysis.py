"""Audience diagnostics: exclusion reasons, parameter sweeps, backlog simulation and backfills."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillback.functions.rules import (
    in_shops,
    is_idle,
    is_recent,
    get_scope_index,
    null_as_false,
)
from tillback.functions.times import (
    to_calendar_date,
    timestamp_ntz_lit,
    ceil_time_slot,
    floor_time_slot,
)
from tillback.operators.audience import (
    CART_PRIORITY,
    prefilter_cart_tables,
    cart_customers,
    filter_open_carts,
)
from tillback.operators.carts import cart_updates, flag_carts, flag_non_empty
from tillback.operators.numbering import with_row_numbers
from tillback.operators.relational import (
    flag_matches,
    last_per_key,
    create_literal_df,
    lookup_join,
    union_all,
)
from tillback.operators.send_log import campaign_messages, reminded_carts
from tillback.settings import Settings
from tillback.sources.scratch import materialize
from tillback.sources.tables import ShopTables

_DAY = timedelta(days=1)


def cart_exclusion_reasons(
    tables: ShopTables, now: datetime, settings: Settings
) -> DataFrame:
    """Label each cart ``message`` if the next run emails it, otherwise with the first rule it fails.

    Most historical carts fail a row-level rule and are labeled without any join.
    """
    row_level_reason = (
        F.when(~null_as_false(is_recent(now, settings.lookback_days)), "too_old")
        .when(~null_as_false(is_idle(now, settings.idle_hours)), "not_idle")
        .when(~null_as_false(in_shops(settings.shop_ids)), "out_of_scope")
    )
    early_exclusions = tables.cart.select(
        "id_cart", row_level_reason.alias("outcome")
    ).filter("outcome IS NOT NULL")

    candidates = prefilter_cart_tables(tables, now, settings)
    carts = flag_carts(
        _flagged_carts(candidates, settings), candidates.shop_order, "ordered"
    )
    carts = flag_carts(carts, reminded_carts(candidates.log_email), "mailed")
    carts = materialize(
        flag_matches(carts, tables.shop_customer.select("id_customer"), "known")
    )
    selected_carts = (
        carts.filter("known AND NOT ordered AND NOT mailed")
        .groupBy("id_customer", "scope")
        .agg(F.max(F.struct(*CART_PRIORITY, "filled")).alias("pick"))
    )
    outcome_expr = """
        CASE WHEN ordered THEN 'ordered'
             WHEN mailed THEN 'already_mailed'
             WHEN NOT known THEN 'no_customer'
             WHEN id_cart != pick.id_cart THEN 'not_picked'
             WHEN NOT filled THEN 'empty'
             ELSE 'message' END
    """
    candidate_outcomes = (
        lookup_join(carts, selected_carts, ["id_customer", "scope"], "left")
        .withColumn("outcome", F.expr(outcome_expr))
        .selectExpr(
            "id_cart", "outcome", "if(outcome = 'not_picked', pick, NULL) AS winner"
        )
    )
    return union_all([candidate_outcomes, early_exclusions]).selectExpr(
        "id_cart",
        "outcome",
        "winner.id_cart AS picked_cart",
        "winner.filled IS FALSE AS hidden_by_empty",
    )


def audience_window_sweep(
    tables: ShopTables,
    now: datetime,
    settings: Settings,
    lookbacks: Sequence[int] = (1, 3, 7, 14, 30),
    idle_times: Sequence[int] = (1, 4, 12, 24, 48),
) -> DataFrame:
    """Count eligible carts, customers and messages for each lookback (days) and idle time (hours).

    The joins run only once, using the least restrictive settings.
    """
    widest_settings = replace(
        settings, lookback_days=max(lookbacks), idle_hours=min(idle_times)
    )
    matching_lookbacks = F.array(
        *(F.when(is_recent(now, days), days) for days in lookbacks)
    )
    matching_idle_times = F.array(
        *(F.when(is_idle(now, hours), hours) for hours in idle_times)
    )
    param_cols = ["lookback_days", "idle_hours"]
    selected_carts = (
        _eligible_carts(tables, now, widest_settings)
        .withColumn("lookback_days", F.explode(F.array_compact(matching_lookbacks)))
        .withColumn("idle_hours", F.explode(F.array_compact(matching_idle_times)))
        .groupBy(*param_cols, "id_customer", "scope")
        .agg(
            F.expr("count(*) AS carts"),
            F.max(F.struct(*CART_PRIORITY, "filled")).alias("pick"),
        )
    )
    combinations = [(days, hours) for days in lookbacks for hours in idle_times]
    param_grid = create_literal_df(
        selected_carts.sparkSession, combinations, lookback_days="int", idle_hours="int"
    )
    return (
        union_all([selected_carts, param_grid])
        .groupBy(*param_cols)
        .agg(
            F.expr("coalesce(sum(carts), 0) AS carts"),
            F.expr("count(pick) AS pending"),
            F.expr("count_if(pick.filled) AS messages"),
        )
    )


def backlog_drain(tables: ShopTables, now: datetime, settings: Settings) -> DataFrame:
    """Compute which run would email each eligible cart if runs were repeated at the same ``now``.

    Each run emails a customer's latest remaining cart, so a cart's run number is its rank. An empty
    cart is selected but never logged, so it blocks the queue: ``run_no`` is null for that cart and
    all lower-priority carts.
    """
    queue_keys = ["id_customer", "scope"]
    # A global sort spreads a skewed customer's carts across tasks, which a window would not.
    ranked = with_row_numbers(
        _eligible_carts(tables, now, settings),
        [*queue_keys, *map(F.desc, CART_PRIORITY)],
    )
    queues = ranked.groupBy(*queue_keys).agg(
        F.expr("min(place) AS front"),
        F.expr("min(if(filled, NULL, struct(place, id_cart))) AS blocker"),
    )
    return lookup_join(ranked, queues, queue_keys).selectExpr(
        "id_cart",
        "id_customer",
        "if(place >= blocker.place, NULL, place - front + 1) AS run_no",
        "if(place >= blocker.place, blocker.id_cart, NULL) AS blocked_by",
    )


def audience_backfill(
    tables: ShopTables, first_run: datetime, num_runs: int, settings: Settings
) -> DataFrame:
    """Reconstruct the audience for each of ``num_runs`` daily runs from the change feed.

    Rather than evaluating each day separately, every rule is expressed as a bound on the run
    number, giving each cart state a range of runs in which it is eligible.
    """
    states = _cart_state_intervals(tables.cart_event, first_run, num_runs).filter(
        in_shops(settings.shop_ids)
    )
    last_open_run = _last_open_run(tables, first_run)
    idle_at = F.col("ts") + F.lit(timedelta(hours=settings.idle_hours))
    last_recent_run = (
        F.datediff(to_calendar_date("date_add"), F.lit(first_run.date()))
        + settings.lookback_days
    )
    eligible_ranges = (
        states.filter("date_add IS NOT NULL")
        .join(last_open_run, "id_cart", "left")
        .withColumn(
            "first", F.greatest("run", ceil_time_slot(idle_at, _DAY, first_run))
        )
        .withColumn("last", F.least("last_current", last_recent_run, "last_open"))
        .filter("first <= last")
    )
    selected_carts = (
        eligible_ranges.withColumn("run", F.expr("explode(sequence(first, last))"))
        .groupBy("run", "id_customer", get_scope_index(settings.scopes))
        .agg(
            F.expr("max(struct(ts, id_cart)).id_cart AS id_cart"),
            F.expr("count(*) AS carts"),
        )
    )
    run_at = timestamp_ntz_lit(first_run) + F.lit(_DAY) * F.col("run")
    audience = cart_customers(selected_carts, tables.shop_customer, columns=())
    return audience.select(run_at.alias("run_at"), "id_customer", "id_cart", "carts")


def _flagged_carts(candidates: ShopTables, settings: Settings) -> DataFrame:
    """Return the candidate carts with their ``scope`` and a non-empty flag, ``filled``."""
    scope = get_scope_index(settings.scopes).alias("scope")
    carts = candidates.cart.select(
        "id_cart", "id_customer", "date_add", "date_upd", scope
    )
    return flag_non_empty(carts, candidates.cart_product, candidates.product)


def _eligible_carts(tables: ShopTables, now: datetime, settings: Settings) -> DataFrame:
    candidates = prefilter_cart_tables(tables, now, settings)
    open_carts = filter_open_carts(_flagged_carts(candidates, settings), candidates)
    return cart_customers(open_carts, tables.shop_customer, columns=())


def _cart_state_intervals(
    cart_events: DataFrame, first_run: datetime, num_runs: int
) -> DataFrame:
    """Return each cart state visible to a run, with its validity interval ``run`` to ``last_current``.

    Only the latest update before a run is visible, so each cart has at most one row per run.
    """
    first_visible_run = F.greatest(
        ceil_time_slot("ts", _DAY, first_run), F.lit(0)
    ).alias("run")
    updates = cart_updates(cart_events).select(
        "id_cart",
        first_visible_run,
        "ts",
        "id_event",
        "id_customer",
        "id_shop",
        "date_add",
    )
    latest_updates = last_per_key(
        updates.filter(F.col("run") < num_runs), ["id_cart", "run"], ["ts", "id_event"]
    )
    return latest_updates.selectExpr(
        "*",
        f"lead(run, 1, {num_runs:d}) OVER (PARTITION BY id_cart ORDER BY run) - 1 AS last_current",
    )


def _last_open_run(tables: ShopTables, first_run: datetime) -> DataFrame:
    """Return each cart's last run that is before its first order and not after its first message."""
    order_cutoff = ceil_time_slot("date_add", _DAY, first_run) - 1
    message_cutoff = floor_time_slot("date_add", _DAY, first_run)
    cutoffs = tables.shop_order.select("id_cart", order_cutoff.alias("run")).union(
        campaign_messages(tables.log_email).select("id_cart", message_cutoff)
    )
    return cutoffs.groupBy("id_cart").agg(F.expr("min(run) AS last_open"))
