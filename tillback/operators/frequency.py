"""Per-customer frequency capping, applied retrospectively to the send log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillback.operators.relational import lookup_join, split_hot_keys
from tillback.operators.timeline import next_event, previous_event
from tillback.sources.scratch import materialize, materialize_if_nonempty

# Maximum number of messages per customer to collect into a single array.
MAX_ARRAY_SIZE = 2_000


def frequency_cap(
    log: DataFrame,
    cooldown: timedelta = timedelta(hours=72),
    array_limit: int = MAX_ARRAY_SIZE,
) -> DataFrame:
    """Flag whether each message came at least ``cooldown`` after its customer's last allowed one.

    A blocked message does not reset the cooldown, so each result depends on all earlier ones.
    Short histories are collected into an array and folded. Hot keys, customers with more than
    ``array_limit`` messages, use pointer doubling, which gives the same result without arrays.
    """
    if cooldown <= timedelta(0):
        raise ValueError(f"the wait must be positive, not {cooldown}")
    messages = log.filter("id_customer > 0").select(
        "id_customer", "date_add", "id_log_email"
    )
    regular_messages, hot_key_messages = split_hot_keys(
        messages, "id_customer", array_limit
    )
    capped = _cap_by_array_fold(regular_messages, cooldown)
    if hot_key_messages is not None:
        capped = capped.unionByName(
            _cap_by_pointer_doubling(hot_key_messages, cooldown)
        )
    return capped.selectExpr(
        "id_log_email",
        "id_customer",
        "last_allowed = id_log_email AS allowed",
        "nullif(last_allowed, id_log_email) AS blocked_by",
    )


def _cap_by_array_fold(messages: DataFrame, cooldown: timedelta) -> DataFrame:
    """Return each message with ``last_allowed``, the latest allowed message at or before it."""

    def append_if_allowed(allowed: Column, message: Column) -> Column:
        cooldown_elapsed = message["date_add"] >= F.element_at(allowed, -1)[
            "date_add"
        ] + F.lit(cooldown)
        return F.when(cooldown_elapsed, F.array_append(allowed, message)).otherwise(
            allowed
        )

    history = F.sort_array(F.collect_list(F.struct("date_add", "id_log_email"))).alias(
        "history"
    )
    return (
        messages.groupBy("id_customer")
        .agg(history)
        .withColumn(
            "allowed",
            F.aggregate("history", F.slice("history", 1, 1), append_if_allowed),
        )
        .selectExpr("id_customer", "allowed", "explode(history) AS message")
        .selectExpr(
            "id_customer",
            "message.id_log_email",
            "array_max(filter(allowed, one -> one <= message)).id_log_email AS last_allowed",
        )
    )


def _cap_by_pointer_doubling(messages: DataFrame, cooldown: timedelta) -> DataFrame:
    """Compute the same result as :func:`_cap_by_array_fold` using pointer doubling.

    Each send time points to the first one at least ``cooldown`` later. The allowed times are those
    reachable from the customer's first send. Each iteration doubles the jump length, so a year of
    history with a three-day cooldown takes seven iterations.
    """
    key = ["id_customer", "date_add"]
    sends = materialize(
        messages.groupBy(*key).agg(F.expr("min(id_log_email) AS last_allowed"))
    )
    cooldown_ends = sends.select(
        *key, (F.col("date_add") + F.lit(cooldown)).alias("free_at")
    )
    targets = sends.selectExpr("id_customer", "date_add AS target")
    pointers = next_event(
        cooldown_ends, targets, "id_customer", "free_at", "target", same_time=True
    )
    reached = materialize(
        sends.groupBy("id_customer").agg(F.expr("min(date_add) AS date_add"))
    )
    while True:
        pointers = materialize(
            pointers.filter("target IS NOT NULL").select(*key, "target")
        )
        newly_reached = materialize_if_nonempty(
            reached.join(pointers, key).selectExpr("id_customer", "target AS date_add")
        )
        if newly_reached is None:
            break
        reached = reached.union(newly_reached)
        next_pointers = pointers.toDF("id_customer", "target", "beyond")
        pointers = lookup_join(
            pointers, next_pointers, ["id_customer", "target"]
        ).selectExpr(*key, "beyond AS target")
    allowed = reached.join(sends, key).withColumnRenamed("date_add", "allowed_at")
    capped = previous_event(
        messages, allowed, "id_customer", "date_add", "allowed_at", same_time=True
    )
    return capped.select("id_customer", "id_log_email", "last_allowed")
