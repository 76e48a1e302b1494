"""Jobs that fulfill customers' data access and erasure requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillback.functions.addresses import has_email_format, normalize_address
from tillback.operators.audience import CONTACT_COLUMNS
from tillback.operators.relational import (
    distinct_keys,
    flag_matches,
    lookup_join,
    union_all,
)
from tillback.plans.daily_run import OUTBOX_TABLE, RECIPIENTS_TABLE
from tillback.plans.delivery import BLOCKLIST_TABLE, REPORT_QUARANTINE_TABLE
from tillback.plans.send_log import SUPPRESSED_CARTS_TABLE
from tillback.plans.snapshot import CUSTOMER_QUARANTINE
from tillback.sources.scratch import materialize, workspace
from tillback.sources.store import Store, StoreVersion
from tillback.sources.tables import ShopTables

ERASED_ROWS_TABLE = "erased_rows"

# Tables with an id_customer column, and child tables that reference one of them by foreign key.
_CUSTOMER_KEYED_TABLES = (
    "shop_customer cart cart_event shop_order cart_rule log_email mail_outbox".split()
)
_PARENT_BY_CHILD_TABLE = {
    "cart_product": "cart",
    "order_cart_rule": "shop_order",
    "mail_delivery": "mail_outbox",
}
_AT_LEAST_ONCE_TABLES = ("cart_event", "mail_delivery")
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class _PiiSpec:
    """A table's row id, join key linking rows to a person (``tie``), email and PII columns."""

    row_id: str
    tie: str
    address: str
    columns: tuple[str, ...]


_ACCOUNT_PII = _PiiSpec("id_customer", "id_customer", "email", CONTACT_COLUMNS)
_MESSAGE_PII_COLUMNS = ("to_email", "to_name", "subject", "body_txt", "body_html")
_MESSAGE_PII = _PiiSpec("id_log_email", "id_customer", "to_email", _MESSAGE_PII_COLUMNS)
_REPORT_PII = _PiiSpec("id_report", "id_log_email", "recipient", ("recipient", "reply"))

# Delivery reports must come last, because their erasure depends on which messages were erased.
PII_TABLES = {
    **dict.fromkeys(
        ("shop_customer", CUSTOMER_QUARANTINE, RECIPIENTS_TABLE), _ACCOUNT_PII
    ),
    **dict.fromkeys(("mail_outbox", OUTBOX_TABLE), _MESSAGE_PII),
    **dict.fromkeys(("mail_delivery", REPORT_QUARANTINE_TABLE), _REPORT_PII),
}


def get_requester_ids(requests: DataFrame, request_type: str) -> DataFrame:
    """Return the distinct ids of customers with a request that exactly matches ``request_type``."""
    matching_requests = requests.filter(
        (F.col("kind") == request_type) & (F.col("id_customer") > 0)
    )
    return distinct_keys(matching_requests, "id_customer")


def export_customer_data(tables: ShopTables, output_dir: str) -> DataFrame:
    """Export all records of customers who requested access to a new directory, and read them back.

    The output is UTF-8 JSON Lines with ``id_customer``, ``table_name``, ``row_id`` and the full
    ``record``. Records are never grouped by customer, no matter how many a customer has.
    """
    requester_ids = materialize(get_requester_ids(tables.privacy_request, "access"))
    records_by_table = {
        name: lookup_join(tables[name], requester_ids, "id_customer")
        for name in _CUSTOMER_KEYED_TABLES
    }
    for name, parent in _PARENT_BY_CHILD_TABLE.items():
        join_key = tables[parent].columns[0]
        records_by_table[name] = lookup_join(
            tables[name],
            records_by_table[parent].select(join_key, "id_customer"),
            join_key,
        )

    def to_json_lines(name: str, df: DataFrame) -> DataFrame:
        columns = tables[name].columns
        envelope = F.struct(
            "id_customer",
            F.lit(name).alias("table_name"),
            F.col(columns[0]).alias("row_id"),
            F.struct(*columns).alias("record"),
        )
        deduplicated_df = df.distinct() if name in _AT_LEAST_ONCE_TABLES else df
        return deduplicated_df.select(F.to_json(envelope, _JSON_OPTIONS).alias("value"))

    union_all(
        to_json_lines(name, df) for name, df in records_by_table.items()
    ).write.text(output_dir)
    header_expr = "from_json(value, 'id_customer bigint, table_name string, row_id bigint') AS head"
    # Extract the record as raw text, because parsing and reserializing would round large decimals.
    record_expr = r"""regexp_extract(value, '(?s),"record":(.*)[}]', 1) AS record"""
    return (
        requester_ids.sparkSession.read.text(output_dir)
        .selectExpr(header_expr, record_expr)
        .select("head.*", "record")
    )


def erase_customers(
    store: Store, tables: ShopTables, source: StoreVersion | None = None
) -> None:
    """Null out the PII of customers who requested erasure and suppress their carts in future runs.

    A row is erased if it belongs to a requester, shares an address with one of their rows, or is a
    delivery report for an erased message. Erased rows are listed in ``erased_rows``, and no other
    row or column changes. The job is atomic across tables and idempotent. ``tables`` provides the
    requests and carts.

    Earlier store versions retain the PII until the store's ``superseded_folders`` are deleted.
    If ``source`` is given, all tables are instead read from that version of another store and
    copied into this one, so the erased values are never written to this store.
    """
    txn = store.draft()
    version = source or txn.base
    pii_specs = {name: spec for name, spec in PII_TABLES.items() if version.has(name)}

    def overwrite_table(name: str, df: DataFrame) -> None:
        txn.replace(
            name, df, version.tables[name].partition_by, version.tables[name].key
        )

    with workspace(store.spark):
        requester_ids = materialize(get_requester_ids(tables.privacy_request, "erase"))
        address_hashes = materialize(
            _hash_requester_addresses(version, pii_specs, requester_ids)
        )
        erased_rows = requester_ids.selectExpr(
            "'' AS table_name", "id_customer AS row_id"
        ).limit(0)
        erased_rows = union_all(
            [erased_rows, *version.read_existing(ERASED_ROWS_TABLE)]
        )
        for name, spec in pii_specs.items():
            linked_ids = (
                _erased_ids(erased_rows, _MESSAGE_PII)
                if spec is _REPORT_PII
                else requester_ids
            )
            df = version.read(name)
            ids_to_erase = materialize(
                _find_row_ids_to_erase(df, spec, linked_ids, address_hashes)
            )
            redacted_cols = {
                c: F.when(~F.col("erased"), F.col(c)) for c in spec.columns
            }
            redacted_df = flag_matches(df, ids_to_erase, "erased").withColumns(
                redacted_cols
            )
            overwrite_table(name, redacted_df.select(*df.columns))
            erased_rows = erased_rows.union(
                ids_to_erase.select(F.lit(name), spec.row_id)
            )
        erased_rows = txn.replace(ERASED_ROWS_TABLE, erased_rows.distinct())

        customer_ids = requester_ids.union(
            _erased_ids(erased_rows, _ACCOUNT_PII)
        ).distinct()
        cart_ids = lookup_join(tables.cart, customer_ids, "id_customer").select(
            "id_cart"
        )
        already_suppressed = version.read_existing(SUPPRESSED_CARTS_TABLE)
        txn.replace(
            SUPPRESSED_CARTS_TABLE,
            union_all([cart_ids, *already_suppressed]).distinct(),
        )
        for blocklist in version.read_existing(BLOCKLIST_TABLE):
            is_requester_address = F.sha2("address", 256) == address_hashes.digest
            overwrite_table(
                BLOCKLIST_TABLE,
                blocklist.join(address_hashes, is_requester_address, "left_anti"),
            )
        for name in version.tables if source else ():
            if not txn.holds(name):
                overwrite_table(name, version.read(name))
    txn.commit()


def _hash_requester_addresses(
    version: StoreVersion, pii_specs: dict, requester_ids: DataFrame
) -> DataFrame:
    """Return the requesters' addresses, hashed so that scratch files never hold the plaintext."""
    null_addresses = requester_ids.selectExpr("id_customer", "string(NULL) AS address")
    address_dfs = [
        version.read(name).select(
            "id_customer", normalize_address(spec.address).alias("address")
        )
        for name, spec in pii_specs.items()
        if spec is not _REPORT_PII
    ]
    requester_addresses = lookup_join(
        union_all([null_addresses, *address_dfs]), requester_ids, "id_customer"
    )
    valid_addresses = requester_addresses.filter(has_email_format(F.col("address")))
    return valid_addresses.select(F.sha2("address", 256).alias("digest")).distinct()


def _find_row_ids_to_erase(
    df: DataFrame, spec: _PiiSpec, linked_ids: DataFrame, address_hashes: DataFrame
) -> DataFrame:
    """Return the ids of rows that match a requester by join key or by address hash."""
    digest = F.sha2(normalize_address(spec.address), 256)
    matches = (
        lookup_join(df, linked_ids, spec.tie),
        lookup_join(df.withColumn("digest", digest), address_hashes, "digest"),
    )
    return union_all(
        matched_df.select(spec.row_id) for matched_df in matches
    ).distinct()


def _erased_ids(erased_rows: DataFrame, spec: _PiiSpec) -> DataFrame:
    table_names = [
        name for name, table_spec in PII_TABLES.items() if table_spec is spec
    ]
    return distinct_keys(
        erased_rows.filter(F.col("table_name").isin(table_names)), "row_id"
    ).toDF(spec.row_id)
