"""Jobs that persist delivery outcomes and the address blocklist from the mailer's reports."""

from __future__ import annotations

from tillback.operators.delivery import (
    address_blocklist,
    is_usable_report,
    resolve_delivery_outcomes,
)
from tillback.sources.store import Store
from tillback.sources.tables import ShopTables

DELIVERY_OUTCOMES_TABLE = "message_fates"
REPORT_QUARANTINE_TABLE = "mail_delivery_quarantine"
BLOCKLIST_TABLE = "blocked_addresses"


def reconcile_deliveries(store: Store, tables: ShopTables) -> None:
    """Write each message's delivery outcome and quarantine invalid reports."""
    txn, reports = store.draft(), tables.mail_delivery
    txn.replace(
        DELIVERY_OUTCOMES_TABLE,
        resolve_delivery_outcomes(tables.mail_outbox, tables.log_email, reports),
    )
    txn.replace(REPORT_QUARANTINE_TABLE, reports.filter(~is_usable_report()).distinct())
    txn.commit()


def refresh_blocklist(store: Store, tables: ShopTables) -> None:
    """Rebuild the blocklist of addresses to exclude from future runs against this store."""
    txn = store.draft()
    txn.replace(
        BLOCKLIST_TABLE, address_blocklist(tables.mail_delivery, tables.shop_customer)
    )
    txn.commit()
