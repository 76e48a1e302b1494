"""Default reference time and settings for the built-in queries."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from tillback.settings import Scope, Settings

# Snapshot time of the export.
NOW = datetime(2024, 1, 31, 12)

MAIN_SHOPS = (1, 2)

# Codes generated with this secret are for trial runs only. Production runs must supply their own.
TRIAL_SECRET = "trial-run-secret"

BASE_SETTINGS = Settings(enabled=True, scopes=(Scope(MAIN_SHOPS),))

TEN_PERCENT_SCOPE = Scope(MAIN_SHOPS, voucher_enabled=True, percent=10, valid_days=10)
VOUCHER_SETTINGS = replace(
    BASE_SETTINGS, scopes=(TEN_PERCENT_SCOPE,), secret=TRIAL_SECRET
)
PURGE_SETTINGS = replace(VOUCHER_SETTINGS, purge_enabled=True)
SHORT_VALIDITY_SETTINGS = replace(
    PURGE_SETTINGS, scopes=(replace(TEN_PERCENT_SCOPE, valid_days=2),)
)

OUTLET_SCOPE = Scope((4,), voucher_enabled=True, percent=15, valid_days=7)
THREE_SCOPE_SETTINGS = replace(
    VOUCHER_SETTINGS, scopes=(TEN_PERCENT_SCOPE, Scope((3,)), OUTLET_SCOPE)
)
