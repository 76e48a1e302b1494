"""Campaign settings, validated on construction so that errors surface before any job starts."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from decimal import Decimal
from typing import Any

# The send log is shared by four campaign types; type 1 is the abandoned cart campaign.
CART_CAMPAIGN_TYPE = 1
CAMPAIGN_TYPES = (1, 2, 3, 4)

# Campaign defaults: voucher code prefix, maximum cart age, idle threshold and report window.
CODE_PREFIX = "FLW-1-"
LOOKBACK_DAYS = 7
IDLE_HOURS = 4
REPORT_DAYS = 30

# An order is attributed to a message only if it is placed within this window after the send.
RECOVERY_WINDOW = timedelta(days=7)

WITH_VOUCHER = "voucher"
WITHOUT_VOUCHER = "no_voucher"

# Matches a placeholder in an email body or a link pattern.
TOKEN_PATTERN = r"\{([a-z_]+)\}"

# Product columns available as placeholders in link patterns.
LINK_FIELDS = ("id_product", "link_rewrite", "category", "id_image")


@dataclass(frozen=True)
class LinkPatterns:
    """Shop URL templates. ``{category_path}`` is the category plus a slash, or empty if none."""

    product: str = "{shop_url}/{category_path}{id_product}-{link_rewrite}.html"
    image: str = "{shop_url}/{id_image}-small_default/{link_rewrite}.jpg"
    order: str = "{shop_url}/order"

    def __post_init__(self) -> None:
        _validate_tokens(self.order, {"shop_url"})
        for pattern in (self.product, self.image):
            _validate_tokens(pattern, {"shop_url", "category_path", *LINK_FIELDS})


@dataclass(frozen=True)
class Scope:
    """A group of shops that share customers, and the voucher offer for those customers.

    A customer gets at most one message per scope and run. ``shop_ids=None`` means every shop.
    """

    shop_ids: tuple[int, ...] | None = None
    voucher_enabled: bool = False
    percent: Decimal | float = 0
    valid_days: int = 0

    def __post_init__(self) -> None:
        if self.shop_ids is not None:
            object.__setattr__(self, "shop_ids", tuple(self.shop_ids))
            if not self.shop_ids:
                raise ValueError(
                    "shop_ids must name at least one shop, or be None for all"
                )
        _validate_bool("voucher_enabled", self.voucher_enabled)
        if not self.voucher_enabled:
            return
        if not 0 < self.percent <= 100:
            raise ValueError(
                f"percent must be above 0 and at most 100, not {self.percent}"
            )
        if Decimal(str(self.percent)) % Decimal("0.01"):
            raise ValueError(
                f"percent can have at most two decimals, not {self.percent}"
            )
        _validate_int("valid_days", self.valid_days, at_least=1)


@dataclass(frozen=True)
class Settings:
    """Run configuration, excluding input tables and the run timestamp. All flags default to off.

    ``secret`` keys the hash used to generate voucher codes; anyone who knows it can compute them.
    """

    enabled: bool = False
    purge_enabled: bool = False
    scopes: tuple[Scope, ...] = field(default_factory=lambda: (Scope(),))
    lookback_days: int = LOOKBACK_DAYS
    idle_hours: int = IDLE_HOURS
    code_prefix: str = CODE_PREFIX
    secret: str = field(default="", repr=False)
    voucher_name: str = "A little off your basket"
    fallback_language: str = "en"
    links: LinkPatterns = field(default_factory=LinkPatterns)

    def __post_init__(self) -> None:
        object.__setattr__(self, "scopes", tuple(self.scopes))
        _validate_bool("enabled", self.enabled)
        _validate_bool("purge_enabled", self.purge_enabled)
        _validate_int("lookback_days", self.lookback_days, at_least=0)
        _validate_int("idle_hours", self.idle_hours, at_least=0)
        if not self.scopes:
            raise ValueError("at least one scope is needed")
        shop_ids = self.shop_ids
        has_overlap = (
            len(self.scopes) > 1
            if shop_ids is None
            else len(set(shop_ids)) < len(shop_ids)
        )
        if has_overlap:
            raise ValueError("a shop can belong to only one scope")
        if not self.code_prefix:
            raise ValueError(
                "code_prefix must not be empty: the purge would match every voucher"
            )
        if self.issues_vouchers and not self.secret:
            raise ValueError("a secret is needed to draw voucher codes")

    @property
    def shop_ids(self) -> tuple[int, ...] | None:
        """Shop IDs across all scopes, or None if every shop is included."""
        if any(scope.shop_ids is None for scope in self.scopes):
            return None
        return tuple(shop_id for scope in self.scopes for shop_id in scope.shop_ids)

    @property
    def issues_vouchers(self) -> bool:
        """Whether any scope offers a voucher."""
        return any(scope.voucher_enabled for scope in self.scopes)

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON or TOML whose keys are the field names."""
        fields = dict(config)
        if "scopes" in fields:
            fields["scopes"] = [Scope(**scope) for scope in fields["scopes"]]
        if "links" in fields:
            fields["links"] = LinkPatterns(**fields["links"])
        return cls(**fields)


def _validate_tokens(pattern: str, allowed: set[str]) -> None:
    if unknown := set(re.findall(TOKEN_PATTERN, pattern)) - allowed:
        raise ValueError(
            f"{pattern!r} uses {sorted(unknown)}; it can use {sorted(allowed)}"
        )


def _validate_bool(name: str, value: object) -> None:
    if not isinstance(value, bool):
        raise ValueError(f"{name} must be true or false, not {value!r}")


def _validate_int(name: str, value: object, at_least: int) -> None:
    if not isinstance(value, int) or value < at_least:
        raise ValueError(
            f"{name} must be a whole number of at least {at_least}, not {value!r}"
        )
