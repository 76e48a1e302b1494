"""Tests for settings defaults and validation at construction time."""

import pytest

from tillback.settings import Scope, Settings


def test_feature_flags_are_disabled_by_default():
    settings = Settings()
    assert not (settings.enabled or settings.purge_enabled or settings.issues_vouchers)
    assert settings.shop_ids is None


@pytest.mark.parametrize(
    "percent, days",
    [(0, 10), (-1, 10), (100.01, 10), (float("nan"), 10), (0.001, 10), (10, 0)],
)
def test_rejects_invalid_voucher_percent_or_validity(percent, days):
    with pytest.raises(ValueError):
        Scope(voucher_enabled=True, percent=percent, valid_days=days)


@pytest.mark.parametrize(
    "values, complaint",
    [
        ({"scopes": [{"shop_ids": [1, 2]}, {"shop_ids": [2]}]}, "only one scope"),
        ({"scopes": [{}, {"shop_ids": [2]}]}, "only one scope"),
        ({"scopes": [{"shop_ids": []}]}, "at least one shop"),
        ({"scopes": []}, "at least one scope"),
        (
            {"scopes": [{"voucher_enabled": True, "percent": 5, "valid_days": 1}]},
            "secret",
        ),
        ({"code_prefix": ""}, "code_prefix"),
        ({"enabled": "false"}, "true or false"),
        ({"idle_hours": -1}, "idle_hours"),
        ({"links": {"product": "{shop_url}/{colour}"}}, "colour"),
    ],
)
def test_rejects_invalid_settings(values, complaint):
    with pytest.raises(ValueError, match=complaint):
        Settings.from_mapping(values)


def test_repr_omits_secret():
    # Dummy secret for testing only.
    assert "hush" not in repr(Settings(secret="hush"))
