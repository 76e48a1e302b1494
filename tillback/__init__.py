"""Abandoned-cart recovery campaigns and their analytics on Apache Spark."""

from tillback.settings import LinkPatterns, Scope, Settings
from tillback.sources.store import Store
from tillback.sources.tables import ShopTables

__all__ = ["LinkPatterns", "Scope", "Settings", "ShopTables", "Store"]
