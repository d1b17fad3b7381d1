"""What each stored table is made from, so that a change rebuilds only the tables it reaches.

A table's fingerprint covers its delivered files, the run settings that its rules read, and the
fingerprints of the tables it is built from. Equal fingerprints mean equal tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import fields
from typing import NamedTuple

import marketlens
from marketlens.settings import RunSettings


class Recipe(NamedTuple):
    """Inputs are stored tables as ``layer.NAME`` or delivered ones by name; settings are fields of RunSettings."""

    inputs: tuple[str, ...]
    settings: tuple[str, ...] = ()


#: Stands for all delivered files together.
ALL_FILES = "*"

RECIPES = {
    "raw.SALES_FILES": Recipe(("sales_orders",)),
    "raw.SALES_ORDERS": Recipe(("sales_orders",)),
    "raw.CUSTOMERS": Recipe(("customers",)),
    "raw.PRODUCTS": Recipe(("products",)),
    "staging.SALES_ORDERS": Recipe(("raw.SALES_ORDERS",), ("run_ts",)),
    "staging.CUSTOMERS": Recipe(("raw.CUSTOMERS",), ("run_ts",)),
    "staging.PRODUCTS": Recipe(("raw.PRODUCTS",), ("run_ts",)),
    "staging.DELIVERY_CHECKS": Recipe(("raw.SALES_ORDERS",)),
    "staging.HELD_BACK_SALES_ORDERS": Recipe(("staging.SALES_ORDERS",)),
    "staging.PUBLISHED_SALES_ORDERS": Recipe(("staging.SALES_ORDERS",)),
    "clean.SALES_ORDERS": Recipe(("staging.SALES_ORDERS",), ("run_ts", "hold_back_deliveries")),
    "clean.REPAIRED_SALES_ORDERS": Recipe(("raw.SALES_ORDERS",), ("run_ts",)),
    "clean.REPAIR_REPORT": Recipe(("clean.REPAIRED_SALES_ORDERS",)),
    "clean.CUSTOMERS": Recipe(("staging.CUSTOMERS",), ("as_of", "run_ts")),
    "clean.PRODUCTS": Recipe(("staging.PRODUCTS",), ("as_of", "run_ts")),
    "clean.REJECTED_SALES_ORDERS": Recipe(("staging.SALES_ORDERS",)),
    "clean.REJECTED_DIMENSIONS": Recipe(("customers", "products")),
    "analytics.FACT_SALES": Recipe(("clean.SALES_ORDERS", "clean.PRODUCTS", "clean.CUSTOMERS"), ("run_ts",)),
    "analytics.DIM_CUSTOMER_SEGMENTS": Recipe(
        ("analytics.FACT_SALES",), ("as_of", "run_ts", "spend_percentiles", "recency_days")),
    "analytics.SALES_IN_USD": Recipe(("clean.SALES_ORDERS", "exchange_rates")),
    "analytics.SALES_WITHOUT_RATE": Recipe(("analytics.SALES_IN_USD",)),
    "mart.MART_REGIONAL_PERFORMANCE": Recipe(("analytics.FACT_SALES",), ("run_ts",)),
    "mart.MART_PRODUCT_PERFORMANCE": Recipe(("analytics.FACT_SALES",), ("run_ts",)),
    "mart.MART_DISCOUNT_IMPACT": Recipe(("analytics.FACT_SALES",), ("run_ts", "discount_edges")),
    "mart.MART_CUSTOMER_SEGMENTS": Recipe(("analytics.DIM_CUSTOMER_SEGMENTS",), ("run_ts",)),
    "mart.MART_RETENTION_METRICS": Recipe(("analytics.DIM_CUSTOMER_SEGMENTS",), ("run_ts",)),
}

#: For a table without a recipe of its own, any change counts.
ANYTHING = Recipe((ALL_FILES,), tuple(f.name for f in fields(RunSettings)))


def fingerprint(table: str, settings: RunSettings, delivered: Callable[[str], str]) -> str:
    """Fingerprint of a stored table; ``delivered`` gives a text that changes with a delivered table's files.

    The library's version is part of it, since another version may have other rules.
    """
    recipe = RECIPES.get(table, ANYTHING)
    parts = [marketlens.__version__, table, *(f"{name}={getattr(settings, name)!r}" for name in recipe.settings)]
    parts += [fingerprint(name, settings, delivered) if name in RECIPES else f"{name}={delivered(name)}"
              for name in recipe.inputs]
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]
