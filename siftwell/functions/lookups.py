"""Built-in lookup tables used for enrichment, as map literals (a few dozen
entries each, so they travel inside the expression and need no join)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country code -> world region.
COUNTRY_REGION = {
    "US": "North America", "CA": "North America", "MX": "North America",
    "GB": "Europe", "DE": "Europe", "FR": "Europe", "IT": "Europe", "ES": "Europe",
    "NL": "Europe", "SE": "Europe", "NO": "Europe",
    "AU": "Oceania", "NZ": "Oceania",
    "JP": "Asia Pacific", "CN": "Asia Pacific", "IN": "Asia Pacific", "SG": "Asia Pacific",
    "HK": "Asia Pacific", "KR": "Asia Pacific",
    "BR": "Latin America", "AR": "Latin America", "CL": "Latin America",
    "ZA": "Africa", "NG": "Africa", "KE": "Africa",
}

# Currency code -> symbol.
CURRENCY_SYMBOL = {
    "USD": "$", "GBP": "£", "EUR": "€", "JPY": "¥", "AUD": "A$", "CAD": "C$", "CHF": "Fr",
    "CNY": "¥", "INR": "₹", "BRL": "R$", "ZAR": "R", "MXN": "$", "SGD": "S$", "HKD": "HK$",
    "KRW": "₩",
}


def map_literal(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def lookup(key: Column, mapping: dict[str, str], default: str | None = None) -> Column:
    value = F.element_at(map_literal(mapping), key)
    return F.coalesce(value, F.lit(default)) if default is not None else value
