"""Masking of personal data in free text and in fields with sensitive names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Free-text patterns, applied in this order (leftmost, non-overlapping matches).
EMAIL_PATTERN = "[A-Za-z0-9._%+-]+@([A-Za-z0-9.-]+\\.[A-Za-z]{2,})"
CARD_PATTERN = "\\b\\d{4}[\\s-]?\\d{4}[\\s-]?\\d{4}[\\s-]?\\d{4}\\b"
PHONE_PATTERN = "\\b(\\+?\\d{1,3}[\\s.-]?)?\\(?\\d{3}\\)?[\\s.-]?\\d{3}[\\s.-]?\\d{4}\\b"
MASK = "***"

# Columns of the feeds that name a person or say how to reach one, and secrets.
SENSITIVE_FIELDS = ["password", "first_name", "last_name", "email", "phone", "contact_email", "contact_phone", "shipping_address"]


def mask_pii(col: Column) -> Column:
    """Email local parts -> ``***@domain``, card numbers and phone numbers -> ``***``."""
    c = F.regexp_replace(col, EMAIL_PATTERN, "***@$1")
    c = F.regexp_replace(c, CARD_PATTERN, MASK)
    return F.regexp_replace(c, PHONE_PATTERN, MASK)


def mask_sensitive_fields(df, extra: list[str] | None = None):
    """Replace the values of columns with sensitive names by ``***``."""
    names = {n.lower() for n in SENSITIVE_FIELDS + (extra or [])}
    return df.withColumns({c: F.when(F.col(c).isNotNull(), F.lit(MASK)) for c in df.columns if c.lower() in names})
