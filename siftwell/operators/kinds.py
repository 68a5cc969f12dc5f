"""What kind of value a text is: the types a feed's columns can be declared with."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from siftwell.functions.parse import AMOUNT_RE, is_amount, is_integer_text, is_valid_email, is_valid_phone, readable_date
from siftwell.functions.text import utrim
from siftwell.operators.cleaners import is_boolean_text, is_url


def _whole(pattern: str) -> Callable[[Column], Column]:
    return lambda c: utrim(c).rlike(f"^(?:{pattern})$")


#: Kinds from narrow to wide: a column is given the first one that its values fit. A kind
#: whose values could also be plain numbers comes after those.
KINDS: dict[str, Callable[[Column], Column]] = {
    "boolean": is_boolean_text,
    "integer": is_integer_text,
    "decimal": lambda c: utrim(c).rlike(AMOUNT_RE),
    "float": _whole(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"),
    "currency": is_amount,
    "datetime": lambda c: readable_date(c).isNotNull() & c.contains(":"),
    "date": lambda c: readable_date(c).isNotNull(),
    "uuid": _whole("[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"),
    "email": is_valid_email,
    "url": is_url,
    "postal_code": _whole("[0-9]{5}(-[0-9]{4})?"),
    "phone": is_valid_phone,
    "string": lambda c: c.isNotNull(),
}


def fits(col: Column | str, kind: str) -> Column:
    """Whether a text is a value of the ``kind``; false for null."""
    return F.coalesce(KINDS[kind](F.col(col) if isinstance(col, str) else col), F.lit(False))
