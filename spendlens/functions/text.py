"""Text predicates and normalisations used when validating raw input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign, then ASCII digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Decimal numeral: optional sign, digits, optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Purchase date as the add-expense form sends it: yyyy-MM-dd'T'HH:mm.
FORM_DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"


def is_integer_text(c: Column) -> Column:
    return c.isNotNull() & c.rlike(INTEGER_TEXT)


def is_decimal_text(c: Column) -> Column:
    return c.isNotNull() & c.rlike(DECIMAL_TEXT)


def has_visible_char(c: Column) -> Column:
    """True when the text contains a character other than Unicode white space."""
    return c.isNotNull() & c.rlike(r"(?U)\S")


def normalize_name(c: Column) -> Column:
    """Trimmed (Unicode white space at both ends) and lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
