"""Contact cleaning: e-mail addresses and phone numbers.

Cleaning is deliberately simple and predictable. An e-mail is trimmed of ASCII spaces and
lower-cased; it is valid when the whole cleaned value has the usual local@domain.tld shape. A phone
keeps its ASCII digits only; the cleaned number is the +7 country prefix followed by the last ten
digits (all digits when there are fewer), and it is valid when ten or more digits were present.
A NULL input gives NULL in both the cleaned value and its flag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value e-mail shape: local part, @, domain labels, a dot, a top-level domain of 2+ letters.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
# The same shape restricted to lower case, which every cleaned e-mail must satisfy.
LOWER_EMAIL_PATTERN = r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\z"

PHONE_PREFIX = "+7"
PHONE_DIGITS = 10


def ascii_trim(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(col, F.lit(" "))


def clean_email(email: Column) -> Column:
    return F.lower(ascii_trim(email))


def is_valid_email(cleaned: Column) -> Column:
    return cleaned.rlike(EMAIL_PATTERN)


def phone_digits(phone: Column) -> Column:
    return F.regexp_replace(phone, "[^0-9]", "")


def clean_phone(phone: Column, prefix: str = PHONE_PREFIX, digits: int = PHONE_DIGITS) -> Column:
    """Prefix followed by the last ``digits`` digits of the number (all of them when fewer)."""
    return F.concat(F.lit(prefix), F.substring(phone_digits(phone), -digits, digits))


def is_valid_phone(cleaned: Column, prefix: str = PHONE_PREFIX, digits: int = PHONE_DIGITS) -> Column:
    return cleaned.startswith(prefix) & (F.length(cleaned) == len(prefix) + digits)


def is_strict_phone(phone: Column) -> Column:
    """Stricter national rule: 11 digits starting with 7 or 8, or 10 digits starting with 9."""
    d = phone_digits(phone)
    return d.rlike(r"^[78][0-9]{10}\z") | d.rlike(r"^9[0-9]{9}\z")


def with_clean_email(df, col: str = "email"):
    cleaned = clean_email(F.col(col))
    return df.withColumns({"clean_email": cleaned, "is_valid_email": is_valid_email(cleaned)})


def with_clean_phone(df, col: str = "phone_number", strict: bool = False):
    """Add ``clean_phone`` and ``is_valid_phone``; ``strict`` also requires a national number."""
    cleaned = clean_phone(F.col(col))
    valid = is_valid_phone(cleaned)
    if strict:
        valid = valid & is_strict_phone(F.col(col))
    return df.withColumns({"clean_phone": cleaned, "is_valid_phone": valid})
