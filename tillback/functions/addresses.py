"""Email address normalization and validation."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum address length allowed by SMTP.
MAX_ADDRESS_LENGTH = 254


def normalize_address(email: Column | str) -> Column:
    """Trim the address and lowercase A-Z. Non-ASCII letters are left unchanged."""
    return F.translate(F.trim(email), ascii_uppercase, ascii_lowercase)


def has_email_format(address: Column) -> Column:
    """Check that the address contains exactly one @, with text on both sides."""
    return address.rlike(r"\A[^@]++@[^@]++\z")


def is_valid_email(address: Column) -> Column:
    """Check that a trimmed address is well formed, has no whitespace and fits the SMTP limit."""
    return (
        has_email_format(address)
        & ~address.rlike(r"[ \t\r\n]")
        & (F.length(address) <= MAX_ADDRESS_LENGTH)
    )


def address_status(email: Column | str) -> Column:
    """Return ``accepted`` or the rejection reason: ``no_email`` or ``bad_email``."""
    address = F.trim(email)
    return (
        F.when(address.isNull() | (address == ""), "no_email")
        .when(is_valid_email(address), "accepted")
        .otherwise("bad_email")
    )
