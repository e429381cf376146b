"""Field rules of the login form, as Column expressions.

The form declares an email input (``type="email"``, required), a password
input (required) and an optional "remember me" checkbox.  A browser cleans
and checks these fields before it submits; the expressions below apply the
same rules to stored rows so they can be checked in bulk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The HTML "valid e-mail address" syntax: an ASCII local part of letters,
# digits and .!#$%&'*+/=?^_`{|}~- ; then '@'; then dot-separated labels of
# 1 to 63 letters, digits or hyphens that neither start nor end with a hyphen.
# The label repetition is possessive (*+) so that an address with thousands of
# labels does not exhaust the regex engine's stack, and the match ends at \z
# because '$' would also accept a trailing line terminator.
EMAIL_PATTERN = (
    r"^[a-zA-Z0-9.!#$%&'*+/=?^_`{|}~-]+@[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?"
    r"(?:\.[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*+\z"
)

# What the browser strips from an email value: CR and LF anywhere, then
# space, tab and form feed at both ends.
LINE_BREAKS = "\r\n"
EMAIL_TRIM = " \t\f"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_email(email: Column | str) -> Column:
    """Email as submitted: CR/LF removed, then space/tab/form feed trimmed."""
    return F.btrim(F.translate(_col(email), LINE_BREAKS, ""), F.lit(EMAIL_TRIM))


def clean_password(password: Column | str) -> Column:
    """Password as submitted: CR/LF removed, nothing trimmed."""
    return F.translate(_col(password), LINE_BREAKS, "")


def is_blank(value: Column) -> Column:
    """True when a cleaned value is NULL or empty (never NULL itself)."""
    return value.isNull() | (value == "")


def email_syntax_ok(cleaned: Column) -> Column:
    """True when a cleaned, non-empty email matches the HTML email syntax."""
    return F.coalesce(cleaned.rlike(EMAIL_PATTERN), F.lit(False))


def normalise_email(email: Column | str) -> Column:
    """Cleaned email lower-cased; the key used to match posts to accounts."""
    return F.lower(clean_email(email))
