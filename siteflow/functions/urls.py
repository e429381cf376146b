"""URL handling as Column expressions.

Paths are taken from URLs exactly as logged: a leading ``scheme://authority``
is dropped and the text is cut at the first ``?`` or ``#``.  Nothing is
percent-decoded or case-folded, because routing matches the logged path.
A regular expression is used instead of ``parse_url`` because ``parse_url``
fails on malformed URLs under ANSI mode and ``try_parse_url`` loses the path.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Optional scheme://authority, then the path up to the first '?' or '#'.
# Scheme: a letter, then letters, digits, '+', '.', '-' (RFC 3986).
PATH_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_path(url: Column | str) -> Column:
    """Path of a URL as logged; ``/`` when empty, NULL for a NULL or empty URL."""
    u = _col(url)
    raw = F.regexp_extract(u, PATH_PATTERN, 1)
    return F.when(u.isNull() | (u == ""), F.lit(None).cast("string")).when(raw == "", F.lit("/")).otherwise(raw)


def url_query(url: Column | str) -> Column:
    """Query string after the first ``?`` up to the next ``#``; NULL without ``?``."""
    u = _col(url)
    return F.when(F.instr(u, "?") > 0, F.regexp_extract(u, r"^[^?]*\?([^#]*)", 1))


def query_names(query: Column | str) -> Column:
    """Distinct parameter names of a query string, in order of appearance.

    Pieces are split on ``&``; empty pieces are skipped and a name is the
    text before the first ``=`` (the whole piece if none), kept as logged.
    """
    pieces = F.split(_col(query), "&", -1)
    names = F.transform(F.filter(pieces, lambda p: p != ""), lambda p: F.substring_index(p, "=", 1))
    return F.array_distinct(names)


def query_param(query: Column | str, name: str) -> Column:
    """Raw value of the first query piece named exactly ``name``.

    The value is the text after the piece's first ``=``; a piece that is
    just the name has the empty value.  NULL when no piece has that name.
    """
    pieces = F.split(_col(query), "&", -1)
    first = F.get(F.filter(pieces, lambda p: F.substring_index(p, "=", 1) == F.lit(name)), 0)
    return F.when(F.instr(first, "=") > 0, F.substr(first, F.instr(first, "=") + 1)).when(
        first.isNotNull(), F.lit("")
    )


# Python workers receive the helpers below by value with each task, so the
# package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ESCAPE_RUN = re.compile(r"(?:%[0-9A-Fa-f]{2})+")


def _decode_run(match: re.Match) -> str:
    raw = bytes.fromhex(match.group(0).replace("%", ""))
    text = raw.decode("utf-8", errors="surrogateescape")
    # Bytes that are not valid UTF-8 come back as lone surrogates; keep
    # their escapes as written.
    return "".join(f"%{ord(ch) - 0xDC00:02X}" if 0xDC80 <= ord(ch) <= 0xDCFF else ch for ch in text)


def decode_escapes_keep_invalid(text: str | None) -> str | None:
    """Decode each ``%XX`` escape as UTF-8; escapes that are not valid stay as written."""
    if text is None:
        return None
    return _ESCAPE_RUN.sub(_decode_run, text)


def decode_escapes_or_keep(text: str | None) -> str | None:
    """Decode ``%XX`` escapes as UTF-8, or return ``text`` unchanged if any escape fails.

    A ``%`` not followed by two hex digits, or escapes forming invalid UTF-8,
    make the whole value undecodable.  ``+`` is not treated as a space.
    """
    if text is None or "%" not in text:
        return text
    out = bytearray()
    i = 0
    n = len(text)
    while i < n:
        ch = text[i]
        if ch == "%":
            hexpair = text[i + 1 : i + 3]
            if len(hexpair) != 2 or any(c not in "0123456789abcdefABCDEF" for c in hexpair):
                return text
            out.append(int(hexpair, 16))
            i += 3
        else:
            out.extend(ch.encode("utf-8", errors="surrogatepass"))
            i += 1
    try:
        return out.decode("utf-8")
    except UnicodeDecodeError:
        return text


@F.pandas_udf(StringType())
def percent_decode_lenient(s: pd.Series) -> pd.Series:
    """Vectorised :func:`decode_escapes_keep_invalid`."""
    return s.map(decode_escapes_keep_invalid, na_action="ignore")


@F.pandas_udf(StringType())
def percent_decode_strict(s: pd.Series) -> pd.Series:
    """Vectorised :func:`decode_escapes_or_keep`."""
    return s.map(decode_escapes_or_keep, na_action="ignore")
