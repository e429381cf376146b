"""Decoding of stored session data.

A stored session is ``payload:stamp:signature`` where payload is the
base64url encoding (padding optional) of a JSON object.  A logged-in session
holds the account id under ``_auth_user_id`` (a string or a number).
Decoding uses ``try_to_binary`` and ``from_json`` so corrupt rows become
NULLs instead of failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteflow.functions.strict_json import strict_json

AUTH_KEY = "_auth_user_id"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def session_payload_json(session_data: Column | str) -> Column:
    """The decoded JSON text of a session payload, NULL when undecodable.

    NULL also when the data has no ``:``, since a stored session always
    carries a stamp and signature after the payload.
    """
    d = _col(session_data)
    payload = F.substring_index(d, ":", 1)
    b64 = F.translate(payload, "-_", "+/")
    raw = F.call_function("try_to_binary", b64, F.lit("base64"))
    # Bytes that are not UTF-8 text make the payload undecodable.
    text = F.call_function("try_validate_utf8", raw.cast("string"))
    return F.when(F.instr(d, ":") > 0, text)


def session_object(session_data: Column | str) -> Column:
    """The payload as a ``map<string,string>``; NULL unless it is a JSON object."""
    return strict_json(session_payload_json(session_data), "map<string,string>", "{")


def session_user_id(session_data: Column | str) -> Column:
    """Account id of a logged-in session as BIGINT, else NULL."""
    obj = session_object(session_data)
    return F.element_at(obj, F.lit(AUTH_KEY)).try_cast("bigint")


def session_state(session_data: Column | str) -> Column:
    """``'corrupt'``, ``'anonymous'`` or ``'user'`` for one stored session."""
    obj = session_object(session_data)
    return F.when(obj.isNull(), F.lit("corrupt")).when(
        F.map_contains_key(obj, F.lit(AUTH_KEY)), F.lit("user")
    ).otherwise(F.lit("anonymous"))
