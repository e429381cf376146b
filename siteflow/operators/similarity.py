"""How much of a password is made of an account's own names.

Two texts are as similar as the share of their characters that they have in
common, repeats counted: 1 for the same characters in any order, 0 for none.
Built-in functions alone do the comparison, so passwords never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ATTRIBUTES = ("username", "first_name", "last_name", "email")


def shared_share(a: Column, b: Column) -> Column:
    """Share of the characters of ``a`` and ``b`` that both have, from 0 to 1."""
    times = lambda text, char: F.length(text) - F.length(F.replace(text, char, F.lit("")))
    chars = F.array_distinct(F.regexp_extract_all(b, F.lit("(?s)."), F.lit(0)))
    shared = F.aggregate(chars, F.lit(0), lambda total, char: total + F.least(times(a, char), times(b, char)))
    return 2.0 * shared / F.greatest(F.length(a) + F.length(b), F.lit(1))


def closest_attribute(password: Column, attributes: Sequence[str] = ATTRIBUTES) -> Column:
    """``struct<attribute, similarity>`` of the attribute most like ``password``.

    The password is compared, ignoring case, with each attribute and with every
    word in it.  Of equally similar attributes the first one counts; without
    anything in common the attribute is NULL.
    """
    found = []
    for place, name in enumerate(attributes):
        value = F.lower(F.coalesce(F.col(name), F.lit("")))
        parts = F.array_append(F.split(value, r"[^\p{L}\p{N}_]+"), value)
        best = F.array_max(F.transform(parts, lambda part: shared_share(F.lower(password), part)))
        found.append(F.struct(best.alias("similarity"), F.lit(-place).alias("order"), F.lit(name).alias("name")))
    best = F.array_max(F.array(*found))
    return F.struct(F.when(best["similarity"] > 0, best["name"]).alias("attribute"), best["similarity"].alias("similarity"))
