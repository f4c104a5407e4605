"""Targeting predicates: zone and geography tokens as the ad server's JSON tree.

A token is ``-1`` (any), ``a`` (equals), ``a,b`` (in list), and a ``!`` marks
negation.  The predicate is ``{"AND": [term, ...]}``, one term per column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A part of a token that reads as a whole number, spaces around it allowed.
INTEGER_PART = r"^\s*[+-]?[0-9]+\s*$"

FIELD_PREFIX = "body.features."


def _json_string(text: Column) -> Column:
    """A JSON string literal for ``text``, escaped by Spark's JSON writer."""
    return F.regexp_extract(F.to_json(F.array(text)), r"^\[(.*)\]$", 1)


def token_term(token: Column, column_name: str) -> Column:
    """The JSON term for one token, or null when the token is ``-1``."""
    t = F.coalesce(token, F.lit("nan"))
    stripped = F.regexp_replace(t, r"^!+|!+$", "")
    parts = F.split(stripped, ",")
    all_int = F.forall(parts, lambda p: p.rlike(INTEGER_PART) & F.trim(p).try_cast("bigint").isNotNull())
    int_parts = F.transform(parts, lambda p: F.trim(p).try_cast("bigint"))
    field = F.lit('"' + FIELD_PREFIX + column_name.replace("c_", "") + '"')
    single = F.when(all_int, F.element_at(int_parts, 1).cast("string")).otherwise(_json_string(F.element_at(parts, 1)))
    listed = F.when(all_int, F.to_json(int_parts)).otherwise(F.to_json(parts))
    term = F.when(t.contains(","), F.concat(F.lit('{"in":['), field, F.lit(","), listed, F.lit("]}"))) \
            .otherwise(F.concat(F.lit('{"==":['), field, F.lit(","), single, F.lit("]}")))
    term = F.when(t.contains("!"), F.concat(F.lit('{"!":['), term, F.lit("]}"))).otherwise(term)
    return F.when(t != "-1", term)


def targeting_predicate(columns: list[tuple[Column, str]]) -> Column:
    """``{"AND": [...]}`` over ``(token, column name)`` pairs, in order."""
    terms = [token_term(col, name) for col, name in columns]
    return F.concat(F.lit('{"AND":['), F.concat_ws(",", *terms), F.lit("]}"))
