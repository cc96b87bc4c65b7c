"""Tests of JSON texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_complete_json(text: str | Column) -> Column:
    """True when a text is exactly one JSON value, white space around it aside.

    The parser stops after the first value. So the text has to parse inside an
    array, which shows anything left over but further items, and as a member
    of an object, which shows those. Keys may repeat if the session allows it.
    """
    in_array, in_object = _inside(text)
    return F.coalesce(in_array.isNotNull() & in_object.isNotNull(), F.lit(False))


def complete_json(text: str | Column) -> Column:
    """The VARIANT of a text that is exactly one JSON value; NULL for others."""
    in_array, in_object = _inside(text)
    return F.when(in_object.isNotNull(), F.try_variant_get(in_array, "$[0]", "variant"))


def _inside(text: str | Column) -> tuple[Column, Column]:
    t = F.col(text) if isinstance(text, str) else text
    return (F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))),
            F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}"))))
