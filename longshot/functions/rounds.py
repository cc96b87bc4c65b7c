"""Round labels, competition slugs and surrogate ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# League labels of the fixture feed whose odds-site slug is not just the
# lower-cased label (the other leagues only change case).
LEAGUE_SLUGS = {"epl": "premier-league", "ligue1": "ligue-1", "seriea": "serie-a"}

# Surrogate id inputs: separator between parts and the marker of a NULL part.
PART_SEPARATOR = "|"
NULL_MARK = "\\N"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_number(label: str | Column) -> Column:
    """Integer after ``' - '`` in a round label: the second piece of the label
    split on ``' - '``; NULL without a separator or for a non-integer piece."""
    return F.try_element_at(F.split(_col(label), " - "), F.lit(2)).try_cast("int")


def competition_slug(league: str | Column) -> Column:
    """Odds-site competition slug of a fixture-feed league label."""
    low = F.lower(_col(league))
    expr = None
    for label, slug in LEAGUE_SLUGS.items():
        expr = (F.when(low == label, F.lit(slug)) if expr is None
                else expr.when(low == label, F.lit(slug)))
    return expr.otherwise(low)


def surrogate_id(*cols: str | Column) -> Column:
    """Non-negative bigint below 2^63-1 that depends only on the given values.

    The parts are cast to text, NULL-marked, joined with a separator and
    hashed with MD5; the first 15 hex digits (60 bits) form the id, so any
    engine with MD5 reproduces it.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_MARK)) for c in cols]
    digest = F.md5(F.concat_ws(PART_SEPARATOR, *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
