"""Match outcome tests on opening prices and text scores.

Scores are stored as text and compared as text, as the warehouse does, so
``'10' > '9'`` is false. Prices are single-precision floats; the favourite
gap is computed in single precision before it is compared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Opening price from which a side counts as a long shot.
UPSET_THRESHOLD = 4.0
# Smallest home/away price gap for a clear favourite.
FAVOURITE_GAP = 0.5



def _prices() -> tuple[Column, Column, Column]:
    return F.col("home_win_opening"), F.col("draw_opening"), F.col("away_win_opening")


def _scores() -> tuple[Column, Column]:
    return F.col("home_score"), F.col("away_score")


def home_upset(threshold: float = UPSET_THRESHOLD) -> Column:
    hs, as_ = _scores()
    return (_prices()[0] >= F.lit(threshold)) & (hs > as_)


def draw_upset(threshold: float = UPSET_THRESHOLD) -> Column:
    hs, as_ = _scores()
    return (_prices()[1] >= F.lit(threshold)) & (hs == as_)


def away_upset(threshold: float = UPSET_THRESHOLD) -> Column:
    hs, as_ = _scores()
    return (_prices()[2] >= F.lit(threshold)) & (hs < as_)


def surprise_test(threshold: float = UPSET_THRESHOLD) -> Column:
    """Boolean (possibly NULL) upset test in SQL three-valued logic."""
    return home_upset(threshold) | draw_upset(threshold) | away_upset(threshold)


def is_surprise(threshold: float = UPSET_THRESHOLD) -> Column:
    """1 for an upset, else 0; a NULL test counts as 0."""
    return F.when(surprise_test(threshold), F.lit(1)).otherwise(F.lit(0))


def fallen_giant(threshold: float = UPSET_THRESHOLD,
                 home: str = "home_team", away: str = "away_team") -> Column:
    """The favoured side that lost or drew an upset; NULL otherwise, and for
    an upset draw at equal home and away prices."""
    h, _, a = _prices()
    return (F.when(home_upset(threshold) | (draw_upset(threshold) & (h > a)), F.col(away))
             .when(away_upset(threshold) | (draw_upset(threshold) & (h < a)), F.col(home)))


def favourite_won(min_gap: float = FAVOURITE_GAP) -> Column:
    """1 when the cheaper of home and away won by a clear price gap, else 0."""
    h, _, a = _prices()
    hs, as_ = _scores()
    gap = F.abs(h - a) >= F.lit(min_gap)
    test = (((h < a) & (hs > as_)) | ((h > a) & (hs < as_))) & gap
    return F.when(test, F.lit(1)).otherwise(F.lit(0))
