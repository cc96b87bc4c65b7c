"""Properties: results ignore input partitioning; column rules match a
plain Python statement of them on generated values."""

from __future__ import annotations

import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from longshot.functions.rounds import round_number


labels = st.one_of(
    st.builds(lambda a, n: f"{a} - {n}", st.sampled_from(["Regular Season", "Relegation Round", "Play-offs"]),
              st.integers(-5, 60)),
    st.sampled_from(["Final", "Play-offs - Semi-finals", "A - B - 3", " - 7", "X - 2.0", "X -  4", ""]),
)


def _round(label: str):
    parts = label.split(" - ")
    if len(parts) < 2:
        return None
    text = parts[1].strip()
    digits = text[1:] if text[:1] in "+-" else text
    return int(text) if digits.isdigit() and abs(int(text)) < 2**31 else None


@settings(max_examples=30, deadline=None)
@given(st.lists(labels, min_size=1, max_size=20))
def test_round_number_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "label string")
    got = [r[0] for r in df.select(round_number("label")).collect()]
    assert got == [_round(v) for v in values]


def _f32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


prices = st.one_of(st.none(), st.sampled_from([1.2, 1.5, 1.6, 1.8, 2.1, 2.3, 2.5, 3.3, 4.0, 4.5, 6.0, 9.0]))
scores = st.one_of(st.none(), st.sampled_from(["0", "1", "2", "3", "9", "10"]))


def _flags(h, d, a, hs, as_):
    def gt(x, y):
        return None if x is None or y is None else x > y

    def ge4(x):
        return None if x is None else x >= 4

    def both(x, y):
        if x is False or y is False:
            return False
        return None if x is None or y is None else True

    def either(*xs):
        if any(x is True for x in xs):
            return True
        return None if any(x is None for x in xs) else False
    eq = None if hs is None or as_ is None else hs == as_
    home_up, draw_up, away_up = both(ge4(h), gt(hs, as_)), both(ge4(d), eq), both(ge4(a), gt(as_, hs))
    surprise = 1 if either(home_up, draw_up, away_up) else 0
    giant = None
    if either(home_up, both(draw_up, gt(h, a))):
        giant = "away"
    elif either(away_up, both(draw_up, gt(a, h))):
        giant = "home"
    gap = None if h is None or a is None else abs(_f32(_f32(h) - _f32(a))) >= 0.5
    fav = either(both(gt(a, h), gt(hs, as_)), both(gt(h, a), gt(as_, hs)))
    fav = 1 if both(fav, gap) else 0
    return surprise, giant, fav
