"""Match page URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_id(url: str | Column) -> Column:
    """Site match id of a match page URL: the text after the sixth ``/``, or
    after the last one where there are fewer, then after its last ``-``, then
    before the next ``/``."""
    u = F.col(url) if isinstance(url, str) else url
    after_dash = F.substring_index(F.element_at(F.split(u, "/", 7), -1), "-", -1)
    return F.substring_index(after_dash, "/", 1)
