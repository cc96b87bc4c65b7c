"""Keyed merges of landed batches into stored tables.

A batch is first reduced to one winner per key (greatest ordering columns,
exact repeats counting once). Reducing is an aggregate, not a window, so
Spark combines rows map-side before the shuffle and a key that holds a large
share of the batch never lands whole in one task.

The merge then rewrites the stored table with plain joins on the key, which
adaptive execution turns into broadcasts where the measured bytes allow it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot import schemas

_W = "__w_"


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values (compared
    left to right, NULL lowest); remaining ties are broken by the other
    columns, so exact repeats count once and the result is deterministic."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*[F.col(k) for k in keys],
                       *[F.col(f"__best.{c}").alias(c) for c in order + rest]).select(*df.columns)


def valid_ids(df: DataFrame, column: str = "id") -> Column:
    """Rows with a usable match id: not NULL and not the empty string."""
    return F.col(column).isNotNull() & (F.col(column) != F.lit(""))


@dataclass
class MergeSpec:
    """How a winner row lands on the stored table.

    ``update``: columns a matched stored row takes from the winner.
    ``insert``: overrides for columns of a newly inserted row (others come
    from the winner, or NULL when the winner lacks them).
    """

    keys: list[str]
    columns: list[str]
    update: list[str]
    insert: dict[str, Column] = field(default_factory=dict)


def _prefixed(winners: DataFrame, spec: MergeSpec) -> DataFrame:
    cols = [F.col(k) for k in spec.keys]
    cols += [F.col(c).alias(_W + c) for c in winners.columns if c not in spec.keys]
    return winners.select(*cols).withColumn(_W + "present", F.lit(True))


def _landed(spec: MergeSpec, winner_cols: set[str], stored_present: Column | None) -> list[Column]:
    """Output columns of the merged table from a joined stored+winner row."""
    w_present = F.col(_W + "present").isNotNull()
    out = []
    for c in spec.columns:
        if c in spec.keys:
            out.append(F.col(c))
            continue
        stored = F.col(c)
        if c in spec.insert:
            new = spec.insert[c]
        elif c in winner_cols:
            new = F.col(_W + c)
        else:
            new = F.lit(None)
        if stored_present is None:  # every row has a stored side
            value = F.when(w_present, F.col(_W + c)).otherwise(stored) if c in spec.update else stored
        else:
            matched = stored_present & w_present
            value = (F.when(matched, F.col(_W + c) if c in spec.update else stored)
                     .when(w_present, new)
                     .otherwise(stored))
        out.append(value.alias(c))
    return out


def merge(stored: DataFrame, winners: DataFrame, spec: MergeSpec) -> DataFrame:
    """Stored rows updated by matching winners, plus winners new to the table.
    Several stored rows may share a key (all are updated)."""
    stored = stored.select(*spec.columns)
    winner_cols = set(winners.columns) - set(spec.keys)
    w = _prefixed(winners, spec)
    updated = stored.join(w, on=spec.keys, how="left").select(*_landed(spec, winner_cols, None))
    fresh = w.join(stored.select(*spec.keys), on=spec.keys, how="left_anti")
    empty = [F.lit(None).alias(c) for c in spec.columns if c not in spec.keys]
    inserted = fresh.select("*", *empty).select(*_landed(spec, winner_cols, F.lit(False)))
    return updated.unionByName(inserted)


def difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """The distinct rows that one of two tables has more often than the other.
    NULL equals NULL."""
    sides = before.withColumn("__side", F.lit(-1)).unionByName(after.withColumn("__side", F.lit(1)))
    return sides.groupBy(*before.columns).agg(F.sum("__side").alias("__side")).where("__side != 0").select(*before.columns)


def among(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows that agree with one of ``keys`` in all its columns, NULL with NULL,
    or with ``left_anti`` those that don't."""
    other = keys.toDF(*[f"_{c}" for c in keys.columns])
    return rows.join(other, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys.columns]), how)


# --------------------------------------------------------------------------
# The two base tables


def odds_spec(now: Column) -> MergeSpec:
    return MergeSpec(keys=schemas.ODDS_KEY, columns=schemas.ODDS_COLUMNS,
                     update=[c for c in schemas.ODDS_VALUE_COLUMNS if c != "id"] + ["updated_at"],
                     insert={"inserted_at": now})


def fixtures_spec() -> MergeSpec:
    return MergeSpec(keys=schemas.FIXTURE_KEY, columns=schemas.FIXTURE_COLUMNS,
                     update=schemas.FIXTURE_UPDATE_COLUMNS)


def seasonless_fixtures_spec() -> MergeSpec:
    """Key without season: a match overwrites every stored season's row with
    that round and pairing, season included, and leaves both audit times."""
    return MergeSpec(keys=["round", "home_team", "away_team"], columns=schemas.FIXTURE_COLUMNS,
                     update=["weekday", "date", "home_goals", "away_goals", "league", "season"])


def dedup_odds(batch: DataFrame) -> DataFrame:
    """One row per usable id: greatest updated_at, then greatest seq."""
    return latest_per_key(batch.where(valid_ids(batch)), ["id"], ["updated_at", "seq"])


def odds_rejects(batch: DataFrame) -> DataFrame:
    """Rows without a usable id (NULL or exactly empty), repeats included."""
    return batch.where(~F.coalesce(valid_ids(batch), F.lit(False)))


def dedup_fixtures(batch: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per fixture key: greatest updated_at, then greatest seq."""
    return latest_per_key(batch, keys or schemas.FIXTURE_KEY, ["updated_at", "seq"])


def odds_changes(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """What each winner would do to the stored table: ``insert``,
    ``unchanged`` (all 16 value columns equal, NULL equal to NULL) or
    ``update``, and whether it would erase good values."""
    value_cols = schemas.ODDS_VALUE_COLUMNS
    old = stored.select(*[F.col(c).alias(f"__old_{c}") if c != "id" else F.col(c) for c in value_cols])
    joined = winners.join(old, on="id", how="left")
    exists = F.col("__old_bookie").isNotNull() | F.col("__old_season").isNotNull() | \
        F.col("__old_competition").isNotNull()
    same = F.lit(True)
    for c in value_cols:
        if c != "id":
            same = same & F.col(c).eqNullSafe(F.col(f"__old_{c}"))
    placeholder = F.lit("1899-01-01 00:00:00").cast("timestamp_ntz")
    return joined.select(
        "id",
        F.when(~exists, "insert").when(same, "unchanged").otherwise("update").alias("change"),
        (exists & (F.col("opening_time") == placeholder)
         & ~F.col("__old_opening_time").eqNullSafe(placeholder)).alias("placeholder_overwrite"),
        (exists & ((F.col("home_score").isNull() & F.col("__old_home_score").isNotNull())
                   | (F.col("away_score").isNull() & F.col("__old_away_score").isNotNull())))
        .alias("scores_erased"))
