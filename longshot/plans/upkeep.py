"""Analytics tables kept current from changes.

A load first writes down which odds and fixtures it is about to change, as
they were and as they will be, then changes the base table. Later the six
analytics tables are brought up to date from these notes: only the rounds,
clubs and seasons that noted rows belong to are computed again. A job that
stops anywhere in between loses nothing, as the notes stay until all six tables
are written, and computing a round twice gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.functions.rounds import competition_slug, round_number
from longshot.operators.joins import ANALYSIS_ODDS_COLUMNS, PAIRING_KEY, attach_rounds
from longshot.operators.merge import among, difference
from longshot.plans import analytics as A
from longshot.plans.analytics import C, R, S
from longshot.sources.tables import TableStore, materialize

# What the analytics read of each base table. Other columns may change freely.
READ_COLUMNS = {"historical_odds": ANALYSIS_ODDS_COLUMNS,
                "fixtures": ["season", "round", "home_team", "away_team", "league"]}
STAGING = {"stg__surprises_per_round": A.rounds_from_paired, "stg__surprises_per_club": A.matches_from_paired,
           "stg__favourites_success_per_round": A.favourites_from_paired}
SEASON_FACTS = {"fct__surprises_per_season": ("stg__surprises_per_round", "surprises"),
                "fct__favourites_success_per_season": ("stg__favourites_success_per_round", "success")}


def _notes(name: str) -> str:
    return f"pending_changes__{name}"


def note_changes(store: TableStore, name: str, stored: DataFrame, winners: DataFrame, keys: list[str]) -> None:
    """Write down what merging ``winners`` into base table ``name`` by ``keys``
    will change. Call it before the table is written."""
    columns = READ_COLUMNS[name]
    before = stored.join(winners.select(*keys), keys, "left_semi")
    changed = difference(before.select(*columns), winners.select(*columns))
    if store.exists(_notes(name)):
        changed = changed.unionByName(store.read(_notes(name))).distinct()
    store.write(changed, _notes(name))


def touched_matches(odds: DataFrame, odds_notes: DataFrame, fixture_notes: DataFrame) -> DataFrame:
    """(competition, season, home_team, away_team) of odds rows that changed or
    whose fixture did, before and after."""
    columns = [C, *PAIRING_KEY]
    paired_anew = odds.join(fixture_notes.select(*PAIRING_KEY).distinct(), PAIRING_KEY, "left_semi")
    return odds_notes.select(*columns).unionByName(paired_anew.select(*columns)).distinct()


def touched_rounds(matches: DataFrame, fixtures: DataFrame, fixture_notes: DataFrame) -> DataFrame:
    """(competition, season, round) that the matches are in or were in."""
    now = attach_rounds(matches, fixtures.join(matches.select(*PAIRING_KEY).distinct(), PAIRING_KEY, "left_semi"))
    noted = matches.join(fixture_notes.select(*PAIRING_KEY, F.col("round").alias("round_label")), PAIRING_KEY)
    # A match whose fixtures changed may have been without one, or be so now.
    without = noted.withColumn("round_label", F.lit(None).cast("string"))
    every = now.unionByName(noted).unionByName(without)
    return every.select(C, S, round_number("round_label").alias(R)).distinct()


def _aligned(fact: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """A fact table with the given cell columns: new ones are NULL."""
    return fact.select(*keys, *[F.col(f"`{c}`") if c in fact.columns else F.lit(None).cast("bigint").alias(c)
                                for c in columns])


def bring_up_to_date(store: TableStore, odds: DataFrame, fixtures: DataFrame) -> dict[str, DataFrame]:
    """The six analytics tables for the base tables as they now stand.

    Equal to a full rebuild, provided that every change since the tables were
    written was noted. Tables that don't exist yet are built in full.
    """
    names = [*A.STAGING_TABLES, *A.FACT_TABLES]
    notes = {n: store.read(_notes(n)) if store.exists(_notes(n)) else t.select(*READ_COLUMNS[n]).limit(0)
             for n, t in (("historical_odds", odds), ("fixtures", fixtures))}
    if not all(store.exists(n) for n in names):
        out = A.refresh_analytics(store, odds, fixtures)
    elif all(n.isEmpty() for n in notes.values()):
        return {n: store.read(n) for n in names}
    else:
        out = _update(store, odds.select(*ANALYSIS_ODDS_COLUMNS), fixtures, notes["historical_odds"], notes["fixtures"])
    for name, rows in notes.items():
        store.write(rows.limit(0), _notes(name))
    return out


def _update(store: TableStore, odds: DataFrame, fixtures: DataFrame, odds_notes: DataFrame,
            fixture_notes: DataFrame) -> dict[str, DataFrame]:
    matches = materialize(touched_matches(odds, odds_notes, fixture_notes))
    rounds = materialize(touched_rounds(matches, fixtures, fixture_notes))
    in_seasons = attach_rounds(among(odds, rounds.select(C, S).distinct()), fixtures)
    paired = materialize(among(in_seasons.withColumn(R, round_number("round_label")), rounds).drop(R))

    out = {}
    for name, build in STAGING.items():
        kept = among(store.read(name), rounds, "left_anti")
        out[name] = store.write(kept.unionByName(build(paired)), name)

    rows_of_facts = rounds.select(C, R).distinct()
    for name, (staging, measure) in SEASON_FACTS.items():
        seasons = A.distinct_seasons(out[staging])
        kept = _aligned(among(store.read(name), rows_of_facts, "left_anti"), [C, R], seasons)
        fresh = A.season_pivot(among(out[staging], rows_of_facts), measure, seasons)
        out[name] = store.write(kept.unionByName(fresh), name)

    # A new fixture can add clubs and rounds to its whole league and season.
    leagues = fixture_notes.select(competition_slug("league").alias(C), S).distinct()
    listed = fixtures.withColumn(C, competition_slug("league"))
    clubs = materialize(
        matches.select(C, S, F.explode(F.array("home_team", "away_team")).alias("club"))
        .unionByName(A.season_clubs(among(listed, leagues)).select(competition_slug("league").alias(C), S, "club")).distinct())
    long = A.surprises_per_club_long(out["stg__surprises_per_club"], among(listed, clubs.select(C, S).distinct()),
                                     only=lambda rows: among(rows, clubs))
    last = A.last_round(fixtures)
    kept = among(among(store.read("fct__surprises_per_club"), clubs, "left_anti"), leagues, "left_anti")
    out["fct__surprises_per_club"] = store.write(
        _aligned(kept, A.CLUB_KEY, [str(r) for r in range(1, last + 1)]).unionByName(A.surprises_per_club(long, last)),
        "fct__surprises_per_club")
    return out


def with_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The distinct rows of ``after``, and whether ``before`` lacks an equal one."""
    sides = before.withColumn("old", F.lit(True)).unionByName(after.withColumn("old", F.lit(False)))
    return (sides.groupBy(*after.columns).agg(F.min("old").alias("gone"), F.max("old").alias("known"))
            .where(~F.col("gone")).select(*after.columns, (~F.col("known")).alias("changed")))
