"""League tables and alias suggestions as DuckDB SQL."""

STANDINGS_BY_ROUND_SQL = r"""
WITH matches AS (
  SELECT *, try_cast(regexp_extract(round, '^Regular Season - (-?[0-9]+)$', 1) AS INTEGER) AS n FROM fixtures
), sides AS (
  SELECT league, season, n, home_team AS club, home_goals AS f, away_goals AS a FROM matches WHERE n IS NOT NULL
  UNION ALL
  SELECT league, season, n, away_team, away_goals, home_goals FROM matches WHERE n IS NOT NULL
), played AS (SELECT * FROM sides WHERE f IS NOT NULL AND a IS NOT NULL
), grid AS (
  SELECT * FROM (SELECT DISTINCT league, season, n AS round FROM played)
  JOIN (SELECT DISTINCT league, season, club FROM sides) USING (league, season)
), totals AS (
  SELECT g.league, g.season, g.round, g.club, count(p.f) AS played, count(*) FILTER (p.f > p.a) AS won,
         count(*) FILTER (p.f = p.a) AS drawn, count(*) FILTER (p.f < p.a) AS lost,
         coalesce(sum(p.f), 0)::BIGINT AS goals_for, coalesce(sum(p.a), 0)::BIGINT AS goals_against
  FROM grid g LEFT JOIN played p
    ON p.league = g.league AND p.season = g.season AND p.club = g.club AND p.n <= g.round
  GROUP BY ALL
)
SELECT league, season, round, club,
       rank() OVER (PARTITION BY league, season, round
                    ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC) AS position,
       played, won, drawn, lost, goals_for, goals_against, 3 * won + drawn AS points
FROM totals
"""

ALIAS_SUGGESTIONS_SQL = r"""
WITH o AS (
  SELECT *, CASE WHEN regexp_full_match(home_score, '\s*[+-]?[0-9]+\s*') THEN home_score::INTEGER END AS hs,
         CASE WHEN regexp_full_match(away_score, '\s*[+-]?[0-9]+\s*') THEN away_score::INTEGER END AS as_
  FROM historical_odds h
  WHERE NOT EXISTS (FROM fixtures f WHERE f.season = h.season AND f.home_team = h.home_team AND f.away_team = h.away_team)
), f AS (
  SELECT *, CASE lower(league) WHEN 'epl' THEN 'premier-league' WHEN 'ligue1' THEN 'ligue-1'
                 WHEN 'seriea' THEN 'serie-a' ELSE lower(league) END AS competition
  FROM fixtures x
  WHERE NOT EXISTS (FROM historical_odds h
                    WHERE x.season = h.season AND x.home_team = h.home_team AND x.away_team = h.away_team)
), pairs AS (
  SELECT o.competition, o.season,
         CASE WHEN o.home_team = f.home_team THEN o.away_team ELSE o.home_team END AS odds_name,
         CASE WHEN o.home_team = f.home_team THEN f.away_team ELSE f.home_team END AS fixture_name,
         hs = home_goals AND as_ = away_goals AS same, hs + as_ + home_goals + away_goals IS NOT NULL AS known
  FROM o JOIN f ON o.competition = f.competition AND o.season = f.season
    AND (o.home_team = f.home_team) <> (o.away_team = f.away_team)
), counted AS (
  SELECT competition, season, odds_name, fixture_name, count(*) AS meetings,
         count(*) FILTER (known AND same) AS same_score, count(*) FILTER (known AND NOT same) AS other_score
  FROM pairs GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY competition, season, odds_name ORDER BY same_score DESC) AS place FROM counted
"""
