"""Betting returns as DuckDB SQL."""

BETTING_RETURNS_SQL = """
WITH bets AS (
  SELECT competition, season, 'upset' AS strategy, home_win_opening AS price, home_score > away_score AS won
  FROM historical_odds WHERE home_win_opening >= 4
  UNION ALL
  SELECT competition, season, 'upset', draw_opening, home_score = away_score FROM historical_odds WHERE draw_opening >= 4
  UNION ALL
  SELECT competition, season, 'upset', away_win_opening, home_score < away_score
  FROM historical_odds WHERE away_win_opening >= 4
  UNION ALL
  SELECT competition, season, 'favourite', least(home_win_opening, away_win_opening),
         CASE WHEN home_win_opening < away_win_opening THEN home_score > away_score ELSE home_score < away_score END
  FROM historical_odds WHERE abs(home_win_opening - away_win_opening) >= 0.5::FLOAT
), groups AS (
  SELECT DISTINCT competition, season, strategy
  FROM historical_odds CROSS JOIN (VALUES ('upset'), ('favourite')) AS s(strategy)
)
SELECT competition, season, strategy, count(won) AS bets, count(*) FILTER (won) AS wins,
       CASE WHEN count(won) > 0 THEN coalesce(sum(price::DOUBLE) FILTER (won), 0) / count(won) END AS return_per_unit
FROM groups LEFT JOIN bets USING (competition, season, strategy)
GROUP BY ALL
"""
