"""What the publish jobs of :mod:`longshot.plans.publish` hand to an empty
target database, stated in DuckDB SQL over tables registered under their
own names."""

# Stored odds are one row per id, so the published rows are the table itself.
PUBLISHED_ODDS_SQL = """
SELECT * FROM historical_odds
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
"""

PUBLISHED_FIXTURES_SQL = """
SELECT * FROM fixtures
"""
