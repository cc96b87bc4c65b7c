"""Listing-page and capture views of :mod:`longshot.plans.odds` stated in
DuckDB SQL, over tables registered under their own names."""

_PAGE_COUNT = """coalesce(list_max(list_transform(
    list_filter(regexp_extract_all(html, '<a\\b[^>]*>'),
                lambda t: list_contains(string_split_regex(trim(regexp_extract(t, '\\bclass\\s*=\\s*"([^"]*)"', 1)), '\\s+'),
                                   'pagination-link')),
    lambda t: TRY_CAST(CASE WHEN regexp_full_match(trim(regexp_extract(t, '\\bdata-number\\s*=\\s*"([^"]*)"', 1)), '[+-]?[0-9]+')
                       THEN regexp_extract(t, '\\bdata-number\\s*=\\s*"([^"]*)"', 1) END AS INTEGER))), 1)"""

LISTING_PAGE_COUNTS_SQL = f"""
SELECT DISTINCT competition, season, url, fetched_at, {_PAGE_COUNT} AS pages FROM listing_html
"""

_EXPECTED = f"""
WITH firsts AS (
    SELECT competition, season, regexp_replace(url, '#.*$', '') AS base_url, fetched_at, {_PAGE_COUNT} AS pages
    FROM listing_html WHERE page = 1
), latest AS (
    SELECT * FROM firsts
    QUALIFY row_number() OVER (PARTITION BY competition, season, base_url
                               ORDER BY fetched_at DESC, pages DESC) = 1
), expanded AS (
    SELECT competition, season, base_url, fetched_at AS set_at,
           CAST(unnest(generate_series(1, pages)) AS INTEGER) AS page FROM latest
)
SELECT competition, season, base_url, page,
       CASE WHEN page = 1 THEN base_url ELSE base_url || '#/page/' || CAST(page AS VARCHAR) || '/' END AS url,
       set_at
FROM expanded
"""

EXPECTED_LISTING_PAGES_SQL = f"SELECT competition, season, base_url, page, url FROM ({_EXPECTED})"

MISSING_LISTING_PAGES_SQL = f"""
SELECT competition, season, base_url, page, url FROM ({_EXPECTED}) e
WHERE NOT EXISTS (SELECT 1 FROM listing_html l WHERE l.url = e.url AND l.fetched_at >= e.set_at)
"""

MATCH_IDS_SQL = """
WITH urls AS (
    SELECT DISTINCT match_url, string_split(match_url, '/') AS pieces FROM responses
)
SELECT match_url, string_split(string_split(
           array_to_string(pieces[least(len(pieces), 7):], '/'), '-')[-1], '/')[1] AS match_id
FROM urls
"""

CAPTURE_VOLUME_SQL = """
SELECT match_url, COUNT(*) AS responses,
       CAST(SUM(CASE WHEN contains(response_url, '.dat') AND contains(response_url, 'match-event')
                     THEN 1 ELSE 0 END) AS BIGINT) AS odds,
       CAST(SUM(CASE WHEN contains(response_url, '.dat') AND contains(response_url, 'postmatch-score')
                      AND NOT contains(response_url, 'match-event') THEN 1 ELSE 0 END) AS BIGINT) AS scores,
       COUNT(*) - CAST(SUM(CASE WHEN contains(response_url, '.dat') AND (contains(response_url, 'match-event')
                      OR contains(response_url, 'postmatch-score')) THEN 1 ELSE 0 END) AS BIGINT) AS other,
       MIN(captured_at) AS first_at, MAX(captured_at) AS last_at
FROM responses GROUP BY match_url
"""
