"""Shared SQL fragments of the SQL restatements (DuckDB dialect).

The SQL restatements give each job's result in plain SQL over the landed
tables (registered as views under their table names); tests compare the Spark
jobs with them.  They are written in the direct, point-by-point form, not in
the segment form the Spark jobs use, so that the two stay independent.
"""

from __future__ import annotations


def clean_ticks_cte(version: int | None = 2, name: str = "ticks") -> str:
    """Distinct valid ticks ``(cardname, setname, rarity, ts_ms, price)`` of one version."""
    vfilter = f"version = {int(version)} AND " if version is not None else ""
    return f"""{name} AS (
  SELECT DISTINCT cardname, setname, rarity, TRY_CAST(trim(timestamp) AS BIGINT) AS ts_ms, price
  FROM price_ticks
  WHERE {vfilter}price IS NOT NULL AND NOT isnan(price)
    AND regexp_full_match(trim(timestamp), '[0-9]+')
)"""


CALENDAR_CTE = """cal AS (
  SELECT season,
         CAST(strptime(begin_date, '%m/%d/%Y') AS DATE) AS begin_date,
         CAST(strptime(end_date, '%m/%d/%Y') AS DATE) AS end_date,
         epoch_ms(CAST(strptime(begin_date, '%m/%d/%Y') AS DATE)::TIMESTAMP) AS b,
         epoch_ms(CAST(strptime(end_date, '%m/%d/%Y') AS DATE)::TIMESTAMP) AS e
  FROM seasons
)"""

# Points of a time-weighted mean per key and season: bookends at B and E (latest
# earlier tick, highest price on ties) and distinct ticks in [B, E]; ordered by
# time, bookend first, then price.
TWA_POINTS_CTES = """bounds AS (
  SELECT season, b AS bound FROM cal UNION ALL SELECT season, e AS bound FROM cal
),
bookends AS (
  SELECT t.cardname, t.setname, t.rarity, x.season, x.bound AS ts_ms,
         max({'t': t.ts_ms, 'p': t.price}).p AS price
  FROM ticks t JOIN bounds x ON t.ts_ms < x.bound
  GROUP BY ALL
),
inside AS (
  SELECT t.cardname, t.setname, t.rarity, c.season, t.ts_ms, t.price
  FROM ticks t JOIN cal c ON t.ts_ms BETWEEN c.b AND c.e
),
points AS (
  SELECT *, 0 AS tick_rank FROM bookends UNION ALL SELECT *, 1 AS tick_rank FROM inside
),
paired AS (
  SELECT cardname, setname, rarity, season, ts_ms, price,
         lead(ts_ms) OVER w AS nts, lead(price) OVER w AS np
  FROM points
  WINDOW w AS (PARTITION BY cardname, setname, rarity, season ORDER BY ts_ms, tick_rank, price)
)"""


def twa_sql(version: int = 2, method: str = "trapezoid") -> str:
    value = "(nts - ts_ms) // 86400 * (price + np) / 2.0" if method == "trapezoid" else "(nts - ts_ms) // 86400 * price"
    return f"""WITH {clean_ticks_cte(version)},
{CALENDAR_CTE},
{TWA_POINTS_CTES}
SELECT cardname, setname, rarity, season,
       CASE WHEN sum((nts - ts_ms) // 86400) = 0 THEN NULL
            ELSE sum({value}) / sum((nts - ts_ms) // 86400) END AS twa
FROM paired
GROUP BY cardname, setname, rarity, season"""


# Labelled catalog rows: y = highest price at the latest time of the exact-name series.
def labelled_ctes(version: int = 2) -> str:
    return f"""{clean_ticks_cte(version)},
catalog AS (
  SELECT DISTINCT id, name, set_name, rarity FROM cards
  WHERE lang = 'en' AND legalities['vintage'] IS NOT NULL AND legalities['vintage'] <> 'not_legal'
),
recent AS (
  SELECT cardname, setname, max({{'t': ts_ms, 'p': price}}).p AS y
  FROM ticks GROUP BY cardname, setname
),
labelled AS (
  SELECT c.id, c.name, c.set_name, c.rarity, r.y
  FROM catalog c JOIN recent r ON r.cardname = c.name AND r.setname = c.set_name
  WHERE r.y > 0
)"""
