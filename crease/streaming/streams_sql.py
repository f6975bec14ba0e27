"""Plain-SQL statements (DuckDB) of what each stream holds once all rows arrived.

A stream that stages or summarises each arriving row ends equal to the batch
model, so its statement is the batch statement; the running aggregates are
plain ``GROUP BY`` queries over the staged rows.
"""

from __future__ import annotations

from crease.functions import sqltext as q
from crease.operators.staging import (
    STG_ODI_BATTING_CARD_CTE,
    STG_ODI_BATTING_CARD_SQL,
    STG_ODI_MATCHES_DATA_CTE,
)

STREAM_BATTING_INGEST_SQL = STG_ODI_BATTING_CARD_SQL

STREAM_MATCH_SUMMARY_SQL = "SELECT * FROM int_match_summary"

STREAM_TEAM_INNINGS_TOTALS_SQL = q.with_ctes(STG_ODI_BATTING_CARD_CTE, final="""SELECT
  match_id, innings, team, cast(sum(coalesce(runs, 0)) as bigint) AS runs,
  cast(sum(coalesce(balls, 0)) as bigint) AS balls,
  cast(sum(CASE WHEN is_out THEN 1 ELSE 0 END) as bigint) AS wickets,
  cast(count(*) as bigint) AS batters
FROM stg_odi_batting_card GROUP BY match_id, innings, team""")

STREAM_TEAM_STANDINGS_SQL = q.with_ctes(STG_ODI_MATCHES_DATA_CTE, """s AS (
  SELECT match_id, match_winner, team1_name AS team_name FROM stg_odi_matches_data
  UNION ALL SELECT match_id, match_winner, team2_name FROM stg_odi_matches_data
)""", final="""SELECT team_name, cast(count(DISTINCT match_id) as bigint) AS matches,
  cast(count(DISTINCT CASE WHEN match_winner = team_name THEN match_id END) as bigint) AS wins
FROM s WHERE team_name IS NOT NULL AND match_id IS NOT NULL GROUP BY team_name""")
