"""Plain-SQL statements (DuckDB) of the record, profile and quality reports.

Each statement restates a report's rules directly over the raw tables, or over
the stored intermediate tables and dimensions where the report starts there, in
the plainest shape (``count(DISTINCT ...)``, window ``rank``, joins), independent
of the two-stage aggregations and bounded windows the Spark code uses.  Tests
run both and compare the rows.  Approximate reports have no statement: their
result is only defined within a tolerance.
"""

from __future__ import annotations

from crease.functions import sqltext as q
from crease.operators.staging import (
    STG_ODI_BATTING_CARD_CTE,
    STG_ODI_BOWLING_CARD_CTE,
    STG_ODI_FOW_CARD_CTE,
    STG_ODI_MATCHES_DATA_CTE,
    STG_ODI_PARTNERSHIP_CARD_CTE,
    STG_PLAYERS_INFO_CTE,
)

_M = (STG_ODI_MATCHES_DATA_CTE,)


def text_items(x: str) -> str:
    """A text list such as '[1, 2]' as a DuckDB list of trimmed, non-empty items."""
    return (f"list_filter(list_transform(string_split(regexp_replace(coalesce({x}, ''), "
            f"'[\\[\\]]', '', 'g'), ','), lambda s: trim(s, ' ')), lambda s: s <> '')")


HEAD_TO_HEAD_RECORDS_SQL = q.with_ctes("""pair_match AS (
  SELECT team_name, opposition_name, match_id, max(win_flag) AS w, max(loss_flag) AS l
  FROM int_team_innings_performance
  WHERE team_name IS NOT NULL AND opposition_name IS NOT NULL
  GROUP BY team_name, opposition_name, match_id
)""", f"""agg AS (
  SELECT team_name, opposition_name, count(DISTINCT match_id) AS matches,
    sum(win_flag) AS wins, sum(loss_flag) AS losses
  FROM int_team_innings_performance
  WHERE team_name IS NOT NULL AND opposition_name IS NOT NULL
  GROUP BY team_name, opposition_name
)""", final=f"""SELECT a.team_name, a.opposition_name, cast(a.matches as bigint) AS matches,
  cast(a.wins as bigint) AS wins, cast(a.losses as bigint) AS losses,
  cast((SELECT count(DISTINCT p.match_id) FROM pair_match p
        WHERE p.team_name = a.team_name AND p.opposition_name = a.opposition_name
          AND p.w = 0 AND p.l = 0) as bigint) AS no_decision,
  {q.ratio('a.wins', 'a.matches', 100)} AS win_percentage
FROM agg a""")

TEAM_SEASON_RECORDS_SQL = q.with_ctes(final=f"""SELECT team_name,
  cast(year(match_date) as bigint) AS match_year, cast(count(DISTINCT match_id) as bigint) AS matches,
  cast(sum(win_flag) as bigint) AS wins, cast(sum(loss_flag) as bigint) AS losses,
  {q.ratio('sum(win_flag)', 'count(DISTINCT match_id)', 100)} AS win_percentage
FROM int_team_innings_performance WHERE team_name IS NOT NULL
GROUP BY team_name, year(match_date)""")

SERIES_RESULTS_SQL = q.with_ctes("""s AS (
  SELECT series_id, max(series_name) AS series_name, min(match_date) AS first_date,
    max(match_date) AS last_date, count(DISTINCT match_id) AS matches,
    count(DISTINCT CASE WHEN winning_team IS NOT NULL THEN match_id END) AS decided
  FROM int_match_summary WHERE series_id IS NOT NULL GROUP BY series_id
)""", """tw AS (
  SELECT series_id, winning_team, count(DISTINCT match_id) AS wins
  FROM int_match_summary WHERE series_id IS NOT NULL AND winning_team IS NOT NULL
  GROUP BY series_id, winning_team
)""", """best AS (
  SELECT series_id, max(wins) AS top FROM tw GROUP BY series_id
)""", """leaders AS (
  SELECT tw.series_id, count(*) AS n, max(tw.winning_team) AS team, max(tw.wins) AS top
  FROM tw JOIN best b ON tw.series_id = b.series_id AND tw.wins = b.top
  GROUP BY tw.series_id
)""", final="""SELECT s.series_id, s.series_name, s.first_date, s.last_date,
  cast(s.matches as bigint) AS matches, cast(s.decided as bigint) AS decided,
  CASE WHEN l.n = 1 AND l.top > 0 THEN l.team END AS leader, cast(coalesce(l.top, 0) as bigint) AS leader_wins
FROM s LEFT JOIN leaders l ON s.series_id = l.series_id""")

VENUE_TOSS_EFFECT_SQL = q.with_ctes(final=f"""SELECT venue_key, toss_decision_group,
  cast(count(DISTINCT match_id) as bigint) AS matches,
  cast(count(DISTINCT CASE WHEN toss_winner_won_match_flag = 1 THEN match_id END) as bigint)
    AS toss_winner_wins,
  {q.ratio('count(DISTINCT CASE WHEN toss_winner_won_match_flag = 1 THEN match_id END)',
           'count(DISTINCT match_id)', 100)} AS toss_winner_win_percentage
FROM int_match_summary GROUP BY venue_key, toss_decision_group""")

TOSS_DECISION_TRENDS_SQL = q.with_ctes(final=f"""SELECT
  cast(year(match_date) as bigint) AS match_year, cast(count(DISTINCT match_id) as bigint) AS matches,
  {q.ratio("count(DISTINCT CASE WHEN toss_decision_group = 'Bat First' THEN match_id END)",
           'count(DISTINCT match_id)', 100)} AS bat_first_share,
  {q.ratio("count(DISTINCT CASE WHEN toss_decision_group = 'Field First' THEN match_id END)",
           'count(DISTINCT match_id)', 100)} AS field_first_share,
  {q.ratio('count(DISTINCT CASE WHEN toss_winner_won_match_flag = 1 THEN match_id END)',
           'count(DISTINCT match_id)', 100)} AS toss_winner_win_percentage
FROM int_match_summary WHERE toss_winner IS NOT NULL GROUP BY year(match_date)""")

HOME_ADVANTAGE_SQL = q.with_ctes("""h AS (
  SELECT *, coalesce(venue_country = team_name, false) AS home
  FROM int_team_innings_performance WHERE team_name IS NOT NULL
)""", """a AS (
  SELECT team_name,
    count(DISTINCT CASE WHEN home THEN match_id END) AS hm,
    sum(CASE WHEN home THEN win_flag ELSE 0 END) AS hw,
    count(DISTINCT CASE WHEN NOT home THEN match_id END) AS am,
    sum(CASE WHEN NOT home THEN win_flag ELSE 0 END) AS aw
  FROM h GROUP BY team_name
)""", final=f"""SELECT team_name, cast(hm as bigint) AS home_matches, cast(hw as bigint) AS home_wins,
  {q.ratio('hw', 'hm', 100)} AS home_win_percentage,
  cast(am as bigint) AS away_matches, cast(aw as bigint) AS away_wins,
  {q.ratio('aw', 'am', 100)} AS away_win_percentage
FROM a""")

_ORDER = """ordered AS (
  SELECT *,
    CASE WHEN toss_winner = team1_name THEN 1 ELSE 2 END AS toss_side
  FROM int_match_summary
  WHERE toss_decision_group IN ('Bat First', 'Field First')
    AND (toss_winner = team1_name OR toss_winner = team2_name)
)""", """innings AS (
  SELECT *,
    CASE WHEN first_side = 1 THEN team1_runs_scored ELSE team2_runs_scored END AS first_runs,
    CASE WHEN first_side = 1 THEN team2_runs_scored ELSE team1_runs_scored END AS second_runs,
    CASE WHEN first_side = 1 THEN team2_name ELSE team1_name END AS chasing_side
  FROM (SELECT *, CASE WHEN toss_decision_group = 'Bat First' THEN toss_side
                       ELSE 3 - toss_side END AS first_side FROM ordered)
)"""

CHASE_SUCCESS_BY_TARGET_SQL = q.with_ctes(*_ORDER, """b AS (
  SELECT *, CASE WHEN first_runs >= 350 THEN '350+' WHEN first_runs >= 300 THEN '300-349'
    WHEN first_runs >= 250 THEN '250-299' WHEN first_runs >= 200 THEN '200-249'
    WHEN first_runs >= 150 THEN '150-199' WHEN first_runs > 0 THEN 'Below 150'
    ELSE 'Unknown' END AS score_bucket
  FROM innings
)""", final=f"""SELECT score_bucket, cast(count(DISTINCT match_id) as bigint) AS matches,
  cast(count(DISTINCT CASE WHEN winning_team = chasing_side THEN match_id END) as bigint)
    AS chasing_wins,
  {q.ratio('count(DISTINCT CASE WHEN winning_team = chasing_side THEN match_id END)',
           'count(DISTINCT match_id)', 100)} AS chase_win_percentage
FROM b GROUP BY score_bucket""")

VENUE_INNINGS_PROFILE_SQL = q.with_ctes(*_ORDER, final=f"""SELECT venue_key,
  cast(count(*) as bigint) AS matches,
  {q.ratio('sum(first_runs)', 'count(first_runs)')} AS avg_first_innings,
  {q.ratio('sum(second_runs)', 'count(second_runs)')} AS avg_second_innings,
  cast(sum(CASE WHEN winning_team = chasing_side THEN 1 ELSE 0 END) as bigint) AS chasing_wins,
  {q.ratio('sum(CASE WHEN winning_team = chasing_side THEN 1 ELSE 0 END)', 'count(*)', 100)}
    AS chase_win_percentage
FROM innings GROUP BY venue_key""")

CAPTAIN_RECORDS_SQL = q.with_ctes(*_M, """c AS (
  SELECT match_id, match_winner, team1_captain AS captain, team1_name AS team_name
  FROM stg_odi_matches_data
  UNION ALL
  SELECT match_id, match_winner, team2_captain, team2_name FROM stg_odi_matches_data
)""", final=f"""SELECT captain, team_name, cast(count(DISTINCT match_id) as bigint) AS matches,
  cast(count(DISTINCT CASE WHEN match_winner = team_name THEN match_id END) as bigint) AS wins,
  {q.ratio('count(DISTINCT CASE WHEN match_winner = team_name THEN match_id END)',
           'count(DISTINCT match_id)', 100)} AS win_percentage
FROM c WHERE captain IS NOT NULL AND team_name IS NOT NULL GROUP BY captain, team_name""")

UMPIRE_APPEARANCES_SQL = q.with_ctes(*_M, """u AS (
  SELECT match_id, match_date, umpire_1 AS umpire FROM stg_odi_matches_data
  UNION ALL SELECT match_id, match_date, umpire_2 FROM stg_odi_matches_data
)""", final="""SELECT umpire, cast(count(DISTINCT match_id) as bigint) AS matches,
  min(match_date) AS first_date, max(match_date) AS last_date
FROM u WHERE umpire IS NOT NULL GROUP BY umpire""")

TEAM_IDENTITY_CONFLICTS_SQL = q.with_ctes("""p AS (
  SELECT DISTINCT team_id, team_name FROM int_team_innings_performance
  WHERE team_id IS NOT NULL AND team_name IS NOT NULL
)""", final="""SELECT 'name' AS kind, team_name AS value, list_sort(list(team_id)) AS variants
FROM p GROUP BY team_name HAVING count(*) >= 2
UNION ALL
SELECT 'id', team_id, list_sort(list(team_name)) FROM p GROUP BY team_id HAVING count(*) >= 2""")

TEAM_WIN_STREAKS_SQL = q.with_ctes("""g AS (
  SELECT team_name, match_id, min(match_date) AS match_date, max(win_flag) AS win
  FROM int_team_innings_performance
  WHERE team_name IS NOT NULL AND match_date IS NOT NULL GROUP BY team_name, match_id
)""", """n AS (
  SELECT *, row_number() OVER (PARTITION BY team_name ORDER BY match_date, match_id)
    - row_number() OVER (PARTITION BY team_name, win ORDER BY match_date, match_id) AS island
  FROM g
)""", """s AS (
  SELECT team_name, island, count(*) AS len, min(match_date) AS s_date, max(match_date) AS e_date
  FROM n WHERE win = 1 GROUP BY team_name, island
)""", """best AS (
  SELECT team_name, len, s_date, e_date,
    row_number() OVER (PARTITION BY team_name ORDER BY len DESC, s_date) AS r
  FROM s
)""", final="""SELECT t.team_name, cast(coalesce(b.len, 0) as bigint) AS longest_win_streak,
  b.s_date AS streak_start_date, b.e_date AS streak_end_date
FROM (SELECT DISTINCT team_name FROM g) t LEFT JOIN best b ON t.team_name = b.team_name AND b.r = 1""")

PLAYER_SEASON_BATTING_SQL = q.with_ctes(final=f"""SELECT batsman, team,
  cast(year(match_date) as bigint) AS match_year, cast(count(*) as bigint) AS innings,
  cast(sum(coalesce(runs, 0)) as bigint) AS runs, cast(sum(coalesce(balls, 0)) as bigint) AS balls,
  cast(sum(CASE WHEN is_out THEN 1 ELSE 0 END) as bigint) AS dismissals,
  {q.ratio('sum(coalesce(runs, 0))', 'sum(CASE WHEN is_out THEN 1 ELSE 0 END)')} AS batting_average,
  {q.ratio('sum(coalesce(runs, 0))', 'sum(coalesce(balls, 0))', 100)} AS strike_rate,
  cast(sum(hundred_flag) as bigint) AS hundreds, cast(sum(fifty_flag) as bigint) AS fifties
FROM int_batting_performance WHERE batsman IS NOT NULL
GROUP BY batsman, team, year(match_date)""")

PLAYER_SEASON_BOWLING_SQL = q.with_ctes(final=f"""SELECT bowler_id, team,
  cast(year(match_date) as bigint) AS match_year, cast(count(*) as bigint) AS innings,
  cast(sum(coalesce(balls, 0)) as bigint) AS balls,
  cast(sum(coalesce(runs_conceded, 0)) as bigint) AS runs_conceded,
  cast(sum(coalesce(wickets, 0)) as bigint) AS wickets,
  {q.ratio('sum(coalesce(runs_conceded, 0))', 'sum(coalesce(wickets, 0))')} AS bowling_average,
  {q.ratio('sum(coalesce(runs_conceded, 0))', 'sum(coalesce(balls, 0))', 6)} AS economy,
  cast(sum(five_wicket_haul_flag) as bigint) AS five_wicket_hauls
FROM int_bowling_performance WHERE bowler_id IS NOT NULL
GROUP BY bowler_id, team, year(match_date)""")

BATTER_VS_OPPOSITION_SQL = q.with_ctes(*_M, STG_ODI_BATTING_CARD_CTE, """j AS (
  SELECT b.*, CASE WHEN b.team = m.team1_name THEN m.team2_name ELSE m.team1_name END AS opposition
  FROM stg_odi_batting_card b JOIN stg_odi_matches_data m ON b.match_id = m.match_id
  WHERE b.batsman IS NOT NULL AND b.team IS NOT NULL
    AND (b.team = m.team1_name OR b.team = m.team2_name)
)""", final=f"""SELECT batsman, team, opposition, cast(count(*) as bigint) AS innings,
  cast(sum(coalesce(runs, 0)) as bigint) AS runs, cast(sum(coalesce(balls, 0)) as bigint) AS balls,
  cast(sum(CASE WHEN is_out THEN 1 ELSE 0 END) as bigint) AS dismissals,
  {q.ratio('sum(coalesce(runs, 0))', 'sum(CASE WHEN is_out THEN 1 ELSE 0 END)')} AS batting_average,
  {q.ratio('sum(coalesce(runs, 0))', 'sum(coalesce(balls, 0))', 100)} AS strike_rate
FROM j GROUP BY batsman, team, opposition""")

BOWLER_DISMISSAL_PAIRS_SQL = q.with_ctes(STG_ODI_BATTING_CARD_CTE, final="""SELECT bowler, batsman,
  cast(count(*) as bigint) AS dismissals, cast(count(DISTINCT match_id) as bigint) AS matches,
  cast(sum(CASE WHEN (wicket_type ILIKE '%bowled%' AND NOT wicket_type ILIKE '%caught%')
                  OR wicket_type ILIKE '%lbw%' THEN 1 ELSE 0 END) as bigint) AS bowled_or_lbw
FROM stg_odi_batting_card WHERE is_out AND batsman IS NOT NULL AND bowler IS NOT NULL
GROUP BY bowler, batsman""")

FIELDING_DISMISSALS_SQL = q.with_ctes(STG_ODI_BATTING_CARD_CTE, f"""f AS (
  SELECT unnest(list_distinct({text_items('fielders')})) AS fielder_id, wicket_type
  FROM stg_odi_batting_card WHERE is_out
)""", """a AS (
  SELECT fielder_id,
    sum(CASE WHEN wicket_type ILIKE '%caught%' AND NOT wicket_type ILIKE '%caught and bowled%'
             THEN 1 ELSE 0 END) AS catches,
    sum(CASE WHEN wicket_type ILIKE '%stumped%' THEN 1 ELSE 0 END) AS stumpings,
    sum(CASE WHEN wicket_type ILIKE '%run out%' THEN 1 ELSE 0 END) AS run_outs
  FROM f GROUP BY fielder_id
)""", final="""SELECT fielder_id, cast(catches as bigint) AS catches,
  cast(stumpings as bigint) AS stumpings, cast(run_outs as bigint) AS run_outs,
  cast(catches + stumpings + run_outs as bigint) AS total
FROM a WHERE catches + stumpings + run_outs > 0""")

DISMISSAL_TYPE_DISTRIBUTION_SQL = q.with_ctes("""g AS (
  SELECT team, dismissal_group, count(*) AS innings FROM int_batting_performance
  GROUP BY team, dismissal_group
)""", """t AS (
  SELECT team, count(*) AS n FROM int_batting_performance GROUP BY team
)""", final=f"""SELECT g.team, g.dismissal_group, cast(g.innings as bigint) AS innings,
  {q.ratio('g.innings', 't.n', 100)} AS share_percentage
FROM g JOIN t ON g.team IS NOT DISTINCT FROM t.team""")

TOP_RUN_SCORERS_SQL = q.with_ctes("""r AS (
  SELECT player_name, team_name, total_runs, batting_average, career_strike_rate,
    cast(rank() OVER (ORDER BY total_runs DESC) as bigint) AS rank
  FROM dim_player WHERE total_runs > 0
)""", final="SELECT * FROM r WHERE rank <= 10")

TOP_WICKET_TAKERS_SQL = q.with_ctes("""r AS (
  SELECT player_name, team_name, total_wickets, bowling_average, career_economy_rate,
    cast(rank() OVER (ORDER BY total_wickets DESC) as bigint) AS rank
  FROM dim_player WHERE total_wickets > 0
)""", final="SELECT * FROM r WHERE rank <= 10")

HIGHEST_INDIVIDUAL_SCORES_SQL = q.with_ctes(*_M, STG_ODI_BATTING_CARD_CTE, """d AS (
  SELECT DISTINCT * FROM stg_odi_batting_card WHERE runs IS NOT NULL AND batsman IS NOT NULL
)""", """r AS (
  SELECT d.match_id, d.innings, d.batsman, d.team, d.runs, d.balls, d.is_out,
    (SELECT min(m.match_date) FROM stg_odi_matches_data m WHERE m.match_id = d.match_id)
      AS match_date,
    cast(rank() OVER (ORDER BY d.runs DESC) as bigint) AS rank
  FROM d
)""", final="SELECT * FROM r WHERE rank <= 20")

BEST_BOWLING_FIGURES_SQL = q.with_ctes(STG_ODI_BOWLING_CARD_CTE, """r AS (
  SELECT *, row_number() OVER (PARTITION BY bowler_id, team
    ORDER BY wickets DESC, runs_conceded ASC NULLS LAST, match_id ASC NULLS LAST,
             innings ASC NULLS LAST) AS k
  FROM stg_odi_bowling_card WHERE bowler_id IS NOT NULL AND wickets IS NOT NULL
)""", final="""SELECT bowler_id, team, wickets, runs_conceded, match_id, innings,
  cast(wickets as varchar) || '/' || coalesce(cast(runs_conceded as varchar), '-') AS figures
FROM r WHERE k = 1""")

SAME_MATCH_ALL_ROUND_SQL = q.with_ctes(STG_ODI_BATTING_CARD_CTE, STG_ODI_BOWLING_CARD_CTE, """b AS (
  SELECT match_id, batsman AS player, team, sum(coalesce(runs, 0)) AS runs
  FROM stg_odi_batting_card
  WHERE match_id IS NOT NULL AND batsman IS NOT NULL AND team IS NOT NULL
  GROUP BY match_id, batsman, team
)""", """w AS (
  SELECT match_id, bowler_id AS player, team, sum(coalesce(wickets, 0)) AS wickets
  FROM stg_odi_bowling_card
  WHERE match_id IS NOT NULL AND bowler_id IS NOT NULL AND team IS NOT NULL
  GROUP BY match_id, bowler_id, team
)""", final="""SELECT b.match_id, b.player, b.team, cast(b.runs as bigint) AS runs,
  cast(w.wickets as bigint) AS wickets
FROM b JOIN w ON b.match_id = w.match_id AND b.player = w.player AND b.team = w.team
WHERE b.runs >= 50 AND w.wickets >= 3""")

SERIES_TOP_PERFORMERS_SQL = q.with_ctes("""v AS (
  SELECT series_id, 'runs' AS category, batsman AS player, sum(coalesce(runs, 0)) AS value
  FROM int_batting_performance WHERE series_id IS NOT NULL AND batsman IS NOT NULL
  GROUP BY series_id, batsman
  UNION ALL
  SELECT series_id, 'wickets', bowler_id, sum(coalesce(wickets, 0))
  FROM int_bowling_performance WHERE series_id IS NOT NULL AND bowler_id IS NOT NULL
  GROUP BY series_id, bowler_id
)""", final="""SELECT series_id, category, player, cast(value as bigint) AS value
FROM v WHERE value > 0
  AND value = (SELECT max(v2.value) FROM v v2
               WHERE v2.series_id = v.series_id AND v2.category = v.category)""")

BATTING_CONSISTENCY_SQL = q.with_ctes(STG_ODI_BATTING_CARD_CTE, final="""SELECT batsman, team,
  cast(count(*) as bigint) AS innings, avg(runs) AS mean_runs, median(runs) AS median_runs,
  stddev_pop(runs) AS stddev_runs
FROM stg_odi_batting_card WHERE batsman IS NOT NULL AND runs IS NOT NULL
GROUP BY batsman, team HAVING count(*) >= 10""")

_CARD_PLAYERS = """cp AS (
  SELECT batsman AS player, team, match_id FROM stg_odi_batting_card WHERE batsman IS NOT NULL
  UNION ALL
  SELECT bowler_id, team, match_id FROM stg_odi_bowling_card WHERE bowler_id IS NOT NULL
)"""

PLAYER_CAREER_SPAN_SQL = q.with_ctes(*_M, STG_ODI_BATTING_CARD_CTE, STG_ODI_BOWLING_CARD_CTE,
                                     _CARD_PLAYERS, final="""SELECT cp.player, cp.team,
  cast(count(DISTINCT cp.match_id) as bigint) AS matches,
  min(m.match_date) AS first_date, max(m.match_date) AS last_date
FROM cp LEFT JOIN stg_odi_matches_data m ON cp.match_id = m.match_id
GROUP BY cp.player, cp.team""")

PLAYER_TEAM_MOVES_SQL = q.with_ctes(STG_ODI_BATTING_CARD_CTE, STG_ODI_BOWLING_CARD_CTE,
                                    _CARD_PLAYERS, final="""SELECT player,
  list_sort(list(DISTINCT team)) AS teams, cast(count(DISTINCT team) as bigint) AS team_count
FROM cp WHERE team IS NOT NULL GROUP BY player HAVING count(DISTINCT team) >= 2""")

PLAYER_PROFILE_ENRICHED_SQL = q.with_ctes(STG_PLAYERS_INFO_CTE, """reg AS (
  SELECT *, row_number() OVER (PARTITION BY player_id
    ORDER BY player_name ASC NULLS LAST, dob ASC NULLS FIRST, batting_style ASC NULLS FIRST,
             bowling_style ASC NULLS FIRST, country_id ASC NULLS FIRST) AS k
  FROM stg_players_info WHERE player_id IS NOT NULL
)""", final="""SELECT d.player_key, d.player_name AS player_id, d.team_name,
  r.player_name AS full_name, r.dob, r.batting_style, r.bowling_style, r.country_id,
  d.total_runs, d.total_wickets
FROM dim_player d LEFT JOIN reg r ON d.player_name = r.player_id AND r.k = 1""")

PLAYER_AGE_AT_DEBUT_SQL = q.with_ctes(*_M, STG_ODI_BATTING_CARD_CTE, STG_ODI_BOWLING_CARD_CTE,
                                      STG_PLAYERS_INFO_CTE, _CARD_PLAYERS, """d AS (
  SELECT cp.player AS player_id, min(m.match_date) AS debut_date
  FROM cp JOIN stg_odi_matches_data m ON cp.match_id = m.match_id
  WHERE m.match_date IS NOT NULL GROUP BY cp.player
)""", """b AS (
  SELECT player_id, min(dob) AS dob FROM stg_players_info
  WHERE player_id IS NOT NULL GROUP BY player_id
)""", final="""SELECT d.player_id, d.debut_date, b.dob,
  cast(CASE WHEN b.dob IS NOT NULL THEN
    year(d.debut_date) - year(b.dob)
    - CASE WHEN strftime(d.debut_date, '%m%d') < strftime(b.dob, '%m%d') THEN 1 ELSE 0 END
  END as bigint) AS age_at_debut
FROM d LEFT JOIN b ON d.player_id = b.player_id""")

PLAYER_OF_MATCH_AWARDS_SQL = q.with_ctes(*_M, final="""SELECT player_of_match,
  cast(count(DISTINCT match_id) as bigint) AS awards,
  min(match_date) AS first_award_date, max(match_date) AS last_award_date
FROM stg_odi_matches_data WHERE player_of_match IS NOT NULL GROUP BY player_of_match""")

DEBUT_COUNTS_SQL = q.with_ctes(*_M, f"""d AS (
  SELECT match_id, year(match_date) AS match_year, team1_name, team2_name,
    {text_items('team1_playing_11')} AS xi1, {text_items('team2_playing_11')} AS xi2,
    unnest({text_items('debut_players')}) AS player_id
  FROM stg_odi_matches_data
)""", final="""SELECT CASE WHEN list_contains(xi1, player_id) THEN team1_name
                     WHEN list_contains(xi2, player_id) THEN team2_name END AS team_name,
  cast(match_year as bigint) AS match_year,
  count(DISTINCT row(match_id, player_id)) AS debutants
FROM d GROUP BY 1, 2""")

PLAYING_XI_APPEARANCES_SQL = q.with_ctes(*_M, f"""x AS (
  SELECT match_id, match_date, team1_name AS team_name,
    unnest({text_items('team1_playing_11')}) AS player_id FROM stg_odi_matches_data
  UNION ALL
  SELECT match_id, match_date, team2_name, unnest({text_items('team2_playing_11')})
  FROM stg_odi_matches_data
)""", final="""SELECT player_id, team_name, cast(count(DISTINCT match_id) as bigint) AS appearances,
  min(match_date) AS first_date, max(match_date) AS last_date
FROM x GROUP BY player_id, team_name""")

PLAYER_ROLLING_FORM_SQL = q.with_ctes(*_M, STG_ODI_BATTING_CARD_CTE, """d AS (
  SELECT DISTINCT * FROM stg_odi_batting_card WHERE batsman IS NOT NULL AND runs IS NOT NULL
)""", """dated AS (
  SELECT d.batsman, d.match_id, d.innings, d.runs,
    (SELECT min(m.match_date) FROM stg_odi_matches_data m WHERE m.match_id = d.match_id)
      AS match_date
  FROM d
)""", f"""w AS (
  SELECT batsman, match_id, innings, match_date, runs,
    count(*) OVER win AS n, sum(runs) OVER win AS s
  FROM dated WHERE match_date IS NOT NULL
  WINDOW win AS (PARTITION BY batsman ORDER BY match_date, match_id, innings, runs
                 ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)""", final=f"""SELECT batsman, match_id, innings, match_date, runs,
  cast(n as bigint) AS window_innings, {q.ratio('s', 'n')} AS rolling_average
FROM w""")

BOUNDARY_SHARE_BY_TEAM_YEAR_SQL = q.with_ctes(final=f"""SELECT team,
  cast(year(match_date) as bigint) AS match_year, cast(sum(coalesce(runs, 0)) as bigint) AS runs,
  cast(sum(boundary_runs) as bigint) AS boundary_runs,
  {q.ratio('sum(boundary_runs)', 'sum(coalesce(runs, 0))', 100)} AS boundary_share,
  cast(sum(coalesce(sixes, 0)) as bigint) AS sixes
FROM int_batting_performance WHERE team IS NOT NULL GROUP BY team, year(match_date)""")

EXTRAS_DISCIPLINE_BY_TEAM_SQL = q.with_ctes(STG_ODI_BOWLING_CARD_CTE, """a AS (
  SELECT team,
    count(DISTINCT row(match_id, innings)) AS ib,
    sum(coalesce(wides, 0)) AS wides, sum(coalesce(no_balls, 0)) AS no_balls
  FROM stg_odi_bowling_card WHERE team IS NOT NULL GROUP BY team
)""", final=f"""SELECT team, cast(ib as bigint) AS innings_bowled, cast(wides as bigint) AS wides,
  cast(no_balls as bigint) AS no_balls, {q.ratio('wides + no_balls', 'ib')} AS extras_per_innings
FROM a""")

PARTNERSHIP_RECORDS_SQL = q.with_ctes(STG_ODI_PARTNERSHIP_CARD_CTE, """d AS (
  SELECT DISTINCT * FROM stg_odi_partnership_card
  WHERE for_wicket BETWEEN 1 AND 10 AND partnership_runs IS NOT NULL
)""", final="""SELECT for_wicket, partnership_runs, partnership_balls, team, opposition, player1,
  player2, match_id, innings
FROM d WHERE partnership_runs = (SELECT max(d2.partnership_runs) FROM d d2
                                 WHERE d2.for_wicket = d.for_wicket)""")

PARTNERSHIP_BY_WICKET_SQL = q.with_ctes(STG_ODI_PARTNERSHIP_CARD_CTE, final=f"""SELECT team,
  for_wicket, cast(count(*) as bigint) AS partnerships,
  {q.ratio('sum(partnership_runs)', 'count(partnership_runs)')} AS average_runs,
  cast(sum(CASE WHEN partnership_runs BETWEEN 50 AND 99 THEN 1 ELSE 0 END) as bigint)
    AS fifty_stands,
  cast(sum(CASE WHEN partnership_runs >= 100 THEN 1 ELSE 0 END) as bigint) AS hundred_stands
FROM stg_odi_partnership_card WHERE for_wicket IS NOT NULL GROUP BY team, for_wicket""")

COLLAPSE_DETECTION_SQL = q.with_ctes(STG_ODI_FOW_CARD_CTE, """f AS (
  SELECT match_id, innings, team, wicket_number, min(team_runs) AS r
  FROM stg_odi_fow_card
  WHERE match_id IS NOT NULL AND innings IS NOT NULL AND wicket_number IS NOT NULL
    AND team_runs IS NOT NULL
  GROUP BY match_id, innings, team, wicket_number
)""", """starts AS (
  SELECT DISTINCT match_id, innings, team, unnest(range(1, 7)) AS a FROM f
)""", """c AS (
  SELECT s.match_id, s.innings, s.team, s.a,
    e.r - CASE WHEN s.a = 1 THEN least(0, coalesce(p.r, 0)) ELSE p.r END AS added
  FROM starts s
  JOIN f e ON e.match_id = s.match_id AND e.innings = s.innings
    AND e.team IS NOT DISTINCT FROM s.team AND e.wicket_number = s.a + 4
  LEFT JOIN f p ON p.match_id = s.match_id AND p.innings = s.innings
    AND p.team IS NOT DISTINCT FROM s.team AND p.wicket_number = s.a - 1
  WHERE (s.a = 1 OR p.r IS NOT NULL)
    AND (SELECT count(*) FROM f x WHERE x.match_id = s.match_id AND x.innings = s.innings
           AND x.team IS NOT DISTINCT FROM s.team AND x.wicket_number BETWEEN s.a AND s.a + 4) = 5
)""", final="""SELECT match_id, innings, team, cast(min(a) as bigint) AS start_wicket,
  cast(min(added) as bigint) AS runs_added
FROM c WHERE added <= 30 GROUP BY match_id, innings, team""")

WICKET_SCORE_PROFILE_SQL = q.with_ctes(STG_ODI_FOW_CARD_CTE, """b AS (
  SELECT *, cast(floor(over_number) * 6 + round((over_number - floor(over_number)) * 10) as bigint)
    AS balls
  FROM stg_odi_fow_card WHERE team IS NOT NULL AND wicket_number IS NOT NULL
)""", final=f"""SELECT team, wicket_number, cast(count(*) as bigint) AS falls,
  {q.ratio('sum(team_runs)', 'count(team_runs)')} AS avg_team_runs,
  {q.ratio('sum(balls)', '6 * count(balls)')} AS avg_over
FROM b GROUP BY team, wicket_number""")

SCORECARD_RECONCILIATION_SQL = q.with_ctes(STG_ODI_BATTING_CARD_CTE, """i AS (
  SELECT match_id, innings, team, sum(coalesce(runs, 0)) AS batting_runs
  FROM stg_odi_batting_card WHERE match_id IS NOT NULL AND team IS NOT NULL
  GROUP BY match_id, innings, team
)""", """s AS (
  SELECT match_id, team_name, runs_scored, extras_received,
    row_number() OVER (PARTITION BY match_id, team_name
      ORDER BY team_position, runs_scored NULLS FIRST, extras_received NULLS FIRST) AS k
  FROM int_team_innings_performance WHERE match_id IS NOT NULL AND team_name IS NOT NULL
)""", final="""SELECT i.match_id, i.innings, i.team, cast(i.batting_runs as bigint) AS batting_runs,
  s.runs_scored, s.extras_received,
  cast(s.runs_scored - coalesce(s.extras_received, 0) - i.batting_runs as bigint) AS difference,
  CASE WHEN s.k IS NULL THEN 'no match' WHEN s.runs_scored IS NULL THEN 'missing total'
       WHEN s.runs_scored - coalesce(s.extras_received, 0) - i.batting_runs = 0 THEN 'ok'
       ELSE 'mismatch' END AS status
FROM i LEFT JOIN s ON s.match_id = i.match_id AND s.team_name = i.team AND s.k = 1""")

BOWLING_FIGURES_CONSISTENCY_SQL = q.with_ctes(STG_ODI_BOWLING_CARD_CTE, f"""e AS (
  SELECT match_id, innings, bowler_id, overs, balls,
    cast(floor(balls / 6) + (balls % 6) / 10.0 as double) AS expected_overs, economy,
    CASE WHEN balls <> 0 THEN {q.ratio('runs_conceded', 'balls', 6)} END AS expected_economy
  FROM stg_odi_bowling_card
)""", """f AS (
  SELECT *, NOT coalesce(abs(overs - expected_overs) > 0.001, false) AS overs_ok,
    NOT coalesce(abs(economy - expected_economy) > 0.01, false) AS economy_ok
  FROM e
)""", final="SELECT * FROM f WHERE NOT overs_ok OR NOT economy_ok")

DUPLICATE_MATCH_REPORT_SQL = q.with_ctes(*_M, final="""SELECT match_id, cast(sum(n) as bigint) AS copies, cast(count(*) as bigint) AS versions,
  count(*) > 1 AS conflicting
FROM (SELECT match_id, n FROM (
  SELECT *, count(*) AS n FROM stg_odi_matches_data WHERE match_id IS NOT NULL GROUP BY ALL))
GROUP BY match_id HAVING sum(n) >= 2""")

ORPHAN_CARD_ROWS_SQL = q.with_ctes(
    *_M, STG_ODI_BATTING_CARD_CTE, STG_ODI_BOWLING_CARD_CTE, STG_ODI_FOW_CARD_CTE,
    STG_ODI_PARTNERSHIP_CARD_CTE, """c AS (
  SELECT 'batting' AS card, match_id FROM stg_odi_batting_card
  UNION ALL SELECT 'bowling', match_id FROM stg_odi_bowling_card
  UNION ALL SELECT 'fow', match_id FROM stg_odi_fow_card
  UNION ALL SELECT 'partnership', match_id FROM stg_odi_partnership_card
)""", final="""SELECT card, match_id, cast(count(*) as bigint) AS rows FROM c
WHERE match_id IS NULL OR match_id NOT IN (
  SELECT match_id FROM stg_odi_matches_data WHERE match_id IS NOT NULL)
GROUP BY card, match_id""")

PLAYER_IDENTITY_CONFLICTS_SQL = q.with_ctes(STG_PLAYERS_INFO_CTE, final="""SELECT player_id,
  cast(count(*) as bigint) AS register_rows,
  coalesce(list_sort(list(DISTINCT player_name) FILTER (WHERE player_name IS NOT NULL)), [])
    AS names,
  count(DISTINCT player_name) >= 2 AS name_conflict
FROM stg_players_info WHERE player_id IS NOT NULL GROUP BY player_id HAVING count(*) >= 2""")

RESULT_MARGIN_PARSE_SQL = q.with_ctes(*_M, final="""SELECT match_id, match_winner,
  CASE WHEN regexp_matches(match_result_text, '(?i)won by (\\d+) (run|wicket)')
       THEN cast(regexp_extract(match_result_text, '(?i)won by (\\d+) (run|wicket)', 1) as bigint)
  END AS margin,
  CASE WHEN regexp_matches(match_result_text, '(?i)won by (\\d+) (run|wicket)')
       THEN CASE WHEN lower(regexp_extract(match_result_text, '(?i)won by (\\d+) (run|wicket)', 2))
                      = 'run' THEN 'runs' ELSE 'wickets' END
  END AS margin_unit,
  coalesce(regexp_matches(match_result_text, '(?i)(D/L|DLS)'), false) AS rain_rule
FROM stg_odi_matches_data""")


def _key_check(name: str, dim: str) -> str:
    return f"""SELECT '{name}' AS key_name,
  cast((SELECT count(*) FROM fact_odi_performance) as bigint) AS fact_rows,
  cast((SELECT count(*) FROM fact_odi_performance WHERE {name} IS NULL OR {name} NOT IN (
        SELECT {name} FROM {dim} WHERE {name} IS NOT NULL)) as bigint) AS unmatched_rows,
  cast((SELECT count(*) FROM (SELECT {name} FROM {dim} WHERE {name} IS NOT NULL
        GROUP BY {name} HAVING count(*) > 1)) as bigint) AS duplicate_keys"""


STAR_SCHEMA_KEY_CHECK_SQL = "\nUNION ALL\n".join([
    _key_check("match_key", "dim_match"), _key_check("team_key_by_name", "dim_team"),
    _key_check("player_key", "dim_player"), _key_check("venue_key_hash", "dim_venue")])


def _cast_profile(table: str, staged: str, columns) -> str:
    parts = []
    for out, src in columns:
        parts.append(f"""SELECT '{table}' AS table_name, '{src.lower()}' AS column_name,
  cast(count(*) as bigint) AS total_rows, cast(count(*) - count(r."{src}") as bigint) AS raw_nulls,
  cast(sum(CASE WHEN r."{src}" IS NOT NULL AND s.{out} IS NULL THEN 1 ELSE 0 END) as bigint)
    AS lost_values
FROM {table} r POSITIONAL JOIN {staged} s""")
    return "\nUNION ALL\n".join(parts)


def _validate_raw_casts_sql() -> str:
    from crease.operators.staging import SPECS

    ctes = (STG_ODI_MATCHES_DATA_CTE, STG_ODI_BATTING_CARD_CTE, STG_ODI_BOWLING_CARD_CTE,
            STG_ODI_FOW_CARD_CTE, STG_ODI_PARTNERSHIP_CARD_CTE, STG_PLAYERS_INFO_CTE)
    selects = [_cast_profile(table, staged, [(out, src) for out, src, _ in spec])
               for staged, (table, spec) in SPECS.items()]
    return q.with_ctes(*ctes, final="\nUNION ALL\n".join(selects))


VALIDATE_RAW_CASTS_SQL = _validate_raw_casts_sql()
