"""Player records from the batting and bowling cards and the player register."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.aggregates import distinct_counts, top_with_ties
from crease.functions.columns import ilike_any, list_items, ratio, year_of, z


def match_dates(stg_matches: DataFrame) -> DataFrame:
    """One row per match ID with the smallest and largest date of its rows."""
    return (stg_matches.where(F.col("match_id").isNotNull())
            .groupBy("match_id")
            .agg(F.min("match_date").alias("match_date"),
                 F.max("match_date").alias("last_match_date")))


def player_season_batting(batting: DataFrame) -> DataFrame:
    rows = batting.where(F.col("batsman").isNotNull()) \
        .withColumn("match_year", year_of("match_date"))
    out = rows.groupBy("batsman", "team", "match_year").agg(
        F.count(F.lit(1)).alias("innings"),
        F.sum(z("runs")).alias("runs"), F.sum(z("balls")).alias("balls"),
        F.count_if(F.col("is_out")).alias("dismissals"),
        F.sum("hundred_flag").alias("hundreds"), F.sum("fifty_flag").alias("fifties"))
    return out.select(
        "batsman", "team", "match_year",
        *[F.col(c).cast("bigint").alias(c) for c in ("innings", "runs", "balls", "dismissals")],
        ratio("runs", "dismissals", 1).alias("batting_average"),
        ratio("runs", "balls", 100).alias("strike_rate"),
        F.col("hundreds").cast("bigint").alias("hundreds"),
        F.col("fifties").cast("bigint").alias("fifties"))


def player_season_bowling(bowling: DataFrame) -> DataFrame:
    rows = bowling.where(F.col("bowler_id").isNotNull()) \
        .withColumn("match_year", year_of("match_date"))
    out = rows.groupBy("bowler_id", "team", "match_year").agg(
        F.count(F.lit(1)).alias("innings"),
        F.sum(z("balls")).alias("balls"), F.sum(z("runs_conceded")).alias("runs_conceded"),
        F.sum(z("wickets")).alias("wickets"),
        F.sum("five_wicket_haul_flag").alias("five_wicket_hauls"))
    return out.select(
        "bowler_id", "team", "match_year",
        *[F.col(c).cast("bigint").alias(c) for c in ("innings", "balls", "runs_conceded", "wickets")],
        ratio("runs_conceded", "wickets", 1).alias("bowling_average"),
        ratio("runs_conceded", "balls", 6).alias("economy"),
        F.col("five_wicket_hauls").cast("bigint").alias("five_wicket_hauls"))


def batter_vs_opposition(stg_batting: DataFrame, stg_matches: DataFrame) -> DataFrame:
    rows = stg_batting.where(F.col("batsman").isNotNull() & F.col("team").isNotNull())
    sides = stg_matches.select("match_id", "team1_name", "team2_name")
    j = rows.join(sides, "match_id")
    opp = (F.when(F.col("team") == F.col("team1_name"), F.col("team2_name"))
           .when(F.col("team") == F.col("team2_name"), F.col("team1_name")))
    matched = (F.col("team") == F.col("team1_name")) | (F.col("team") == F.col("team2_name"))
    j = j.where(F.coalesce(matched, F.lit(False))).withColumn("opposition", opp)
    out = j.groupBy("batsman", "team", "opposition").agg(
        F.count(F.lit(1)).alias("innings"), F.sum(z("runs")).alias("runs"),
        F.sum(z("balls")).alias("balls"), F.count_if(F.col("is_out")).alias("dismissals"))
    return out.select(
        "batsman", "team", "opposition",
        *[F.col(c).cast("bigint").alias(c) for c in ("innings", "runs", "balls", "dismissals")],
        ratio("runs", "dismissals", 1).alias("batting_average"),
        ratio("runs", "balls", 100).alias("strike_rate"))


def bowler_dismissal_pairs(stg_batting: DataFrame) -> DataFrame:
    rows = stg_batting.where(F.col("is_out") & F.col("batsman").isNotNull()
                             & F.col("bowler").isNotNull())
    wt = F.col("wicket_type")
    bowled_or_lbw = (ilike_any(wt, "bowled") & ~ilike_any(wt, "caught")) | ilike_any(wt, "lbw")
    return distinct_counts(rows, ["bowler", "batsman"], "match_id", {"matches": None},
                           {"dismissals": F.lit(1),
                            "bowled_or_lbw": F.when(bowled_or_lbw, 1).otherwise(0)}) \
        .select("bowler", "batsman", F.col("dismissals").cast("bigint").alias("dismissals"),
                "matches", F.col("bowled_or_lbw").cast("bigint").alias("bowled_or_lbw"))


def fielding_dismissals(stg_batting: DataFrame) -> DataFrame:
    """Catches, stumpings and run-outs per fielder ID read from the fielder lists."""
    rows = stg_batting.where(F.col("is_out"))
    wt = F.col("wicket_type")
    ids = rows.select(
        F.explode(F.array_distinct(list_items("fielders"))).alias("fielder_id"),
        F.when(ilike_any(wt, "caught") & ~ilike_any(wt, "caught and bowled"), 1).otherwise(0)
        .alias("c"),
        F.when(ilike_any(wt, "stumped"), 1).otherwise(0).alias("s"),
        F.when(ilike_any(wt, "run out"), 1).otherwise(0).alias("r"))
    out = ids.groupBy("fielder_id").agg(
        F.sum("c").cast("bigint").alias("catches"), F.sum("s").cast("bigint").alias("stumpings"),
        F.sum("r").cast("bigint").alias("run_outs"))
    total = F.col("catches") + F.col("stumpings") + F.col("run_outs")
    return out.where(total > 0).select("fielder_id", "catches", "stumpings", "run_outs",
                                       total.cast("bigint").alias("total"))


def dismissal_type_distribution(batting: DataFrame) -> DataFrame:
    groups = batting.groupBy("team", "dismissal_group").agg(F.count(F.lit(1)).alias("innings"))
    # One row per (team, group): at most eight rows per team in the window.
    team_total = F.sum("innings").over(Window.partitionBy("team"))
    return groups.select("team", "dismissal_group", F.col("innings").cast("bigint").alias("innings"),
                         ratio(F.col("innings"), team_total, 100).alias("share_percentage"))


def top_run_scorers(player_dim: DataFrame, k: int = 10) -> DataFrame:
    rows = player_dim.where(F.col("total_runs") > 0)
    return top_with_ties(rows, "total_runs", k).select(
        "player_name", "team_name", "total_runs", "batting_average", "career_strike_rate", "rank")


def top_wicket_takers(player_dim: DataFrame, k: int = 10) -> DataFrame:
    rows = player_dim.where(F.col("total_wickets") > 0)
    return top_with_ties(rows, "total_wickets", k).select(
        "player_name", "team_name", "total_wickets", "bowling_average", "career_economy_rate",
        "rank")


def highest_individual_scores(stg_batting: DataFrame, stg_matches: DataFrame,
                              k: int = 20) -> DataFrame:
    rows = stg_batting.where(F.col("runs").isNotNull() & F.col("batsman").isNotNull()).distinct()
    top = top_with_ties(rows, "runs", k)
    dates = match_dates(stg_matches).select("match_id", "match_date")
    return top.join(dates, "match_id", "left").select(
        "match_id", "innings", "batsman", "team", "runs", "balls", "is_out", "match_date", "rank")


def best_bowling_figures(stg_bowling: DataFrame) -> DataFrame:
    """Best innings per (bowler, team): most wickets, then fewest runs, then first match."""
    rows = stg_bowling.where(F.col("bowler_id").isNotNull() & F.col("wickets").isNotNull())
    rc = F.col("runs_conceded")
    key = F.struct(
        (-F.col("wickets")).alias("neg_wickets"),
        rc.isNull().alias("rc_missing"), rc.alias("rc"),
        F.col("match_id").isNull().alias("id_missing"), F.col("match_id").alias("match_id"),
        F.col("innings").isNull().alias("inn_missing"), F.col("innings").alias("innings"))
    best = rows.groupBy("bowler_id", "team").agg(F.min(key).alias("b"))
    wickets = -F.col("b.neg_wickets")
    return best.select(
        "bowler_id", "team", wickets.cast("bigint").alias("wickets"),
        F.col("b.rc").alias("runs_conceded"), F.col("b.match_id").alias("match_id"),
        F.col("b.innings").alias("innings"),
        F.concat(wickets.cast("string"), F.lit("/"),
                 F.coalesce(F.col("b.rc").cast("string"), F.lit("-"))).alias("figures"))


def same_match_all_round(stg_batting: DataFrame, stg_bowling: DataFrame) -> DataFrame:
    bat = (stg_batting.where(F.col("match_id").isNotNull() & F.col("batsman").isNotNull()
                             & F.col("team").isNotNull())
           .groupBy("match_id", F.col("batsman").alias("player"), "team")
           .agg(F.sum(z("runs")).alias("runs")))
    bowl = (stg_bowling.where(F.col("match_id").isNotNull() & F.col("bowler_id").isNotNull()
                              & F.col("team").isNotNull())
            .groupBy("match_id", F.col("bowler_id").alias("player"), "team")
            .agg(F.sum(z("wickets")).alias("wickets")))
    # Filter each side before the join so only candidate performances shuffle.
    j = bat.where(F.col("runs") >= 50).join(bowl.where(F.col("wickets") >= 3),
                                            ["match_id", "player", "team"])
    return j.select("match_id", "player", "team", F.col("runs").cast("bigint").alias("runs"),
                    F.col("wickets").cast("bigint").alias("wickets"))


def series_top_performers(batting: DataFrame, bowling: DataFrame) -> DataFrame:
    runs = (batting.where(F.col("series_id").isNotNull() & F.col("batsman").isNotNull())
            .groupBy("series_id", F.col("batsman").alias("player"))
            .agg(F.sum(z("runs")).alias("value"))
            .withColumn("category", F.lit("runs")))
    wkts = (bowling.where(F.col("series_id").isNotNull() & F.col("bowler_id").isNotNull())
            .groupBy("series_id", F.col("bowler_id").alias("player"))
            .agg(F.sum(z("wickets")).alias("value"))
            .withColumn("category", F.lit("wickets")))
    # Only the leaders of each partition are moved to the window.
    place = F.rank().over(Window.partitionBy("series_id", "category").orderBy(F.col("value").desc()))
    ranked = runs.unionByName(wkts).where(F.col("value") > 0).withColumn("place", place)
    return ranked.where(F.col("place") == 1).select(
        "series_id", "category", "player", F.col("value").cast("bigint").alias("value"))


def batting_consistency(stg_batting: DataFrame, min_innings: int = 10) -> DataFrame:
    """Mean, exact median and population spread of scores per (batsman, team).

    Computed from a histogram of scores per (batsman, team, runs): the number
    of distinct scores bounds every window, so no group ever gathers all of
    a batter's innings in one task, however many there are.
    """
    rows = stg_batting.where(F.col("batsman").isNotNull() & F.col("runs").isNotNull())
    hist = rows.groupBy("batsman", "team", "runs").agg(F.count(F.lit(1)).alias("n"))
    grp = Window.partitionBy("batsman", "team")
    upto = grp.orderBy("runs").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = hist.select("*", F.sum("n").over(upto).alias("cum"), F.sum("n").over(grp).alias("total"))
    lo = F.floor((F.col("total") + 1) / 2)
    hi = F.floor(F.col("total") / 2) + 1
    dec = "decimal(38,0)"
    out = h.groupBy("batsman", "team").agg(
        F.sum("n").alias("innings"),
        F.sum(F.col("runs").cast(dec) * F.col("n")).alias("s1"),
        F.sum(F.col("runs").cast(dec) * F.col("runs") * F.col("n")).alias("s2"),
        F.min(F.when(F.col("cum") >= lo, F.col("runs"))).alias("m_lo"),
        F.min(F.when(F.col("cum") >= hi, F.col("runs"))).alias("m_hi"))
    n = F.col("innings")
    var_num = n.cast(dec) * F.col("s2") - F.col("s1") * F.col("s1")
    return out.where(n >= min_innings).select(
        "batsman", "team", n.cast("bigint").alias("innings"),
        (F.col("s1").cast("double") / n).alias("mean_runs"),
        ((F.col("m_lo") + F.col("m_hi")) / 2.0).alias("median_runs"),
        F.sqrt(var_num.cast("double") / (n.cast("double") * n)).alias("stddev_runs"))


def card_players(stg_batting: DataFrame, stg_bowling: DataFrame) -> DataFrame:
    """(player, team, match_id) from both cards, the player not NULL."""
    bat = stg_batting.select(F.col("batsman").alias("player"), "team", "match_id")
    bowl = stg_bowling.select(F.col("bowler_id").alias("player"), "team", "match_id")
    return bat.unionByName(bowl).where(F.col("player").isNotNull())


def player_career_span(stg_batting: DataFrame, stg_bowling: DataFrame,
                       stg_matches: DataFrame) -> DataFrame:
    # One row per (player, team, match) before the date lookup; a NULL team is a group.
    per_match = card_players(stg_batting, stg_bowling).select("player", "team", "match_id") \
        .distinct().join(match_dates(stg_matches), "match_id", "left")
    return per_match.groupBy("player", "team").agg(
        F.count("match_id").cast("bigint").alias("matches"),
        F.min("match_date").alias("first_date"), F.max("last_match_date").alias("last_date"))


def player_team_moves(stg_batting: DataFrame, stg_bowling: DataFrame) -> DataFrame:
    pairs = card_players(stg_batting, stg_bowling).where(F.col("team").isNotNull()) \
        .select("player", "team").distinct()
    # The set per player is bounded by the number of teams.
    out = pairs.groupBy("player").agg(F.sort_array(F.collect_set("team")).alias("teams"))
    return out.where(F.size("teams") >= 2).select(
        "player", "teams", F.size("teams").cast("bigint").alias("team_count"))


def player_profile_enriched(player_dim: DataFrame, stg_players: DataFrame) -> DataFrame:
    register = (stg_players.where(F.col("player_id").isNotNull())
                .groupBy("player_id")
                .agg(F.min(F.struct(
                    F.col("player_name").isNull().alias("name_missing"),
                    F.col("player_name").alias("full_name"), "dob", "batting_style",
                    "bowling_style", "country_id")).alias("r")))
    j = player_dim.join(register, player_dim["player_name"] == register["player_id"], "left")
    return j.select(
        "player_key", player_dim["player_name"].alias("player_id"), "team_name",
        F.col("r.full_name").alias("full_name"), F.col("r.dob").alias("dob"),
        F.col("r.batting_style").alias("batting_style"),
        F.col("r.bowling_style").alias("bowling_style"),
        F.col("r.country_id").alias("country_id"), "total_runs", "total_wickets")


def whole_years(start, end):
    """Whole years from ``start`` to ``end``; a birthday on ``end`` counts."""
    before = ((F.month(end) < F.month(start))
              | ((F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))))
    return (F.year(end) - F.year(start) - F.when(before, 1).otherwise(0)).cast("bigint")


def player_age_at_debut(stg_batting: DataFrame, stg_bowling: DataFrame,
                        stg_matches: DataFrame, stg_players: DataFrame) -> DataFrame:
    players = card_players(stg_batting, stg_bowling).select("player", "match_id").distinct()
    dated = players.join(match_dates(stg_matches).where(F.col("match_date").isNotNull()),
                         "match_id")
    debut = dated.groupBy(F.col("player").alias("player_id")) \
        .agg(F.min("match_date").alias("debut_date"))
    dob = stg_players.where(F.col("player_id").isNotNull()).groupBy("player_id") \
        .agg(F.min("dob").alias("dob"))
    j = debut.join(dob, "player_id", "left")
    return j.select("player_id", "debut_date", "dob",
                    F.when(F.col("dob").isNotNull(), whole_years(F.col("dob"), F.col("debut_date")))
                    .alias("age_at_debut"))


def player_of_match_awards(stg_matches: DataFrame) -> DataFrame:
    rows = stg_matches.where(F.col("player_of_match").isNotNull())
    counts = distinct_counts(rows, ["player_of_match"], "match_id", {"awards": None})
    dates = rows.groupBy("player_of_match").agg(
        F.min("match_date").alias("first_award_date"), F.max("match_date").alias("last_award_date"))
    return counts.join(dates, "player_of_match").select(
        "player_of_match", "awards", "first_award_date", "last_award_date")


def debut_counts(stg_matches: DataFrame) -> DataFrame:
    rows = stg_matches.select(
        "match_id", year_of("match_date").alias("match_year"), "team1_name", "team2_name",
        list_items("team1_playing_11").alias("xi1"), list_items("team2_playing_11").alias("xi2"),
        F.explode(list_items("debut_players")).alias("player_id"))
    team = (F.when(F.array_contains("xi1", F.col("player_id")), F.col("team1_name"))
            .when(F.array_contains("xi2", F.col("player_id")), F.col("team2_name")))
    out = rows.select("match_id", "match_year", "player_id", team.alias("team_name")) \
        .groupBy("team_name", "match_year") \
        .agg(F.count_distinct(F.struct("match_id", "player_id")).alias("debutants"))
    return out.where(F.col("debutants") > 0).select(
        "team_name", "match_year", F.col("debutants").cast("bigint").alias("debutants"))


def playing_xi_appearances(stg_matches: DataFrame) -> DataFrame:
    sides = stg_matches.select(
        "match_id", "match_date",
        F.inline(F.array(
            F.struct(F.col("team1_name").alias("team_name"), list_items("team1_playing_11").alias("xi")),
            F.struct(F.col("team2_name").alias("team_name"), list_items("team2_playing_11").alias("xi")),
        )))
    rows = sides.select("match_id", "match_date", "team_name", F.explode("xi").alias("player_id"))
    # Two-stage distinct count; the dates ride along, so a NULL team needs no join.
    per_match = rows.groupBy("player_id", "team_name", "match_id").agg(
        F.min("match_date").alias("d_min"), F.max("match_date").alias("d_max"))
    return per_match.groupBy("player_id", "team_name").agg(
        F.count("match_id").cast("bigint").alias("appearances"),
        F.min("d_min").alias("first_date"), F.max("d_max").alias("last_date"))


def day_positions(rows: DataFrame, key: str, within_day: list, value: str) -> DataFrame:
    """Number each row of ``key`` in (match_date, ``within_day``) order, with running sums.

    Adds ``idx`` (1-based position over all of the key's rows) and ``cum`` (the
    running sum of ``value`` up to and including the row).  No window spans a
    key's whole history: one window runs over the key's *days* (one row per
    day, bounded by the calendar) to get each day's offset, another over the
    rows of a single day.
    """
    daily = rows.groupBy(key, "match_date").agg(F.count(F.lit(1)).alias("day_n"),
                                              F.sum(value).alias("day_sum"))
    before = (Window.partitionBy(key).orderBy("match_date")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = daily.select(key, "match_date",
                           F.coalesce(F.sum("day_n").over(before), F.lit(0)).alias("n0"),
                           F.coalesce(F.sum("day_sum").over(before), F.lit(0)).alias("s0"))
    in_day = Window.partitionBy(key, "match_date").orderBy(*within_day)
    upto = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.select("*", F.row_number().over(in_day).alias("i"),
                        F.sum(value).over(upto).alias("s"))
    return local.join(offsets, [key, "match_date"]).select(
        *rows.columns, (F.col("n0") + F.col("i")).alias("idx"),
        (F.col("s0") + F.col("s")).alias("cum"))


# Innings of one batter that a window of player_rolling_form takes at most, besides those led in.
FORM_BLOCK = 1000


def player_rolling_form(stg_batting: DataFrame, stg_matches: DataFrame,
                        span: int = 10) -> DataFrame:
    """Rolling mean of each batter's current and previous ``span - 1`` innings.

    Innings are numbered per batter and carry running run totals
    (:func:`day_positions`); the sum over the last ``span`` innings is the
    running total minus the one ``span`` positions earlier.  That one is looked
    up within blocks of positions, each led in by the last ``span`` innings of
    the block before.  No task ever holds a batter's whole career, however many
    innings it has.
    """
    rows = stg_batting.where(F.col("batsman").isNotNull() & F.col("runs").isNotNull()).distinct()
    dated = rows.join(match_dates(stg_matches).select("match_id", "match_date"), "match_id") \
        .where(F.col("match_date").isNotNull()) \
        .select("batsman", "match_id", "innings", "match_date", "runs")
    within = [F.col("match_id").asc_nulls_last(), F.col("innings").asc_nulls_last(),
              F.col("runs").asc()]
    numbered = day_positions(dated, "batsman", within, "runs")
    place = F.col("idx") - 1
    own = F.floor(place / FORM_BLOCK)
    leads_in = place % FORM_BLOCK >= FORM_BLOCK - span
    in_blocks = numbered.withColumn(
        "block", F.explode(F.when(leads_in, F.array(own, own + 1)).otherwise(F.array(own))))
    earlier = F.lag("cum", span).over(Window.partitionBy("batsman", "block").orderBy("idx"))
    j = in_blocks.withColumn("cum_before", earlier).where(F.col("block") == own)
    n = F.least(F.col("idx"), F.lit(span))
    total = F.col("cum") - F.coalesce(F.col("cum_before"), F.lit(0))
    return j.select("batsman", "match_id", "innings", "match_date", "runs",
                    n.cast("bigint").alias("window_innings"),
                    ratio(total, n, 1).alias("rolling_average"))


def boundary_share_by_team_year(batting: DataFrame) -> DataFrame:
    rows = batting.where(F.col("team").isNotNull()).withColumn("match_year", year_of("match_date"))
    out = rows.groupBy("team", "match_year").agg(
        F.sum(z("runs")).alias("runs"), F.sum("boundary_runs").alias("boundary_runs"),
        F.sum(z("sixes")).alias("sixes"))
    return out.select("team", "match_year", F.col("runs").cast("bigint").alias("runs"),
                      F.col("boundary_runs").cast("bigint").alias("boundary_runs"),
                      ratio("boundary_runs", "runs", 100).alias("boundary_share"),
                      F.col("sixes").cast("bigint").alias("sixes"))


def extras_discipline_by_team(stg_bowling: DataFrame) -> DataFrame:
    rows = stg_bowling.where(F.col("team").isNotNull())
    out = rows.groupBy("team").agg(
        F.count_distinct(F.struct("match_id", "innings")).alias("innings_bowled"),
        F.sum(z("wides")).alias("wides"), F.sum(z("no_balls")).alias("no_balls"))
    return out.select("team", F.col("innings_bowled").cast("bigint").alias("innings_bowled"),
                      F.col("wides").cast("bigint").alias("wides"),
                      F.col("no_balls").cast("bigint").alias("no_balls"),
                      ratio(F.col("wides") + F.col("no_balls"), "innings_bowled", 1)
                      .alias("extras_per_innings"))

