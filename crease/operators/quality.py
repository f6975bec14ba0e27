"""Data-quality reports: what staging loses, duplicates, orphans and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import ratio, z
from crease.operators.staging import SPECS, staged_column

# Raw columns that staging drops on purpose and the cast profile leaves out.
UNSTAGED_COLUMNS = {"players_info": ("image_url", "image_metadata")}


def raw_cast_profile(raw: DataFrame, table: str, spec) -> DataFrame:
    """Per raw column: rows, NULLs before staging, and values staging turns into NULL."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    types = {f.name.lower(): (f.name, f.dataType) for f in raw.schema.fields}
    for out, src, kind in spec:
        raw_col = F.col(f"`{src}`")
        staged = staged_column(raw, src, kind, out, types)
        aggs.append(F.count_if(raw_col.isNull()).alias(f"n__{src}"))
        aggs.append(F.count_if(raw_col.isNotNull() & staged.isNull()).alias(f"l__{src}"))
    one = raw.agg(*aggs)
    entries = [F.struct(F.lit(src.lower()).alias("column_name"),
                        F.col(f"n__{src}").alias("raw_nulls"),
                        F.col(f"l__{src}").alias("lost_values")) for _, src, _ in spec]
    return one.select(F.lit(table).alias("table_name"), F.col("__rows").alias("total_rows"),
                      F.inline(F.array(*entries)))


def validate_raw_casts(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """One aggregation pass per raw table; a numeric cast that would raise fails the job."""
    parts = []
    for _, (table, spec) in SPECS.items():
        parts.append(raw_cast_profile(raw_tables[table], table, spec))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name",
                      F.col("total_rows").cast("bigint").alias("total_rows"),
                      F.col("raw_nulls").cast("bigint").alias("raw_nulls"),
                      F.col("lost_values").cast("bigint").alias("lost_values"))


def scorecard_reconciliation(stg_batting: DataFrame, team_innings: DataFrame) -> DataFrame:
    """Batting runs plus extras against the team total of the side's match record."""
    innings = (stg_batting.where(F.col("match_id").isNotNull() & F.col("team").isNotNull())
               .groupBy("match_id", "innings", "team")
               .agg(F.sum(z("runs")).alias("batting_runs")))
    side = (team_innings.where(F.col("match_id").isNotNull() & F.col("team_name").isNotNull())
            .groupBy("match_id", F.col("team_name").alias("team"))
            .agg(F.min(F.struct("team_position", "runs_scored", "extras_received")).alias("s")))
    j = innings.join(side, ["match_id", "team"], "left")
    runs, extras = F.col("s.runs_scored"), F.col("s.extras_received")
    diff = runs - z(extras) - F.col("batting_runs")
    status = (F.when(F.col("s").isNull(), "no match").when(runs.isNull(), "missing total")
              .when(diff == 0, "ok").otherwise("mismatch"))
    return j.select("match_id", "innings", "team",
                    F.col("batting_runs").cast("bigint").alias("batting_runs"),
                    runs.alias("runs_scored"), extras.alias("extras_received"),
                    diff.cast("bigint").alias("difference"), status.alias("status"))


def bowling_figures_consistency(stg_bowling: DataFrame) -> DataFrame:
    balls, overs, economy = F.col("balls"), F.col("overs"), F.col("economy")
    expected_overs = (F.floor(balls / 6) + (balls % 6) / 10.0).cast("double")
    expected_economy = F.when(balls != 0, ratio("runs_conceded", balls, 6))
    overs_ok = ~F.coalesce(F.abs(overs - expected_overs) > 0.001, F.lit(False))
    economy_ok = ~F.coalesce(F.abs(economy - expected_economy) > 0.01, F.lit(False))
    out = stg_bowling.select(
        "match_id", "innings", "bowler_id", "overs", "balls",
        expected_overs.alias("expected_overs"), "economy",
        expected_economy.alias("expected_economy"),
        overs_ok.alias("overs_ok"), economy_ok.alias("economy_ok"))
    return out.where(~F.col("overs_ok") | ~F.col("economy_ok"))


def duplicate_match_report(stg_matches: DataFrame) -> DataFrame:
    """Match IDs on several rows; versions count distinct whole rows, NULLs equal."""
    rows = stg_matches.where(F.col("match_id").isNotNull())
    versions = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    out = versions.groupBy("match_id").agg(F.sum("n").alias("copies"),
                                           F.count(F.lit(1)).alias("versions"))
    return out.where(F.col("copies") >= 2).select(
        "match_id", F.col("copies").cast("bigint").alias("copies"),
        F.col("versions").cast("bigint").alias("versions"),
        (F.col("versions") > 1).alias("conflicting"))


def orphan_card_rows(cards: dict[str, DataFrame], stg_matches: DataFrame) -> DataFrame:
    """Card rows per card and match ID whose match ID is NULL or has no match.

    All cards and the matches are counted in one aggregation, so a task holds one
    row for each match ID and nothing is joined or sorted.
    """
    ids = stg_matches.where(F.col("match_id").isNotNull()).select("match_id", F.lit(None).cast("string").alias("card"))
    for card, df in cards.items():
        ids = ids.unionByName(df.select("match_id", F.lit(card).alias("card")))
    counts = [F.count_if(F.col("card") == card).cast("bigint").alias(f"n_{card}") for card in cards]
    orphans = ids.groupBy("match_id").agg(F.count_if(F.col("card").isNull()).alias("matches"), *counts).where("matches = 0")
    per_card = F.array(*[F.struct(F.lit(card).alias("card"), F.col(f"n_{card}").alias("rows")) for card in cards])
    return orphans.select("match_id", F.inline(per_card)).where("rows > 0").select("card", "match_id", "rows")


def player_identity_conflicts(stg_players: DataFrame) -> DataFrame:
    rows = stg_players.where(F.col("player_id").isNotNull())
    out = rows.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("register_rows"),
        F.sort_array(F.collect_set("player_name")).alias("names"))
    return out.where(F.col("register_rows") >= 2).select(
        "player_id", F.col("register_rows").cast("bigint").alias("register_rows"), "names",
        (F.size("names") >= 2).alias("name_conflict"))


def star_schema_key_check(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Unmatched fact rows and repeated dimension keys for each foreign key.

    The fact is read once: its four keys are stacked and counted per key
    value, so only one row per distinct key value meets the dimension keys.
    """
    names = list(dims)
    fact_keys = fact.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("key_name"), F.col(n).alias("key")) for n in names])))
    fact_counts = fact_keys.groupBy("key_name", "key").agg(F.count(F.lit(1)).alias("fact_n"))
    dim_parts = []
    for n, (dim, col) in dims.items():
        dim_parts.append(dim.groupBy(F.col(col).alias("key")).agg(F.count(F.lit(1)).alias("dim_n"))
                         .select(F.lit(n).alias("key_name"), "key", "dim_n"))
    dim_counts = dim_parts[0]
    for p in dim_parts[1:]:
        dim_counts = dim_counts.unionByName(p)
    j = fact_counts.join(dim_counts.where(F.col("key").isNotNull()), ["key_name", "key"], "left")
    checked = j.groupBy("key_name").agg(
        F.sum("fact_n").alias("fact_rows"),
        F.sum(F.when(F.col("dim_n").isNull(), F.col("fact_n")).otherwise(0)).alias("unmatched_rows"))
    dupes = dim_counts.where(F.col("key").isNotNull() & (F.col("dim_n") > 1)) \
        .groupBy("key_name").agg(F.count(F.lit(1)).alias("duplicate_keys"))
    return checked.join(dupes, "key_name", "left").select(
        "key_name", F.col("fact_rows").cast("bigint").alias("fact_rows"),
        F.col("unmatched_rows").cast("bigint").alias("unmatched_rows"),
        F.coalesce(F.col("duplicate_keys"), F.lit(0)).cast("bigint").alias("duplicate_keys"))


def result_margin_parse(stg_matches: DataFrame) -> DataFrame:
    """Winning margin, unit and rain-rule note read from the result text."""
    text = F.col("match_result_text")
    pattern = r"(?i)won by (\d+) (run|wicket)"
    number = F.regexp_extract(text, pattern, 1)
    unit = F.lower(F.regexp_extract(text, pattern, 2))
    found = F.coalesce(number != F.lit(""), F.lit(False))
    return stg_matches.select(
        "match_id", "match_winner",
        F.when(found, number.try_cast("bigint")).alias("margin"),
        F.when(found, F.when(unit == "run", "runs").otherwise("wickets")).alias("margin_unit"),
        F.coalesce(text.rlike(r"(?i)(D/L|DLS)"), F.lit(False)).alias("rain_rule"))
