"""Team and game analytics over the ``game`` and ``linescore`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballpark.functions.scalar import ratio
from ballpark.operators.games import (
    decided,
    filter_decided_games,
    game_losers,
    game_winners,
    scored,
    side_outcome,
    team_sides,
)
from ballpark.operators.innings import winner_max_deficit
from ballpark.operators.sequences import running_counts
from ballpark.plans.tables_sql import with_tables


def _outcome_counts(sides: DataFrame, keys: list[str], with_no_result: bool = True) -> DataFrame:
    o = side_outcome()
    aggs = [
        F.count("*").alias("games"),
        F.count_if(o == "win").alias("wins"),
        F.count_if(o == "loss").alias("losses"),
        F.count_if(o == "tie").alias("ties"),
    ]
    if with_no_result:
        aggs.append(F.count_if(o == "no_result").alias("no_result"))
    return sides.withColumn("_o", o).groupBy(*keys).agg(*aggs)


def team_standings(game: DataFrame) -> DataFrame:
    """``(team_id, gametype, games, wins, losses, ties, no_result)``; teams by id."""
    return _outcome_counts(team_sides(game, "gametype"), ["team_id", "gametype"])


def team_run_differential(game: DataFrame) -> DataFrame:
    """``(team_id, games, runs_scored, runs_allowed, run_differential)`` over scored games."""
    return (
        team_sides(game.filter(scored(game)))
        .groupBy("team_id")
        .agg(
            F.count("*").alias("games"),
            F.sum("runs_for").cast("long").alias("runs_scored"),
            F.sum("runs_against").cast("long").alias("runs_allowed"),
        )
        .withColumn("run_differential", F.col("runs_scored") - F.col("runs_allowed"))
    )


def head_to_head_records(game: DataFrame) -> DataFrame:
    """``(team_id, opponent_id, wins, losses, ties)`` of every ordered pair that met."""
    return (
        _outcome_counts(team_sides(game.filter(scored(game))), ["team_id", "opponent_id"], with_no_result=False)
        .drop("games")
    )


def home_away_splits(game: DataFrame) -> DataFrame:
    """``(team_id, home_wins, home_losses, away_wins, away_losses)`` in decided games."""
    s = team_sides(filter_decided_games(game)).withColumn("_o", side_outcome())
    home, away = F.col("side") == "home", F.col("side") == "away"
    win, loss = F.col("_o") == "win", F.col("_o") == "loss"
    return s.groupBy("team_id").agg(
        F.count_if(home & win).alias("home_wins"),
        F.count_if(home & loss).alias("home_losses"),
        F.count_if(away & win).alias("away_wins"),
        F.count_if(away & loss).alias("away_losses"),
    )


def _last_half(linescore: DataFrame) -> DataFrame:
    """Each game's last half-inning, as a grouped max over (inning, half)."""
    last = F.max(F.struct("inning", "half", "runs", "battingteam_score_diff")).alias("l")
    return linescore.groupBy("gamepk").agg(last).select("gamepk", "l.*")


def walk_off_wins(game: DataFrame, linescore: DataFrame) -> DataFrame:
    """``(gamepk, team_id, inning, deficit)``: home wins settled in the home
    team's last batting half, which it started level or behind."""
    home_wins = game.filter(F.col("hometeamscore") > F.col("awayteamscore")).select(
        "gamepk", F.col("hometeamid").alias("team_id")
    )
    last = _last_half(linescore).filter(
        (F.col("half") == 1) & F.col("runs").isNotNull() & (F.col("battingteam_score_diff") <= 0)
    )
    return home_wins.join(last, "gamepk").select(
        "gamepk", "team_id", "inning", F.col("battingteam_score_diff").alias("deficit")
    )


def blown_leads(game: DataFrame, linescore: DataFrame) -> DataFrame:
    """``(gamepk, team_id, max_lead)``: decided games the loser once led."""
    per_team = linescore.groupBy("gamepk", "battingteamid").agg(F.max("battingteam_score_diff").alias("max_lead"))
    losers = game_losers(game)
    return (
        losers.join(per_team, (losers.gamepk == per_team.gamepk) & (losers.team_id == per_team.battingteamid))
        .filter(F.col("max_lead") > 0)
        .select(losers.gamepk, "team_id", F.col("max_lead").cast("int").alias("max_lead"))
    )


def extra_inning_records(game: DataFrame, linescore: DataFrame) -> DataFrame:
    """``(team_id, games, wins, losses, ties, no_result)`` in games that went
    past their scheduled innings."""
    innings = linescore.groupBy("gamepk").agg(F.max("inning").alias("_last_inning"))
    long_games = game.join(innings, "gamepk").filter(F.col("_last_inning") > F.col("scheduledinnings"))
    return _outcome_counts(team_sides(long_games), ["team_id"])


def lead_changes(linescore: DataFrame) -> DataFrame:
    """``(gamepk, lead_changes, times_tied)`` of every game with line scores.

    The margin after each half is taken from one fixed team's side; a lead
    change is a non-zero sign that differs from the last non-zero sign before
    it, a tie is a zero margin right after a non-zero one.
    """
    w_game = Window.partitionBy("gamepk")
    ordered = Window.partitionBy("gamepk").orderBy("inning", "half")
    df = (
        linescore.withColumn("_ref", F.min("battingteamid").over(w_game))
        .withColumn(
            "_signed",
            F.when(F.col("battingteamid") == F.col("_ref"), F.coalesce("runs", F.lit(0))).otherwise(
                -F.coalesce("runs", F.lit(0))
            ),
        )
        .withColumn("_margin", F.sum("_signed").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_prev", F.coalesce(F.lag("_margin").over(ordered), F.lit(0)))
        .withColumn("_sign", F.signum("_margin"))
        .withColumn(
            "_last_leader",
            F.last(F.when(F.col("_sign") != 0, F.col("_sign")), ignorenulls=True).over(
                ordered.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    return df.groupBy("gamepk").agg(
        F.count_if(
            (F.col("_sign") != 0) & F.col("_last_leader").isNotNull() & (F.col("_sign") != F.col("_last_leader"))
        ).cast("int").alias("lead_changes"),
        F.count_if((F.col("_margin") == 0) & (F.col("_prev") != 0)).cast("int").alias("times_tied"),
    )


def _team_games(game: DataFrame) -> DataFrame:
    """Decided team sides with the order columns ``gamedate`` and ``gamepk``."""
    return team_sides(filter_decided_games(game), "gamedate").withColumn("_win", side_outcome() == "win")


def longest_win_streak(game: DataFrame, gametype: str = "R") -> DataFrame:
    """``(team_id, longest_streak)``: longest run of consecutive wins.

    Gaps and islands: the running count of losses (exact, day-bucketed, see
    :mod:`ballpark.operators.sequences`) names each run of wins; the longest
    run is a grouped count. Ties and unscored games neither extend nor break
    a streak.
    """
    typed = game.filter(F.col("gametype") == F.lit(gametype))
    teams = team_sides(typed).select("team_id").distinct()
    sides = _team_games(typed)
    counted = running_counts(
        sides, ["team_id"], F.to_date("gamedate"), ["gamedate", "gamepk"], {"losses_so_far": ~F.col("_win")}
    )
    runs = (
        counted.filter(F.col("_win"))
        .groupBy("team_id", "losses_so_far")
        .agg(F.count("*").alias("run"))
        .groupBy("team_id")
        .agg(F.max("run").alias("longest_streak"))
    )
    return teams.join(runs, "team_id", "left").select(
        "team_id", F.coalesce("longest_streak", F.lit(0)).cast("int").alias("longest_streak")
    )


def team_rolling_form(game: DataFrame, window: int = 10) -> DataFrame:
    """``(team_id, gamepk, gamedate, window_games, last10_wins)``.

    Wins over the team's last ``window`` decided games up to each game, as the
    difference of running win counts ``window`` positions apart. Positions
    are exact running counts; the lagged count is an equi-join on
    ``(team_id, position)``, which spreads evenly over the cluster.
    """
    counted = running_counts(
        _team_games(game),
        ["team_id"],
        F.to_date("gamedate"),
        ["gamedate", "gamepk"],
        {"_pos": F.lit(True), "_wins": F.col("_win")},
    )
    lagged = counted.select(
        "team_id", (F.col("_pos") + window).alias("_pos"), F.col("_wins").alias("_wins_before")
    )
    return counted.join(lagged, ["team_id", "_pos"], "left").select(
        "team_id",
        "gamepk",
        "gamedate",
        F.least(F.col("_pos"), F.lit(window)).cast("int").alias("window_games"),
        (F.col("_wins") - F.coalesce("_wins_before", F.lit(0))).cast("int").alias("last10_wins"),
    )


def daily_game_counts(game: DataFrame) -> DataFrame:
    """``(officialdate, gametype, games, decided, tied, unscored)``."""
    both = scored(game)
    return game.groupBy("officialdate", "gametype").agg(
        F.count("*").alias("games"),
        F.count_if(both & decided()).alias("decided"),
        F.count_if(both & (F.col("awayteamscore") == F.col("hometeamscore"))).alias("tied"),
        F.count_if(~both).alias("unscored"),
    )


def venue_run_environment(game: DataFrame) -> DataFrame:
    """``(venueid, games, total_runs, avg_runs)`` over scored games."""
    return (
        game.filter(scored(game))
        .groupBy("venueid")
        .agg(
            F.count("*").alias("games"),
            F.sum(F.col("awayteamscore") + F.col("hometeamscore")).cast("long").alias("total_runs"),
        )
        .withColumn("avg_runs", ratio("total_runs", "games"))
    )


def inning_run_distribution(linescore: DataFrame) -> DataFrame:
    """``(inning, half, halves, total_runs, scoring_halves, avg_runs)``."""
    return (
        linescore.filter(F.col("runs").isNotNull())
        .groupBy("inning", "half")
        .agg(
            F.count("*").alias("halves"),
            F.sum("runs").cast("long").alias("total_runs"),
            F.count_if(F.col("runs") > 0).alias("scoring_halves"),
        )
        .withColumn("avg_runs", ratio("total_runs", "halves"))
    )


def win_expectancy_table(game: DataFrame, linescore: DataFrame) -> DataFrame:
    """``(inning, half, margin, situations, batting_team_won, win_rate)``."""
    winners = game_winners(game).select("gamepk", F.col("team_id").alias("_winner"))
    halves = linescore.join(winners, "gamepk").withColumnRenamed("battingteam_score_diff", "margin")
    return situation_odds(halves, F.col("battingteamid") == F.col("_winner"))


def situation_odds(halves: DataFrame, won: Column) -> DataFrame:
    """Per ``(inning, half, margin)``: the number of ``halves``, and in how many, and what share of them, the batting team ``won`` the game."""
    counts = halves.groupBy("inning", "half", "margin").agg(F.count("*").alias("situations"), F.count_if(won).alias("batting_team_won"))
    return counts.withColumn("win_rate", ratio("batting_team_won", "situations"))


def score_mismatch_check(game: DataFrame, linescore: DataFrame) -> DataFrame:
    """``(gamepk, awayteamscore, hometeamscore, away_runs, home_runs)`` where the
    final score disagrees with the half-inning runs."""
    per_team = linescore.groupBy("gamepk", "battingteamid").agg(
        F.sum(F.coalesce("runs", F.lit(0))).alias("_r")
    )
    g = game.filter(scored(game)).select("gamepk", "awayteamid", "hometeamid", "awayteamscore", "hometeamscore")
    sums = (
        g.join(per_team, "gamepk")
        .groupBy("gamepk", "awayteamscore", "hometeamscore")
        .agg(
            F.sum(F.when(F.col("battingteamid") == F.col("awayteamid"), F.col("_r")).otherwise(0)).cast("long").alias("away_runs"),
            F.sum(F.when(F.col("battingteamid") == F.col("hometeamid"), F.col("_r")).otherwise(0)).cast("long").alias("home_runs"),
        )
    )
    return sums.filter(
        (F.col("away_runs") != F.col("awayteamscore")) | (F.col("home_runs") != F.col("hometeamscore"))
    ).select("gamepk", "awayteamscore", "hometeamscore", "away_runs", "home_runs")


def state_score_consistency(game: DataFrame) -> DataFrame:
    """``(gamepk, issue, codedgamestate, detailedstate, awayteamscore, hometeamscore)``."""
    a, h = F.col("awayteamscore"), F.col("hometeamscore")
    issues = F.array(
        F.when((F.col("codedgamestate") == "F") & (a.isNull() | h.isNull()), F.lit("final_without_score")),
        F.when(F.lower("detailedstate").contains("tie") & a.isNotNull() & h.isNotNull() & (a != h),
               F.lit("tie_text_scores_differ")),
        F.when(F.col("codedgamestate").isin("D", "C") & (a.isNotNull() | h.isNotNull()),
               F.lit("unplayed_with_score")),
    )
    return game.select(
        "gamepk", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"),
        "codedgamestate", "detailedstate", "awayteamscore", "hometeamscore",
    )


def margin_of_victory_distribution(game: DataFrame) -> DataFrame:
    """``(gametype, margin, games, home_wins)`` over decided games."""
    return (
        filter_decided_games(game)
        .groupBy("gametype", F.abs(F.col("hometeamscore") - F.col("awayteamscore")).alias("margin"))
        .agg(
            F.count("*").alias("games"),
            F.count_if(F.col("hometeamscore") > F.col("awayteamscore")).alias("home_wins"),
        )
    )


def one_run_game_records(game: DataFrame) -> DataFrame:
    """``(team_id, wins, losses)`` in games decided by exactly one run."""
    close = game.filter(F.abs(F.col("hometeamscore") - F.col("awayteamscore")) == 1)
    s = team_sides(close).withColumn("_o", side_outcome())
    return s.groupBy("team_id").agg(
        F.count_if(F.col("_o") == "win").alias("wins"), F.count_if(F.col("_o") == "loss").alias("losses")
    )


def team_runs_by_inning(linescore: DataFrame) -> DataFrame:
    """``(team_id, inning, halves, runs)`` over half-innings with a run count."""
    return (
        linescore.filter(F.col("runs").isNotNull())
        .groupBy(F.col("battingteamid").alias("team_id"), "inning")
        .agg(F.count("*").alias("halves"), F.sum("runs").cast("long").alias("runs"))
    )


def comeback_distribution(game: DataFrame, linescore: DataFrame) -> DataFrame:
    """``(max_deficit, wins)``: decided games with line scores by the winner's worst margin."""
    return winner_max_deficit(linescore, game).groupBy("max_deficit").agg(F.count("*").alias("wins"))


def team_season_summary(game: DataFrame, linescore: DataFrame) -> DataFrame:
    """One row per team: record, runs, comeback wins and walk-off wins."""
    sides = team_sides(game).withColumn("_o", side_outcome())
    both = F.col("runs_for").isNotNull() & F.col("runs_against").isNotNull()
    record = sides.groupBy("team_id").agg(
        F.count_if(F.col("_o") == "win").alias("wins"),
        F.count_if(F.col("_o") == "loss").alias("losses"),
        F.count_if(F.col("_o") == "tie").alias("ties"),
        F.coalesce(F.sum(F.when(both, F.col("runs_for"))), F.lit(0)).cast("long").alias("runs_scored"),
        F.coalesce(F.sum(F.when(both, F.col("runs_against"))), F.lit(0)).cast("long").alias("runs_allowed"),
    )
    comebacks = (
        winner_max_deficit(linescore, game).filter(F.col("max_deficit") < 0)
        .groupBy("team_id").agg(F.count("*").alias("comeback_wins"))
    )
    walkoffs = walk_off_wins(game, linescore).groupBy("team_id").agg(F.count("*").alias("walk_off_wins"))
    return (
        record.join(comebacks, "team_id", "left")
        .join(walkoffs, "team_id", "left")
        .select(
            "team_id", "wins", "losses", "ties", "runs_scored", "runs_allowed",
            F.coalesce("comeback_wins", F.lit(0)).cast("long").alias("comeback_wins"),
            F.coalesce("walk_off_wins", F.lit(0)).cast("long").alias("walk_off_wins"),
        )
    )


def team_comeback_rate(game: DataFrame, linescore: DataFrame) -> DataFrame:
    """``(team_id, games, trailed_games, comeback_wins, comeback_rate)``.

    Over decided games with line scores, per team that batted in them:
    ``trailed_games`` are games where the team trailed at the start of one of
    its own batting halves, ``comeback_wins`` those it still won. The rate puts
    the comeback count of :func:`ballpark.plans.season.comeback_wins` in
    proportion to how often a team falls behind.
    """
    worst = linescore.groupBy("gamepk", F.col("battingteamid").alias("team_id")).agg(
        F.min("battingteam_score_diff").alias("_worst")
    )
    winners = game_winners(game).select("gamepk", F.col("team_id").alias("_winner"))
    trailed = F.col("_worst") < 0
    return (
        worst.join(winners, "gamepk")
        .groupBy("team_id")
        .agg(
            F.count("*").alias("games"),
            F.count_if(trailed).alias("trailed_games"),
            F.count_if(trailed & (F.col("team_id") == F.col("_winner"))).alias("comeback_wins"),
        )
        .withColumn("comeback_rate", ratio("comeback_wins", "trailed_games"))
    )


def team_pythagorean_record(game: DataFrame, exponent: float = 1.83) -> DataFrame:
    """``(team_id, games, wins, losses, runs_scored, runs_allowed,
    expected_win_pct, expected_wins, wins_above_expected)``.

    Over scored games, all types. The expected share of wins is
    ``RS^e / (RS^e + RA^e)``; expected wins apply it to the decided games.
    Teams that win more than their runs suggest have been lucky in close games.
    """
    sides = team_sides(game.filter(scored(game))).withColumn("_o", side_outcome())
    rs, ra = F.col("runs_scored").cast("double"), F.col("runs_allowed").cast("double")
    share = F.when(
        (rs + ra) > 0, F.pow(rs, exponent) / (F.pow(rs, exponent) + F.pow(ra, exponent))
    )
    return (
        sides.groupBy("team_id")
        .agg(
            F.count("*").alias("games"),
            F.count_if(F.col("_o") == "win").alias("wins"),
            F.count_if(F.col("_o") == "loss").alias("losses"),
            F.sum("runs_for").cast("long").alias("runs_scored"),
            F.sum("runs_against").cast("long").alias("runs_allowed"),
        )
        .withColumn("expected_win_pct", share)
        .withColumn("expected_wins", F.col("expected_win_pct") * (F.col("wins") + F.col("losses")))
        .withColumn("wins_above_expected", F.col("wins") - F.col("expected_wins"))
    )


# ---------------------------------------------------------------------------
# Reference SQL
# ---------------------------------------------------------------------------

SIDES_SQL = """sides AS (
    SELECT gamepk, gametype, gamedate, hometeamid AS team_id, awayteamid AS opponent_id, 'home' AS side,
        hometeamscore AS rf, awayteamscore AS ra FROM game
    UNION ALL
    SELECT gamepk, gametype, gamedate, awayteamid, hometeamid, 'away', awayteamscore, hometeamscore FROM game
)"""

TEAM_STANDINGS_SQL = with_tables(f"""
WITH {SIDES_SQL}
SELECT team_id, gametype, count(*) AS games, count(*) FILTER (WHERE rf > ra) AS wins,
    count(*) FILTER (WHERE rf < ra) AS losses, count(*) FILTER (WHERE rf = ra) AS ties,
    count(*) FILTER (WHERE rf IS NULL OR ra IS NULL) AS no_result
FROM sides GROUP BY team_id, gametype
""")

TEAM_RUN_DIFFERENTIAL_SQL = with_tables(f"""
WITH {SIDES_SQL}
SELECT team_id, count(*) AS games, CAST(sum(rf) AS BIGINT) AS runs_scored, CAST(sum(ra) AS BIGINT) AS runs_allowed,
    CAST(sum(rf) - sum(ra) AS BIGINT) AS run_differential
FROM sides WHERE rf IS NOT NULL AND ra IS NOT NULL GROUP BY team_id
""")

HEAD_TO_HEAD_RECORDS_SQL = with_tables(f"""
WITH {SIDES_SQL}
SELECT team_id, opponent_id, count(*) FILTER (WHERE rf > ra) AS wins, count(*) FILTER (WHERE rf < ra) AS losses,
    count(*) FILTER (WHERE rf = ra) AS ties
FROM sides WHERE rf IS NOT NULL AND ra IS NOT NULL GROUP BY team_id, opponent_id
""")

HOME_AWAY_SPLITS_SQL = with_tables(f"""
WITH {SIDES_SQL}
SELECT team_id,
    count(*) FILTER (WHERE side = 'home' AND rf > ra) AS home_wins,
    count(*) FILTER (WHERE side = 'home' AND rf < ra) AS home_losses,
    count(*) FILTER (WHERE side = 'away' AND rf > ra) AS away_wins,
    count(*) FILTER (WHERE side = 'away' AND rf < ra) AS away_losses
FROM sides WHERE rf <> ra GROUP BY team_id
""")

WALK_OFF_WINS_SQL = with_tables("""
WITH last AS (
    SELECT * FROM linescore QUALIFY row_number() OVER (PARTITION BY gamepk ORDER BY inning DESC, half DESC) = 1
)
SELECT g.gamepk, g.hometeamid AS team_id, l.inning, l.battingteam_score_diff AS deficit
FROM game g JOIN last l ON g.gamepk = l.gamepk
WHERE g.hometeamscore > g.awayteamscore AND l.half = 1 AND l.runs IS NOT NULL AND l.battingteam_score_diff <= 0
""")

BLOWN_LEADS_SQL = with_tables("""
WITH losers AS (
    SELECT gamepk, CASE WHEN hometeamscore > awayteamscore THEN awayteamid ELSE hometeamid END AS team_id
    FROM game WHERE hometeamscore <> awayteamscore
)
SELECT o.gamepk, o.team_id, CAST(max(l.battingteam_score_diff) AS INTEGER) AS max_lead
FROM losers o JOIN linescore l ON l.gamepk = o.gamepk AND l.battingteamid = o.team_id
GROUP BY o.gamepk, o.team_id HAVING max(l.battingteam_score_diff) > 0
""")

EXTRA_INNING_RECORDS_SQL = with_tables(f"""
WITH long_games AS (
    SELECT g.* FROM game g JOIN (SELECT gamepk, max(inning) AS last_inning FROM linescore GROUP BY gamepk) l
        ON g.gamepk = l.gamepk WHERE l.last_inning > g.scheduledinnings
),
{SIDES_SQL.replace('FROM game', 'FROM long_games')}
SELECT team_id, count(*) AS games, count(*) FILTER (WHERE rf > ra) AS wins, count(*) FILTER (WHERE rf < ra) AS losses,
    count(*) FILTER (WHERE rf = ra) AS ties, count(*) FILTER (WHERE rf IS NULL OR ra IS NULL) AS no_result
FROM sides GROUP BY team_id
""")

LEAD_CHANGES_SQL = with_tables("""
WITH ordered AS (
    SELECT gamepk, inning, half,
        sum(CASE WHEN battingteamid = min_team THEN coalesce(runs, 0) ELSE -coalesce(runs, 0) END)
            OVER (PARTITION BY gamepk ORDER BY inning, half ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS margin
    FROM (SELECT *, min(battingteamid) OVER (PARTITION BY gamepk) AS min_team FROM linescore)
),
steps AS (
    SELECT gamepk, margin,
        coalesce(lag(margin) OVER (PARTITION BY gamepk ORDER BY inning, half), 0) AS prev,
        last_value(CASE WHEN sign(margin) <> 0 THEN sign(margin) END IGNORE NULLS)
            OVER (PARTITION BY gamepk ORDER BY inning, half ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS leader
    FROM ordered
)
SELECT gamepk,
    CAST(count(*) FILTER (WHERE sign(margin) <> 0 AND leader IS NOT NULL AND sign(margin) <> leader) AS INTEGER) AS lead_changes,
    CAST(count(*) FILTER (WHERE margin = 0 AND prev <> 0) AS INTEGER) AS times_tied
FROM steps GROUP BY gamepk
""")

LONGEST_WIN_STREAK_SQL = with_tables(f"""
WITH {SIDES_SQL},
r AS (SELECT * FROM sides WHERE gametype = 'R'),
d AS (
    SELECT team_id, rf > ra AS win,
        sum(CASE WHEN rf < ra THEN 1 ELSE 0 END) OVER (PARTITION BY team_id ORDER BY gamedate, gamepk
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS losses_so_far
    FROM r WHERE rf <> ra
),
runs AS (SELECT team_id, count(*) AS run FROM d WHERE win GROUP BY team_id, losses_so_far)
SELECT t.team_id, CAST(coalesce(max(runs.run), 0) AS INTEGER) AS longest_streak
FROM (SELECT DISTINCT team_id FROM r) t LEFT JOIN runs ON runs.team_id = t.team_id GROUP BY t.team_id
""")

TEAM_ROLLING_FORM_SQL = with_tables(f"""
WITH {SIDES_SQL}
SELECT team_id, gamepk, gamedate,
    CAST(count(*) OVER w AS INTEGER) AS window_games,
    CAST(sum(CASE WHEN rf > ra THEN 1 ELSE 0 END) OVER w AS INTEGER) AS last10_wins
FROM sides WHERE rf <> ra
WINDOW w AS (PARTITION BY team_id ORDER BY gamedate, gamepk ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
""")

DAILY_GAME_COUNTS_SQL = with_tables("""
SELECT officialdate, gametype, count(*) AS games,
    count(*) FILTER (WHERE awayteamscore <> hometeamscore) AS decided,
    count(*) FILTER (WHERE awayteamscore = hometeamscore) AS tied,
    count(*) FILTER (WHERE awayteamscore IS NULL OR hometeamscore IS NULL) AS unscored
FROM game GROUP BY officialdate, gametype
""")

VENUE_RUN_ENVIRONMENT_SQL = with_tables("""
SELECT venueid, count(*) AS games, CAST(sum(awayteamscore + hometeamscore) AS BIGINT) AS total_runs,
    sum(awayteamscore + hometeamscore) / count(*) AS avg_runs
FROM game WHERE awayteamscore IS NOT NULL AND hometeamscore IS NOT NULL GROUP BY venueid
""")

INNING_RUN_DISTRIBUTION_SQL = with_tables("""
SELECT inning, half, count(*) AS halves, CAST(sum(runs) AS BIGINT) AS total_runs,
    count(*) FILTER (WHERE runs > 0) AS scoring_halves, sum(runs) / count(*) AS avg_runs
FROM linescore WHERE runs IS NOT NULL GROUP BY inning, half
""")

WIN_EXPECTANCY_TABLE_SQL = with_tables("""
WITH w AS (
    SELECT gamepk, CASE WHEN hometeamscore > awayteamscore THEN hometeamid ELSE awayteamid END AS winner
    FROM game WHERE hometeamscore <> awayteamscore
)
SELECT l.inning, l.half, l.battingteam_score_diff AS margin, count(*) AS situations,
    count(*) FILTER (WHERE l.battingteamid = w.winner) AS batting_team_won,
    count(*) FILTER (WHERE l.battingteamid = w.winner) / count(*) AS win_rate
FROM linescore l JOIN w ON l.gamepk = w.gamepk GROUP BY l.inning, l.half, l.battingteam_score_diff
""")

SCORE_MISMATCH_CHECK_SQL = with_tables("""
WITH sums AS (
    SELECT g.gamepk, g.awayteamscore, g.hometeamscore,
        CAST(sum(CASE WHEN l.battingteamid = g.awayteamid THEN coalesce(l.runs, 0) ELSE 0 END) AS BIGINT) AS away_runs,
        CAST(sum(CASE WHEN l.battingteamid = g.hometeamid THEN coalesce(l.runs, 0) ELSE 0 END) AS BIGINT) AS home_runs
    FROM game g JOIN linescore l ON g.gamepk = l.gamepk
    WHERE g.awayteamscore IS NOT NULL AND g.hometeamscore IS NOT NULL
    GROUP BY g.gamepk, g.awayteamscore, g.hometeamscore
)
SELECT * FROM sums WHERE away_runs <> awayteamscore OR home_runs <> hometeamscore
""")

STATE_SCORE_CONSISTENCY_SQL = with_tables("""
SELECT gamepk, 'final_without_score' AS issue, codedgamestate, detailedstate, awayteamscore, hometeamscore
FROM game WHERE codedgamestate = 'F' AND (awayteamscore IS NULL OR hometeamscore IS NULL)
UNION ALL
SELECT gamepk, 'tie_text_scores_differ', codedgamestate, detailedstate, awayteamscore, hometeamscore
FROM game WHERE contains(lower(detailedstate), 'tie') AND awayteamscore <> hometeamscore
UNION ALL
SELECT gamepk, 'unplayed_with_score', codedgamestate, detailedstate, awayteamscore, hometeamscore
FROM game WHERE codedgamestate IN ('D', 'C') AND (awayteamscore IS NOT NULL OR hometeamscore IS NOT NULL)
""")

MARGIN_OF_VICTORY_DISTRIBUTION_SQL = with_tables("""
SELECT gametype, abs(hometeamscore - awayteamscore) AS margin, count(*) AS games,
    count(*) FILTER (WHERE hometeamscore > awayteamscore) AS home_wins
FROM game WHERE hometeamscore <> awayteamscore GROUP BY ALL
""")

ONE_RUN_GAME_RECORDS_SQL = with_tables(f"""
WITH {SIDES_SQL}
SELECT team_id, count(*) FILTER (WHERE rf > ra) AS wins, count(*) FILTER (WHERE rf < ra) AS losses
FROM sides WHERE abs(rf - ra) = 1 GROUP BY team_id
""")

TEAM_RUNS_BY_INNING_SQL = with_tables("""
SELECT battingteamid AS team_id, inning, count(*) AS halves, CAST(sum(runs) AS BIGINT) AS runs
FROM linescore WHERE runs IS NOT NULL GROUP BY ALL
""")

GAME_WINNERS_SQL = with_tables("""
SELECT gamepk, CASE WHEN hometeamscore > awayteamscore THEN hometeamid ELSE awayteamid END AS team_id,
    CASE WHEN hometeamscore > awayteamscore THEN hometeamname ELSE awayteamname END AS team_name
FROM game WHERE hometeamscore <> awayteamscore
""")

TEAM_COMEBACK_RATE_SQL = with_tables("""
WITH worst AS (
    SELECT gamepk, battingteamid AS team_id, min(battingteam_score_diff) AS worst FROM linescore GROUP BY ALL
),
w AS (
    SELECT gamepk, CASE WHEN hometeamscore > awayteamscore THEN hometeamid ELSE awayteamid END AS winner
    FROM game WHERE hometeamscore <> awayteamscore
)
SELECT team_id, count(*) AS games, count(*) FILTER (WHERE worst < 0) AS trailed_games,
    count(*) FILTER (WHERE worst < 0 AND team_id = winner) AS comeback_wins,
    CASE WHEN count(*) FILTER (WHERE worst < 0) > 0
         THEN count(*) FILTER (WHERE worst < 0 AND team_id = winner) / count(*) FILTER (WHERE worst < 0) END
        AS comeback_rate
FROM worst JOIN w USING (gamepk) GROUP BY team_id
""")

TEAM_PYTHAGOREAN_RECORD_SQL = with_tables(f"""
WITH {SIDES_SQL},
t AS (
    SELECT team_id, count(*) AS games, count(*) FILTER (WHERE rf > ra) AS wins, count(*) FILTER (WHERE rf < ra) AS losses,
        CAST(sum(rf) AS BIGINT) AS runs_scored, CAST(sum(ra) AS BIGINT) AS runs_allowed
    FROM sides WHERE rf IS NOT NULL AND ra IS NOT NULL GROUP BY team_id
),
p AS (
    SELECT *, CASE WHEN runs_scored + runs_allowed > 0 THEN pow(CAST(runs_scored AS DOUBLE), 1.83)
        / (pow(CAST(runs_scored AS DOUBLE), 1.83) + pow(CAST(runs_allowed AS DOUBLE), 1.83)) END AS expected_win_pct
    FROM t
)
SELECT *, expected_win_pct * (wins + losses) AS expected_wins, wins - expected_win_pct * (wins + losses) AS wins_above_expected
FROM p
""")
