"""Win probability of the batting team from inning, half and margin.

Training rows are the half-innings of decided games: the situation at the
start of the half (inning, half, margin before it) and whether the batting
team went on to win. A logistic regression from Spark ML is fitted with
L-BFGS over distributed aggregates, so the training set never leaves the
executors. Games are split into training and held-out sets by a hash of the
game id, keeping all halves of a game on one side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.operators.games import game_winners
from ballpark.session import cut_lineage

FEATURES = ["margin", "inning", "half", "margin_x_inning", "late_margin"]


def situations(game: DataFrame, linescore: DataFrame) -> DataFrame:
    """``(gamepk, inning, half, margin, label)`` for every half of a decided game."""
    winners = game_winners(game).select("gamepk", F.col("team_id").alias("_winner"))
    return linescore.join(winners, "gamepk").select(
        "gamepk",
        F.col("inning").cast("double").alias("inning"),
        F.col("half").cast("double").alias("half"),
        F.col("battingteam_score_diff").cast("double").alias("margin"),
        (F.col("battingteamid") == F.col("_winner")).cast("double").alias("label"),
    )


def with_features(df: DataFrame) -> DataFrame:
    """Interactions let a margin count for more as the game gets late."""
    return df.withColumn("margin_x_inning", F.col("margin") * F.col("inning")).withColumn(
        "late_margin", F.col("margin") * (F.col("inning") >= 7).cast("double")
    )


def held_out(df: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """(training, held-out) split by game: one fold of ``folds`` is held out."""
    fold = F.pmod(F.xxhash64("gamepk"), F.lit(folds))
    return df.filter(fold != 0), df.filter(fold == 0)


@dataclass
class WinProbabilityModel:
    model: PipelineModel

    def predict(self, df: DataFrame) -> DataFrame:
        scored = self.model.transform(with_features(df))
        return scored.withColumn("win_probability", vector_to_array("probability")[1]).drop(
            "features", "rawPrediction", "probability"
        )


def fit_win_probability(train: DataFrame, reg: float = 1e-4) -> WinProbabilityModel:
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
    ])
    return WinProbabilityModel(pipeline.fit(with_features(train)))


def evaluate(model: WinProbabilityModel, test: DataFrame) -> DataFrame:
    """``(rows, accuracy, log_loss, base_rate)`` on held-out rows."""
    p = F.least(F.greatest(F.col("win_probability"), F.lit(1e-12)), F.lit(1 - 1e-12))
    scored = model.predict(test)
    return scored.agg(
        F.count("*").alias("rows"),
        F.avg(((F.col("win_probability") >= 0.5).cast("double") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))).alias("log_loss"),
        F.avg("label").alias("base_rate"),
    )


def win_probability_table(game: DataFrame, linescore: DataFrame) -> DataFrame:
    """``(inning, half, margin, situations, observed_win_rate, win_probability)``.

    Fits on the training games and reports, for every situation seen in the
    data, the observed rate next to the model's probability.
    """
    rows = cut_lineage(situations(game, linescore), "situations")  # read in every step of the fit
    train, _ = held_out(rows)
    model = fit_win_probability(train)
    table = rows.groupBy("inning", "half", "margin").agg(
        F.count("*").alias("situations"), F.avg("label").alias("observed_win_rate")
    )
    return model.predict(table).select(
        F.col("inning").cast("int").alias("inning"),
        F.col("half").cast("int").alias("half"),
        F.col("margin").cast("int").alias("margin"),
        "situations",
        "observed_win_rate",
        "win_probability",
    )
