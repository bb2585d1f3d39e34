"""ballpark: baseball play-by-play analytics on Apache Spark.

The library turns daily snapshot feeds of games, half-inning line scores and
runner movements into three analysis-ready tables (``game``, ``linescore``,
``runner_play``) and answers season questions on them. Everything is written
with the DataFrame API so that Catalyst plans it and the same code runs on one
season or many.
"""

__version__ = "0.1.0"
