"""Loading whole CSV files, good and bad. The files and their faults are made up for the test."""

import os

import pytest

from ballpark.__main__ import main
from ballpark.session import cut_lineage, short_lived_tables

HEADER = ("venuename,gamePk,gameDate,officialDate,sportId,gameType,codedGameState,detailedState,awayteamid,awayteamname,"
          "hometeamid,hometeamname,hometeamscore,venueid,scheduledInnings")
GOOD = f'{HEADER}\r\n"Old ""Oak""\nPark, North",5.0,2025-05-01T19:05:00Z,2025-05-01,1,R,F,Final,1.0,Away Club,2,Home Club,NaN,10,9\r\n\r\nNA,,x\r\n'


def test_command_line_load_lists_bad_files(spark, tmp_path, capfd):
    folder = tmp_path / "in" / "2025-05-01" / "sport_1"
    folder.mkdir(parents=True)
    (folder / "games.csv").write_bytes(GOOD.encode())
    (folder / "linescores.csv").write_text("inning\n1\n")
    main(["load", "--csv", "--feeds", str(tmp_path / "in"), "--target", str(tmp_path / "out")])
    shown = capfd.readouterr().out
    assert "no column gamePk" in shown and "|game       |1    |1   |0             |" in shown


def test_intermediate_tables_are_removed_after_a_load(spark, tmp_path):
    kept = cut_lineage(spark.range(3))
    with short_lived_tables(spark):
        gone = cut_lineage(spark.range(3))
        path, = {os.path.dirname(p) for p in gone.inputFiles()}
        assert os.path.exists(path.removeprefix("file://"))
    assert not os.path.exists(path.removeprefix("file://")) and kept.count() == 3
