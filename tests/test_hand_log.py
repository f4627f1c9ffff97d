"""A small hand-worked CSV log through the raw reader and the feature roll-up."""

from __future__ import annotations

import pytest

from playseg.operators import features as feat
from playseg.sources.logs import LogWidthError, read_raw_log, typed_log

# Made-up log rows for the test: quoting, a junk value, a null title, an unknown behaviour.
HAND_LOG = '''1,Alpha,purchase,1.0,0
1,Alpha,play,10.0,0
1,Kick Boss 2014,purchase,1.0,0
1,Kick Boss 2014,play,30.0,0
1,Beta,purchase,1.0,0
1,Beta,purchase,1.0,0
2,Alpha,purchase,1.0,0
2,Alpha,play,4.0,0
2,Alpha,play,6.0,0
3,Beta,purchase,1.0,0
4,"S.T.A.R., ""Gold""",play,20.0,0
4,Beta,play,oops,0
5,Kick Boss 2014,play,5.0,0
5,Kick Boss 2015,play,7.0,0
5,Kick Boss 2015,purchase,1.0,0
6,Alpha,Play,99.0,0
7,,play,2.0,0
'''

EXPECTED = {
    1: (40.0, 20.0, 30.0, 2, 3, 2 / 3, 30.0, 10.0),
    2: (10.0, 5.0, 6.0, 2, 1, 2.0, 0.0, 10.0),
    4: (20.0, 10.0, 20.0, 2, 0, 2.0, 0.0, 0.0),
    5: (12.0, 6.0, 7.0, 2, 1, 2.0, 5.0, 0.0),
    7: (2.0, 2.0, 2.0, 1, 0, 1.0, 0.0, 0.0),
}


@pytest.fixture()
def hand_log(spark, tmp_path):
    path = tmp_path / "log.csv"
    path.write_text(HAND_LOG)
    return typed_log(read_raw_log(spark, str(path), fmt="csv"))


def test_vocabulary_and_features(hand_log):
    vocab = [(r["slot"], r["game_name"], r["total_hours"]) for r in feat.top_titles(hand_log, 2).collect()]
    assert vocab == [(0, "Kick Boss 2014", 35.0), (1, "Alpha", 20.0)]
    rows = feat.user_features(hand_log, ["Kick Boss 2014", "Alpha"]).collect()
    got = {r["user_id"]: tuple(r)[1:] for r in rows}
    assert set(got) == set(EXPECTED)
    for user, values in EXPECTED.items():
        assert got[user] == pytest.approx(values), user


def test_quoted_title_survives(hand_log):
    titles = {r["game_name"] for r in hand_log.collect()}
    assert 'S.T.A.R., "Gold"' in titles and None in titles


def test_wrong_width_parquet_fails(spark, tmp_path):
    path = str(tmp_path / "narrow.parquet")
    spark.createDataFrame([(1, "a", "play")], "user_id long, game_name string, behavior string").write.parquet(path)
    with pytest.raises(LogWidthError):
        read_raw_log(spark, path)


def test_titles_survive_the_csv_log(spark, tmp_path):
    titles = ['a, "b" \\ \\" c', "line\nbreak", "windows\r\nbreak", "lone\rreturn", " spaced\t", "NA", "None", "\\", "e\u0301", "\u00e9", None]
    quoted = [(t or "").replace('"', '""') for t in titles]
    text = "".join(f'{i},"{t}",play,1.5,\n' for i, t in enumerate(quoted))
    (tmp_path / "log.csv").write_bytes(text.encode())
    found = read_raw_log(spark, str(tmp_path / "log.csv"), fmt="csv").collect()
    assert [tuple(r) for r in found] == [(i, t, "play", "1.5", None) for i, t in enumerate(titles)]


@pytest.mark.parametrize("row", ["1,a,play,1", "1,a,play,1,0,9", "x,a,play,1,0"])
def test_csv_rows_of_another_form_stop_the_job(spark, tmp_path, row):
    (tmp_path / "log.csv").write_text(f"1,a,play,1,0\n{row}\n")
    with pytest.raises(Exception, match=f"user id and four other fields: {row}"):
        read_raw_log(spark, str(tmp_path / "log.csv"), fmt="csv").select("user_id").collect()


def test_a_missing_csv_log_stops_the_job(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_raw_log(spark, str(tmp_path / "none.csv"), fmt="csv")
