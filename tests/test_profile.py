"""Profile statistics against values published with a stored training profile.

For these columns the stored histogram and totals pin down every value, so
expanding the counts into rows must reproduce the stored statistics.
"""

from __future__ import annotations

import pytest

from propensity.operators import profile

# column -> (first value, counts per consecutive value, std, skew, kurt, histogram counts)
GOLDEN = {
    "age_bins": (1, [504, 1023, 948, 1088, 1157, 1043, 794, 457, 321, 113],
                 2.252325564138229, 0.23283268567842452, -0.7288825983352608,
                 [504, 1023, 948, 1088, 1157, 1043, 794, 457, 434]),
    "tot_children": (0, [1658, 1740, 2065, 1091, 527, 244, 83, 36, 4],
                     1.4554132699711957, 0.7880605317809626, 0.5278132258943956,
                     [1658, 1740, 2065, 1091, 527, 244, 83, 40]),
    "il_resident_ind": (0, [6868, 580], 0.2679720335938829, 3.151797765042996,
                        7.934894757625265, [7448]),
    "az_resident_ind": (0, [7202, 246], 0.17871229997445626, 5.228058174434148,
                        25.33599454035964, [7448]),
    "oh_resident_ind": (0, [7228, 220], 0.1693092728011155, 5.5596650928784745,
                        28.913758640351773, [7448]),
    "sv_acct_ind": (0, [2712, 4736], 0.4811838265319426, -0.5649822045890907,
                    -1.6810207495744343, [7448]),
}


@pytest.fixture(scope="module")
def expanded(spark):
    frames = {}
    for column, (first, counts, *_rest) in GOLDEN.items():
        values = [(first + i,) for i, n in enumerate(counts) for _ in range(n)]
        frames[column] = spark.createDataFrame(values, f"{column} int")
    return frames


@pytest.mark.parametrize("column", sorted(GOLDEN))
def test_statistics_match_stored_profile(expanded, column):
    _, counts, std, skew, kurt, _ = GOLDEN[column]
    got = profile.univariate(expanded[column], [column])[column]
    assert got["cnt"] == sum(counts) == 7448
    assert got["std"] == pytest.approx(std, rel=1e-9)
    assert got["skew"] == pytest.approx(skew, rel=1e-9)
    assert got["kurt"] == pytest.approx(kurt, rel=1e-9)
    assert got["var"] == pytest.approx(std ** 2, rel=1e-9)
    assert got["css"] == pytest.approx(got["var"] * got["cnt"], rel=1e-12)


@pytest.mark.parametrize("column", sorted(GOLDEN))
def test_histogram_matches_stored_profile(expanded, column):
    hist = profile.histogram_table(expanded[column], [column]).first()
    assert hist["counts"] == GOLDEN[column][5]
    assert len(hist["edges"]) == len(hist["counts"]) + 1


def test_float_edges_round_outward():
    edges = profile.histogram_edges(0.123, 153282.00999999986, integral=False)
    assert edges[0] == 0.12 and edges[-1] == 153282.01 and len(edges) == 11
    assert edges[1] == round(0.123 + (153282.00999999986 - 0.123) / 10, 2)


def test_constant_and_empty_columns(spark):
    df = spark.createDataFrame([(5.0, None), (5.0, None)], "x double, y double")
    stats = profile.univariate(df, ["x", "y"])
    assert stats["x"]["std"] == 0.0 and stats["x"]["skew"] is None and stats["x"]["cv"] == 0.0
    assert stats["y"]["cnt"] == 0 and stats["y"]["nulls"] == 2 and stats["y"]["mean"] is None
    assert profile.histogram_edges(5.0, 5.0, integral=False) == [5.0, 5.0]
    hist = profile.histogram_table(df, ["x"]).first()
    assert hist["edges"] == [5.0, 5.0] and hist["counts"] == [2]


def test_drift_counts_outside_training_edges(spark):
    df = spark.createDataFrame([(v,) for v in (-1.0, 0.0, 0.5, 1.0, 2.0, None)], "x double")
    counts = profile.histogram_counts(df, {"x": [0.0, 0.5, 1.0]})["x"]
    assert counts == {"counts": [1, 2], "under": 1, "over": 1}
    assert sum(counts["counts"]) + counts["under"] + counts["over"] == 5


def test_frequencies_with_labels(spark):
    df = spark.createDataFrame([(0,), (1,), (1,), (None,)], "cc_acct_ind int")
    rows = profile.frequency_table(df, ["cc_acct_ind"], {"cc_acct_ind": {0: "false", 1: "true"}}).collect()
    assert sorted(tuple(r) for r in rows) == [("cc_acct_ind", "0", 1, "false"),
                                             ("cc_acct_ind", "1", 2, "true")]


def test_profile_document_shape(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 1), (None, 1)], "x double, cc_acct_ind int")
    entries = profile.profile(df, ["x"], ["cc_acct_ind"], ["cc_acct_ind"])
    doc = profile.profile_document(entries, 3, {"cc_acct_ind": {0: "false", 1: "true"}})
    assert doc["num_rows"] == 3
    x = doc["features"]["x"]["statistics"]
    assert x["nulls"] == 1 and x["cnt"] == 2
    assert x["histogram"]["values"] == [1] + [0] * 8 + [1]  # a double column: 10 equal-width bins
    target = doc["predictors"]["cc_acct_ind"]
    assert target["category_labels"] == {"0": "false", "1": "true"}
    assert target["statistics"]["frequency"] == {"0": 1, "1": 2}
