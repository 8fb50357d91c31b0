"""The Merkle manifest against a plain version, on small tables made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from propensity.llm import merkle

COLUMNS = ["doc_id", "source", "text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes, fan):
    """The top of some nodes, and the digests before and after each one's way up."""
    paths, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, above):
            first = at // fan * fan
            path.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + fan])))
        above = [at // fan for at in above]
        nodes = [digest("".join(nodes[i:i + fan])) for i in range(0, len(nodes), fan)]
    return nodes[0], paths


def plain(rows, fan):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(leaf(row))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    tops = {n: climb(groups[n], fan) for n in names}
    root, upper = climb([tops[n][0] for n in names], fan)
    return root, sorted((one, tops[n][0], path + over) for n, over in zip(names, upper) for one, path in zip(groups[n], tops[n][1]))


SOURCES = ["hot"] * 60 + ["b", "B", "é", None, "lone", ""] * 4 + ["pair"] * 17
ROWS = [(i, s, None if i % 7 == 0 else f"Text {i} ü" * (i % 4)) for i, s in enumerate(SOURCES)]
ROWS += [(3, "hot", "again"), (5, "hot", "twice"), (5, "hot", "twice"), (None, "hot", None), (900, "single", "X" * 100_000)]


@pytest.mark.parametrize(("fan", "levels"), [(16, 3), (16, 1), (2, 2), (3, 1)])
def test_manifest_matches_the_plain_version(spark, fan, levels):
    # the other columns carry names that the operator uses inside
    table = spark.createDataFrame([(*r, "x", 1) for r in ROWS], "doc_id long, source string, text string, hash string, total int").repartition(5)
    got = merkle.manifest(table, COLUMNS, fan=fan, levels=levels).collect()
    root, expected = plain(ROWS, fan)
    assert {r["root"] for r in got} == {r["folded_root"] for r in got} == {root}
    assert sorted((r["leaf"], r["subroot"], [tuple(s) for s in r["path"]]) for r in got) == expected


def test_changed_rows_do_not_fit_the_root(spark):
    rows = [(i, "ab"[i % 2], "Same", "Same" if i % 3 else "same") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, received string")
    got = merkle.manifest(table, COLUMNS, received={"text": "received"}).collect()
    assert {r["doc_id"] for r in got if r["folded_root"] != r["root"]} == {i for i in range(40) if i % 3 == 0}


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "a", "x")], "doc_id long, source string, text string")
    row = merkle.manifest(one, COLUMNS).first()
    assert row["leaf"] == row["subroot"] == row["root"] == leaf((1, "a", "x")) and row["path"] == []
    assert merkle.manifest(one.where("doc_id > 1"), COLUMNS).count() == 0
