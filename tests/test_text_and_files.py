"""Parsing of delivered lines, the TSV reader, and the text outputs read back."""

import os
import tempfile

import pytest
from proxigrid.operators.join import distance_join
from proxigrid.sources.deliveries import classify_lines
from proxigrid.sources.points import scan_points_lines, scan_points_tsv_files

# made-up delivered lines covering each rule
LINES = [
    ("103079215111\t-117.856116\t18.035749\r", (103079215111, -117.856116, 18.035749), None),
    ("60129591274\t1.5e+02\t-2E-1", (60129591274, 150.0, -0.2), None),
    ("+7\t.5\t3.", (7, 0.5, 3.0), None),
    ("-9\t0\t0", (-9, 0.0, 0.0), None),
    ("id\tlon\tlat", (None, None, None), "id"),
    ("123\t−117.5\t18.6", (123, None, 18.6), "coordinate"),
    (" 12\t 1.0\t2.0 ", (None, None, None), "id"),
    ("12\t1.0", (12, 1.0, None), "fields"),
    ("12\t1.0\t2.0\t4", (12, 1.0, 2.0), "fields"),
    ("12,1.0,2.0", (None, None, None), "fields"),
    ("99999999999999999999\t1.0\t2.0", (None, 1.0, 2.0), "id"),
    ("12\tNaN\t2.0", (12, "NaN", 2.0), "coordinate"),
    ("12\t1e999\t2.0", (12, None, 2.0), "coordinate"),
    ("12\t1.0\t2.0\r\r", (12, 1.0, None), "coordinate"),
    ("12x\t1.0\t2.0", (None, 1.0, 2.0), "id"),
    ("12\t0x1p3\t2.0", (12, None, 2.0), "coordinate"),
    ("12\t1.5d\t2.0", (12, None, 2.0), "coordinate"),
    ("été\tpoint\tréseau", (None, None, None), "id"),
]


@pytest.fixture()
def lines(spark):
    rows = [("tracks/a.tsv", i + 1, text, None) for i, (text, _, _) in enumerate(LINES)]
    rows += [("tracks/a.tsv", len(rows) + 1, "\r", None), ("tracks/a.tsv", len(rows) + 2, "", None)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, loaded_at timestamp")


def norm(v):
    return "NaN" if isinstance(v, float) and v != v else v


def test_scan_fields(lines):
    got = {r["line_no"]: (r["id"], norm(r["lon"]), norm(r["lat"])) for r in scan_points_lines(lines).collect()}
    assert len(got) == len(LINES)
    for i, (_, fields, _) in enumerate(LINES):
        assert got[i + 1] == fields, LINES[i][0]


def test_reasons(lines):
    got = {r["line_no"]: (r["reason"], r["point"], r["blank"]) for r in classify_lines(lines).collect()}
    for i, (_, _, reason) in enumerate(LINES):
        assert got[i + 1][0] == reason, LINES[i][0]
        assert got[i + 1][1] == (reason is None)
    assert got[len(LINES) + 1] == (None, False, True) and got[len(LINES) + 2] == (None, False, True)


def test_tsv_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    with open(os.path.join(folder, "part.tsv"), "w", newline="") as f:
        f.write("0\t-88.054471\t32.996114\r\n60129591274\t1.0\t2.0\r\nbad\t1.0\t2.0\r\n5\t1.0\r\n")
    rows = scan_points_tsv_files(spark, folder).collect()
    assert [tuple(r) for r in rows] == [(0, -88.054471, 32.996114), (60129591274, 1.0, 2.0), (None, 1.0, 2.0),
                                        (5, 1.0, None)]
