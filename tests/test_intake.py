"""Exports without a declared layout: columns, types and values."""

import json

import pytest

from eventlens.sources import files
from eventlens.sources.intake import csv_layout, json_layout, land_log

LINES = [
    {"a": 1, "b": "5", "A": "x", "c.d": 7, "e": None, "big": 12345678901234567890, "part": 1.5, "in": {"z": 1}},
    {"a": -2, "b": "", "c.d": "8,\"\n", "late": 2**62}, {},
]
FOUND = {
    "a": ("bigint", 2), "b": ("string", 2), "A": ("string", 1), "c.d": ("string", 2), "big": ("string", 1), "part": ("string", 1),
    "in": ("string", 1), "late": ("bigint", 1),
}


def layout(rows):
    return {r["column"]: (r["type"], r["filled"]) for r in rows.collect()}


def test_json_columns_are_judged_from_all_rows(spark, tmp_path):
    (tmp_path / "log.json").write_text("\n".join(map(json.dumps, LINES)))
    assert layout(land_log(spark, str(tmp_path / "log.json"), str(tmp_path / "landed"), "json")) == FOUND
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        rows = [r.asDict() for r in spark.read.parquet(str(tmp_path / "landed")).collect()]
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
    assert sorted((r["a"] or 0, r["b"], r["A"], r["c.d"], r["late"]) for r in rows if r["b"] is not None) == [
        (-2, "", None, '8,"\n', 2**62), (1, "5", "x", "7", None)]
    assert len(rows) == 3


def test_lines_that_are_no_objects_have_no_columns(spark, tmp_path):
    (tmp_path / "log.json").write_text('nope\n[1, 2]\n"text"\n\n{"a": 007}\n{"a": 7}\n')
    assert layout(json_layout(spark, str(tmp_path / "log.json"))) == {"a": ("bigint", 1)}


def test_csv_numbers_must_print_as_they_stand(spark, tmp_path):
    (tmp_path / "log.csv").write_text('n,zero,plus,none,a.b,text\n1,007,+1,,"1",""\n-5,7,1,,,"x, ""y""\nz"\n')
    assert layout(csv_layout(spark, str(tmp_path / "log.csv"))) == {
        "n": ("bigint", 2), "zero": ("string", 2), "plus": ("string", 2), "none": ("string", 0), "a.b": ("bigint", 1), "text": ("string", 2)}
    land_log(spark, str(tmp_path / "log.csv"), str(tmp_path / "landed"), "csv")
    assert sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "landed")).collect()) == [
        (-5, "7", "1", None, None, 'x, "y"\nz'), (1, "007", "+1", None, 1, "")]


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_compressed_exports_land_whole(spark, tmp_path, monkeypatch, fmt):
    monkeypatch.setattr(files, "COMPRESSED_ROWS", 40)
    rows = spark.range(0, 100, 1, 1).selectExpr("id as n", "concat('row, ', id) as text")
    files.write_table(rows, str(tmp_path / "log"), fmt=fmt, compression="gzip")
    assert len(list((tmp_path / "log").glob("part-*.gz"))) == 3
    found = land_log(spark, str(tmp_path / "log"), str(tmp_path / "landed"), fmt)
    assert layout(found) == {"n": ("bigint", 100), "text": ("string", 100)}
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "landed")).collect())) == [(i, f"row, {i}") for i in range(100)]
