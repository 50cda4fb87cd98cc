"""Reading files on storage: options, mixed formats, source paths and the per-file report."""

import pytest

from shopstar.sources import files


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    return str(path)


def test_csv_keeps_text_and_quoted_newlines(spark, tmp_path):
    # A made-up CSV for the test, with a leading zero, a doubled quote and a quoted newline.
    p = _write(tmp_path / "a.csv", 'id;city;zip\n1;"Big ""Town""\nNorth";00123\n2;Ok;NA\n')
    df = files.read_csv(spark, p, sep=";", multiline=True, na_values="NA")
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("1", 'Big "Town"\nNorth', "00123"), ("2", "Ok", None)]


def test_unknown_csv_option_is_refused(spark, tmp_path):
    p = _write(tmp_path / "a.csv", "id\n1\n")
    with pytest.raises(ValueError):
        files.read_csv(spark, p, dialect="excel")


def test_mixed_formats_union_by_name_with_source(spark, tmp_path):
    # Made-up files for the test: a CSV, a .txt read as CSV and JSON lines, all under one directory.
    _write(tmp_path / "in" / "one.csv", "id,name\n1,a\n")
    _write(tmp_path / "in" / "two.txt", "id,name\n2,b\n")
    j = _write(tmp_path / "other" / "three.json", '{"id": "3", "extra": "x"}\n')
    df = files.read_files(spark, files=[files.FileSpec(j)],
                          directories=[files.FileSpec(str(tmp_path / "in"), glob="*.csv"),
                                       files.FileSpec(str(tmp_path / "in"), glob="*.txt")])
    got = sorted((r["id"], r["name"], r["extra"], r["source_file"].split("/")[-1]) for r in df.collect())
    assert got == [("1", "a", None, "one.csv"), ("2", "b", None, "two.txt"), ("3", None, "x", "three.json")]


def test_directory_files_are_read_by_their_own_extension(spark, tmp_path):
    # A made-up directory for the test; brackets in a name must not act as a pattern.
    d = tmp_path / "mixed"
    _write(d / "one.csv", "id|name\n1|a\n")
    _write(d / "two[1].txt", "id|name\n2|b\n")
    _write(d / "three.json", '{"id": "3", "extra": "x"}\n')
    spark.createDataFrame([("4", "d")], "id string, name string").coalesce(1).write.parquet(str(tmp_path / "four"))
    part = next((tmp_path / "four").glob("part-*.parquet"))
    (d / "four.parquet").write_bytes(part.read_bytes())
    df = files.read_files(spark, directories=[files.FileSpec(str(d), options={"sep": "|"})])
    assert sorted((r["id"], r["name"], r["extra"]) for r in df.collect()) == [
        ("1", "a", None), ("2", "b", None), ("3", None, "x"), ("4", "d", None)]
    with pytest.raises(ValueError):
        files.read_files(spark, directories=[files.FileSpec(str(d), glob="*.none")])


def test_missing_path_is_reported(spark, tmp_path):
    report = files.ingest_report(spark, files.FileSpec(str(tmp_path / "absent")), "id string", str(tmp_path / "out"))
    assert [tuple(r) for r in report.collect()] == [(str(tmp_path / "absent"), None, 0, 0, "missing")]
    assert files.run_status(report) == "warning"


def test_ingest_report_counts_rows_and_errors_per_file(spark, tmp_path):
    # Made-up landing folder for the test: a clean file, a file with a short and a long row, and an empty file.
    d = tmp_path / "landing"
    _write(d / "good.csv", "id,qty\n1,2\n3,4\n")
    _write(d / "bad.csv", "id,qty\n1,2\n5\n6,7,8\n")
    _write(d / "empty.csv", "")
    report = files.ingest_report(spark, files.FileSpec(str(d), glob="*.csv"), "id string, qty string",
                                 str(tmp_path / "out"))
    got = {r["source_file"].split("/")[-1]: (r["rows"], r["errors"], r["status"]) for r in report.collect()}
    assert got == {"good.csv": (2, 0, "ok"), "bad.csv": (1, 2, "with_errors"), "empty.csv": (0, 0, "empty")}
    assert files.run_status(report) == "completed_with_errors"


def test_format_rules():
    assert files.file_format("x/A.JSON") == "json"
    assert files.file_format("x/a.txt") == "csv"
    assert files.file_format("x/a.dat") == "csv"
    assert files.file_format("x/a.csv", "parquet") == "parquet"
