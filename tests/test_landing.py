"""CSV loading from landed files, against a plain-Python statement of the rules."""

import datetime
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from landing_reference import load_folder

from crease.sources import landing


def landed(folder):
    table = pq.read_table(os.path.join(data_dir(), folder, "landing_files.parquet")).to_pylist()
    by_folder = {}
    for r in table:
        by_folder.setdefault(r["folder"], []).append((r["file_name"], r["content"]))
    return by_folder


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_report_and_schema_match_reference(spark, folder, scratch_dir):
    df = spark.read.parquet(os.path.join(data_dir(), folder, "landing_files.parquet"))
    report = landing.load_csv_folders(spark, df, os.path.join(scratch_dir, "tables"))
    got = sorted(tuple(r) for r in report.collect())
    schema = sorted(tuple(r) for r in landing.csv_schema_inference(df).collect())
    want, want_schema = [], []
    for name, files in landed(folder).items():
        rep, sch = load_folder(files)
        want += [(name, *r) for r in rep]
        want_schema += [(name, *s) for s in sch]
    assert got == sorted(want)
    assert schema == sorted(want_schema)


def make_landing(spark, files):
    rows = [(folder, name, data, ts) for folder, name, data, ts in files]
    return spark.createDataFrame(rows, "folder string, file_name string, content binary, "
                                       "modified_at timestamp")


def test_loader_cases(spark, scratch_dir):
    t = datetime.datetime(2026, 1, 1)
    # Made-up files covering header cleaning, encodings and missing values.
    files = [
        ("in", "odi Batting-Card.csv", b" Match ID ,4s,%%,strikeRate,Runs,runs,RUNS!\n"
                                       b"1,2,x,1.5,NA,-,\n,,,,,,\n3,4,y,2,5,6,7\n", t),
        ("in", "bom.csv", "\ufeffa,b\n1,True\n2,false\n".encode("utf-8"), t),
        ("in", "cp.csv", b"name\n\xe9 \x96\n", t),
        ("in", "latin.csv", b"name\n\xe9 \x81\n", t),
        ("in", "empty.csv", b"", t),
        ("in", "header.csv", b"a,b\n", t),
        ("in", "wide.csv", b"a,b\n1,2,3\n", t),
        ("in", "notes.txt", b"hello\n", t),
        ("in", "quoted.csv", b'a,b\n"x, y","say ""hi"""\n', t),
    ]
    df = make_landing(spark, files)
    root = os.path.join(scratch_dir, "tables")
    report = {r["file_name"]: (r["table_name"], r["status"], r["rows"])
              for r in landing.load_csv_folders(spark, df, root).collect()}
    assert report["odi Batting-Card.csv"] == ("ODI_BATTING_CARD", "loaded", 2)
    assert report["empty.csv"] == ("EMPTY", "failed", None)
    assert report["header.csv"] == ("HEADER", "skipped", 0)
    assert report["wide.csv"] == ("WIDE", "failed", None)
    assert "notes.txt" not in report
    schema = {(r["file_name"], r["position"]): (r["column_name"], r["inferred_type"])
              for r in landing.csv_schema_inference(df).collect()}
    assert [schema[("odi Batting-Card.csv", i)] for i in range(1, 8)] == [
        ("MATCH_ID", "bigint"), ("COL_4S", "bigint"), ("COL", "string"),
        ("STRIKERATE", "double"), ("RUNS", "bigint"), ("RUNS_1", "string"),
        ("RUNS_2", "bigint")]
    assert schema[("bom.csv", 1)] == ("A", "bigint")
    assert schema[("bom.csv", 2)] == ("B", "boolean")
    cp = spark.table("staging.CP").collect()[0]["NAME"]
    latin = spark.table("staging.LATIN").collect()[0]["NAME"]
    assert cp == "é –" and latin == "é \x81"
    quoted = spark.table("staging.QUOTED").collect()[0]
    assert (quoted["A"], quoted["B"]) == ("x, y", 'say "hi"')
    with pytest.raises(FileNotFoundError):
        landing.load_csv_folders(spark, df, root, folders=["missing"])


def test_odd_files_load_and_do_not_stop_others(spark, scratch_dir):
    t, long = datetime.datetime(2026, 1, 1), "x" * 50_000
    # Made-up files: quoted line breaks, a very long cell, blank lines first, an unnamed column
    # and an integer beyond 64 bits.
    files = [
        ("in", "breaks.csv", b'a,b\r\n"one\ntwo",1\r\n"",2\r\n', t),
        ("in", "long.csv", f'a,b\n"{long}, ""y""",2\n'.encode(), t),
        ("in", "blank.csv", b"\n\na,,b\n1,2,3\n\n4\n", t),
        ("in", "big.csv", b"n\n12345678901234567890\n", t),
        ("in", "zlast.csv", b"a\n1\n", t),
    ]
    df = make_landing(spark, files)
    report = {r["file_name"]: (r["status"], r["rows"])
              for r in landing.load_csv_folders(spark, df, os.path.join(scratch_dir, "tables")).collect()}
    assert report == {"breaks.csv": ("loaded", 2), "long.csv": ("loaded", 1), "blank.csv": ("loaded", 2),
                      "big.csv": ("loaded", 1), "zlast.csv": ("loaded", 1)}
    assert {tuple(r) for r in spark.table("staging.BREAKS").collect()} == {("one\ntwo", 1), (None, 2)}
    assert spark.table("staging.LONG").first()["A"] == long + ', "y"'
    assert spark.table("staging.BLANK").columns == ["A", "UNNAMED_1", "B"]
    assert {tuple(r) for r in spark.table("staging.BLANK").collect()} == {(1, 2, 3), (4, None, None)}


def test_a_table_that_cannot_be_written_is_reported(spark, scratch_dir, monkeypatch):
    from pyspark.errors import PySparkException

    publish, t = landing.publish_table, datetime.datetime(2026, 1, 1)

    def refuse_first(spark, df, root, database, name, run_id):
        if name == "AFIRST":
            raise PySparkException("made-up failure")
        return publish(spark, df, root, database, name, run_id)

    monkeypatch.setattr(landing, "publish_table", refuse_first)
    df = make_landing(spark, [("in", "afirst.csv", b"a\n1\n", t), ("in", "bnext.csv", b"a\n1\n", t)])
    with pytest.warns(UserWarning, match="afirst.csv"):
        report = landing.load_csv_folders(spark, df, os.path.join(scratch_dir, "tables"))
    assert {(r["file_name"], r["status"], r["rows"]) for r in report.collect()} == {
        ("afirst.csv", "failed", None), ("bnext.csv", "loaded", 1)}


def test_lines_of_a_large_file_are_written_by_several_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(landing, "TASK_LINES", 10, raising=False)
    folder, joined = landing.ensure_checkpoint_dir(spark).removeprefix("file:"), "spark.sql.adaptive.coalescePartitions.enabled"
    before, was = set(glob.glob(f"{folder}/csv-rows-*")), spark.conf.get(joined)
    df = make_landing(spark, [("in", "large.csv", b"a\n" + b"".join(b"%d\n" % i for i in range(200)), datetime.datetime(2026, 1, 1))])
    # Tasks this small would be joined into one.
    spark.conf.set(joined, "false")
    try:
        landing.load_csv_folders(spark, df, os.path.join(scratch_dir, "tables"))
    finally:
        spark.conf.set(joined, was)
    parsed, = set(glob.glob(f"{folder}/csv-rows-*")) - before
    assert len(glob.glob(f"{parsed}/file_id=*/part-*")) > 1
    assert sorted(r.A for r in spark.table("staging.LARGE").collect()) == list(range(200))


def test_upsert_keeps_latest_version_and_is_idempotent(spark, scratch_dir):
    t1, t2 = datetime.datetime(2026, 1, 1), datetime.datetime(2026, 2, 1)
    # Made-up match files: the later file corrects match 2 and adds match 3.
    files = [
        ("a", "odi_matches_data.csv", b"Match ID,Result\n1,x\n2,y\n2.0,y2\n,z\n", t1),
        ("b", "ODI Matches Data.csv", b"match_id,result\n2,late\n3,new\n", t2),
    ]
    df = make_landing(spark, files)
    root = os.path.join(scratch_dir, "tables")
    first = sorted(tuple(r) for r in landing.upsert_landed_matches(spark, df, root).collect())
    assert first == [("1", "a", "odi_matches_data.csv", 1),
                     ("2", "b", "ODI Matches Data.csv", 1),
                     ("3", "b", "ODI Matches Data.csv", 2)]
    again = sorted(tuple(r) for r in landing.upsert_landed_matches(spark, df, root).collect())
    assert again == first
    only_a = df.where(F.col("folder") == "a")
    after = sorted(tuple(r) for r in landing.upsert_landed_matches(spark, only_a, root).collect())
    assert after == first


def test_stored_files_are_read_in_blocks_by_the_same_rules(spark, scratch_dir):
    # Made-up files: quoted line breaks, also across blocks, blank lines first and encodings.
    files = {
        "breaks.csv": b'\r\n\na,b\r\n"one\r\ntwo",1\r\n\r\n"",2\r\n' + b'"x\n\n""y"", z",3\n4,5\n' * 40,
        "bom.csv": "\ufeffa,b\n1,é\n".encode(), "cp.csv": b"name\n\xe9 \x96\nplain\n", "latin.csv": b"name\nplain\n\xe9 \x81\n",
        "empty.csv": b"", "two words+.csv": b"a,b\n", "wide.csv": b"a,b\n1,2,3", "notes.txt": b"hello\n",
    }
    for name, content in files.items():
        with open(os.path.join(scratch_dir, name), "wb") as f:
            f.write(content)
    t = datetime.datetime(2026, 1, 1)
    whole = landing.landing_records(make_landing(spark, [("in", name, content, t) for name, content in files.items()]))
    size = "spark.sql.files.maxPartitionBytes"
    was = spark.conf.get(size)
    spark.conf.set(size, "50b")
    try:
        read = landing.stored_records(spark, f"{scratch_dir}/*", "in")
        assert read.select("file_name", "n_cols", "pos", "record").where("pos = 0 OR record IS NULL").count() == 7
        found = sorted((r.file_name, r.pos, r.n_cols, r.record) for r in read.where("record IS NOT NULL").collect())
    finally:
        spark.conf.set(size, was)
    want = sorted((r.file_name, r.pos, r.n_cols, r.record) for r in whole.where("record <> ''").collect())
    # Places keep their order; only blank lines may count differently.
    assert [(f[0], *f[2:]) for f in found] == [(w[0], *w[2:]) for w in want]


def test_replaced_versions_are_written_together(spark, scratch_dir, monkeypatch):
    publish, published, t = landing.publish_table, [], datetime.datetime(2026, 1, 1)

    def counted(spark, df, root, database, name, run_id):
        published.append(name)
        return publish(spark, df, root, database, name, run_id)

    monkeypatch.setattr(landing, "publish_table", counted)
    root = os.path.join(scratch_dir, "tables")
    df = make_landing(spark, [(f"in{i}", "often.csv", b"a\n%d\n" % i, t) for i in range(5)])
    assert {r["status"] for r in landing.load_csv_folders(spark, df, root).collect()} == {"loaded"}
    assert published == ["OFTEN"]
    assert [r.A for r in spark.table("staging.OFTEN").collect()] == [4]
    versions = spark.read.parquet(f"{root}/_manifest/*").orderBy("published_at").collect()
    assert [spark.read.parquet(v["path"]).first()["A"] for v in versions] == [0, 1, 2, 3, 4]
