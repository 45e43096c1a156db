import os

from tidewater.sources.files import binary_scan, bulk_write, text_scan, write_files


def test_written_files_scan_back(spark, tmp_path):
    # Made-up file contents for the test, including non-ASCII text and an empty file.
    rows = [("a.txt", "first\nline"), ("b.txt", "二番目"), ("c.txt", ""), ("skip.bin", "x")]
    df = spark.createDataFrame(rows, "name string, data string")
    folder = str(tmp_path / "files")
    out = write_files(df, folder, "name", "data").collect()
    assert all(r.error is None for r in out)
    write_files(df, folder, "name", "data").collect()  # rewriting replaces, never duplicates
    assert sorted(os.listdir(folder)) == ["a.txt", "b.txt", "c.txt", "skip.bin"]
    texts = {os.path.basename(r.path): r.text for r in text_scan(spark, folder, "*.txt").collect()}
    assert texts == {"a.txt": "first\nline", "b.txt": "二番目", "c.txt": ""}
    sizes = {os.path.basename(r.path): r.length for r in binary_scan(spark, folder, "*.txt").collect()}
    assert sizes == {"a.txt": 10, "b.txt": 9, "c.txt": 0}


def test_unfinished_files_never_stay_in_the_folder(spark, tmp_path):
    (tmp_path / "taken" / "inside").mkdir(parents=True)  # a file cannot replace this folder
    df = spark.createDataFrame([("taken", "x"), ("free", "y")], "name string, data string")
    errors = {r["name"]: r["error"] for r in write_files(df, str(tmp_path), "name", "data").collect()}
    assert errors["taken"] and errors["free"] is None
    assert sorted(os.listdir(tmp_path)) == ["free", "taken"]
    assert (tmp_path / "free").read_text() == "y"


def test_bulk_write_batches_every_row(spark, tmp_path):
    target = str(tmp_path / "sink")
    os.makedirs(target)

    def make_writer():
        import json
        import uuid

        def write(records):
            with open(os.path.join(target, uuid.uuid4().hex), "w") as fh:
                json.dump([r["id"] for r in records], fh)
        return write

    result = bulk_write(spark.range(0, 1050, 1, 3), make_writer, batch_size=100).collect()
    assert sum(r.rows for r in result) == 1050 and all(r.error is None for r in result)
    import json
    seen = sorted(i for name in os.listdir(target) for i in json.load(open(os.path.join(target, name))))
    assert seen == list(range(1050))


def test_utc_date_ignores_session_zone(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    from tidewater.functions.times import utc_date
    ts = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = df.select(utc_date(F.col("t")).alias("d"), F.to_date("t").alias("local")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got.d == dt.date(2026, 3, 1) and got.local == dt.date(2026, 3, 2)


def test_many_small_files_make_few_tasks(spark, tmp_path):
    for i in range(300):
        (tmp_path / f"{i}.{('txt', 'md', 'bin')[i % 3]}").write_text("x" if i else "")
    found = binary_scan(spark, str(tmp_path), "*.txt", "*.md")
    assert found.count() == 200 and found.where("length = 0").count() == 1
    (tmp_path / "0.txt").write_text("x")
    assert binary_scan(spark, str(tmp_path)).rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
