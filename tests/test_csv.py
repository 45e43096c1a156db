from pyspark.sql import types as T

from tidewater.sources.csv import read_csv, write_csv


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    # Made-up rows for the test: commas, quotes, line breaks, edge spaces, an empty string and NULLs.
    rows = [(1, 'a, "quoted" value', " lead and trail ", "line\nbreak"),
            (2, "", None, "住所　"),
            (3, None, "x", "  ")]
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("名前", T.StringType()),
                           T.StructField("b", T.StringType()), T.StructField("c", T.StringType())])
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "out")
    write_csv(df.select("c", "b", "名前", "id"), path)  # header in another order
    back = sorted(tuple(r) for r in read_csv(spark, path, schema).collect())
    assert back == sorted(rows)
