from pyspark.sql import functions as F

from tidewater.operators.ordering import number_rows
from tidewater.operators.topk import top_k_per_group


def test_number_rows_is_dense_and_ordered_across_partitions(spark):
    df = spark.range(0, 5000, 1, 13).withColumn("g", F.col("id") % 7)
    got = number_rows(df, [F.col("g").desc(), F.col("id").asc()], "n", start=1) \
        .orderBy("n").collect()
    want = sorted(range(5000), key=lambda i: (-(i % 7), i))
    assert [r.n for r in got] == list(range(1, 5001))
    assert [r.id for r in got] == want


def test_number_rows_on_empty_input(spark):
    assert number_rows(spark.range(0), [F.col("id")], "n").count() == 0


def test_salted_top_k_matches_plain_top_k(spark):
    # one hot group holding most rows, as in a popular account's posts
    df = spark.range(0, 20000, 1, 8).select(
        F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 50).alias("g"),
        (F.col("id") * 7919 % 10007).alias("v"), F.col("id"))
    order = [F.col("v").desc(), F.col("id").asc()]
    a = {(r.g, r.rank, r.id) for r in top_k_per_group(df, ["g"], order, 5, salt_from="id").collect()}
    b = {(r.g, r.rank, r.id) for r in top_k_per_group(df, ["g"], order, 5).collect()}
    assert a == b and len(a) == 5 * df.select("g").distinct().count()
