from pyspark.sql import Window
from pyspark.sql import functions as F

from touchline.operators.ordered import positions, preceding_window, with_preceding


def skewed(spark):
    # One hot key with most rows, a few small keys.
    rows = [(1, i, (i * 7) % 3) for i in range(600)] + [(k, i, i % 2) for k in range(2, 12) for i in range(9)]
    return spark.createDataFrame(rows, "team_id bigint, t bigint, points bigint")


def test_positions_are_dense_per_key(spark):
    df = skewed(spark)
    got = positions(df, "team_id", [F.col("t")], partitions=5)
    w = Window.partitionBy("team_id").orderBy("t")
    want = df.withColumn("_pos", F.row_number().over(w) - 1)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_preceding_sums_equal_a_plain_window(spark):
    df = skewed(spark)
    w = preceding_window("team_id", 5)
    got = with_preceding(df, "team_id", [F.col("t")], 5,
                         {"s": F.coalesce(F.sum("points").over(w), F.lit(0)),
                          "n": F.count("points").over(w)}, block=7)
    plain = Window.partitionBy("team_id").orderBy("t").rowsBetween(-5, -1)
    want = df.select("*", F.coalesce(F.sum("points").over(plain), F.lit(0)).alias("s"),
                     F.count("points").over(plain).alias("n"))
    assert sorted(got.collect()) == sorted(want.collect())
