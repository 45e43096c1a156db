"""Classification jobs: ad-response and flower naive Bayes, embeddings naive
Bayes, the decision grid, the random forest and the supporting steps.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import forest, ml
from tidewater.operators.stats import describe_columns, padded_bounds as _padded_bounds
from tidewater.session import literal_rows, spread, work_path
from tidewater.sources.tables import read_table, table_path

AD_FEATURES = ["age", "estimated_salary"]
FLOWER_FEATURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def ad_frame(spark: SparkSession, base: str) -> DataFrame:
    """Ad responses as (user_id, features, label)."""
    ads = read_table(spark, base, "ad_responses")
    return ads.select("user_id", F.array(*[F.col(c).cast("double") for c in AD_FEATURES])
                      .alias("features"), F.col("purchased").alias("label"))


def flower_frame(spark: SparkSession, base: str) -> DataFrame:
    """Flowers as (flower_id, features, label); the id is never a feature."""
    fl = read_table(spark, base, "flower_measurements")
    return fl.select("flower_id", F.array(*[F.col(c).cast("double") for c in FLOWER_FEATURES])
                     .alias("features"), F.col("species").alias("label"))


EMBEDDING_LENGTH = 64


def embedding_frame(spark: SparkSession, base: str) -> tuple[DataFrame, int]:
    """Embeddings as (vec_id, features, label); rows without a label or a whole vector of
    ``EMBEDDING_LENGTH`` numbers are not samples and are left out."""
    emb = read_table(spark, base, "embeddings")
    dim = EMBEDDING_LENGTH
    usable = emb.filter(F.col("label").isNotNull() & (F.size("embedding") == dim)
                        & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x)))
    return usable.select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("features"),
                         "label"), dim


def evaluate_nb(df: DataFrame, key: str, dim: int, share: float, seed: int, out: str | None,
                scaled: bool = True) -> tuple[DataFrame, dict]:
    """Split, scale with training statistics, fit, predict the test set and
    return the confusion matrix; parameters, predictions and accuracy are
    stored under ``out`` when given.

    After the split, one grouped aggregation by (label, test flag) yields the
    training scaler, the model (in scaled units) and every class present.
    """
    flagged = ml.assign_test_set(df, key, share, seed)
    stats = ml.class_stats(flagged, dim, part=F.col("is_test"))
    train_groups = stats.part(False)
    scaler = ml.scaler_from_stats(train_groups, dim) if scaled else None
    model = ml.nb_from_stats(train_groups, dim, scaler)
    test = flagged.filter(F.col("is_test"))
    if scaled:
        test = ml.scale(test, scaler)
    pred = ml.predict_nb(test, model).select(key, F.col("label").alias("true_label"),
                                             "predicted_label")
    classes = stats.labels() + list(model.labels)
    matrix = ml.confusion_counts(pred, classes)
    artifacts = {"scaler": scaler, "model": model}
    if out:
        spark = df.sparkSession
        pred.write.mode("overwrite").parquet(f"{out}/predictions")
        # parameters in vector form: one scaler row, one row per class
        if scaler:
            literal_rows(spark, [(list(scaler.means), list(scaler.sds))],
                         "means array<double>, sds array<double>").write.mode("overwrite").parquet(f"{out}/scaler")
        label_type = df.schema["label"].dataType.simpleString()
        literal_rows(spark, [(lab, prior, list(m), list(v)) for lab, prior, m, v in
                             zip(model.labels, model.priors, model.means, model.variances)],
                     f"label {label_type}, prior double, means array<double>, variances array<double>") \
            .write.mode("overwrite").parquet(f"{out}/model")
        stored = spark.read.parquet(f"{out}/predictions")
        ml.accuracy(stored).write.mode("overwrite").parquet(f"{out}/accuracy")
        matrix = ml.confusion_counts(stored, classes)
    return matrix, artifacts


def ad_purchase_nb_evaluation(spark: SparkSession, base: str) -> DataFrame:
    out = work_path(spark, "ad_purchase_nb_evaluation", table_path(base, "ad_responses"))
    matrix, _ = evaluate_nb(ad_frame(spark, base), "user_id", 2, 0.25, 0, out)
    return matrix


def flower_nb_evaluation(spark: SparkSession, base: str) -> DataFrame:
    out = work_path(spark, "flower_nb_evaluation", table_path(base, "flower_measurements"))
    matrix, _ = evaluate_nb(flower_frame(spark, base), "flower_id", 4, 0.25, 0, out)
    return matrix


def embeddings_nb_evaluation(spark: SparkSession, base: str) -> DataFrame:
    out = work_path(spark, "embeddings_nb_evaluation", table_path(base, "embeddings"))
    frame, dim = embedding_frame(spark, base)
    matrix, _ = evaluate_nb(frame, "vec_id", dim, 0.25, 0, out)
    return matrix


def ad_purchase_decision_grid(spark: SparkSession, base: str, step_age: float = 0.25,
                              step_salary: float = 0.25, cells_per_partition: int = 4_000_000) -> DataFrame:
    """Predicted class at every point of the padded age x salary grid.

    The grid is generated by ``spark.range`` split into partitions of a few
    million cells, so its size never depends on one task; each cell is scaled
    and scored by a projection with the fitted model as literals.
    """
    flagged = ml.assign_test_set(ad_frame(spark, base), "user_id", 0.25, 0)
    train = flagged.filter(~F.col("is_test"))
    groups = ml.class_stats(train, 2).part(False)
    scaler = ml.scaler_from_stats(groups, 2)
    model = ml.nb_from_stats(groups, 2, scaler)
    bounds = {r.feature: r for r in _padded_bounds(
        train.select(F.col("features")[0].alias("age"), F.col("features")[1].alias("salary")),
        {"age": 10.0, "salary": 1000.0}).collect()}
    lo_a, hi_a = bounds["age"].lo, bounds["age"].hi
    lo_s, hi_s = bounds["salary"].lo, bounds["salary"].hi
    nx = max(0, math.ceil((hi_a - lo_a) / step_age))
    ny = max(0, math.ceil((hi_s - lo_s) / step_salary))
    cells = nx * ny
    parts = max(1, -(-cells // cells_per_partition))
    grid = spark.range(0, cells, 1, parts).select(
        (F.col("id") / F.lit(ny)).cast("long").alias("ix") if ny else F.lit(0).alias("ix"),
        (F.col("id") % F.lit(max(ny, 1))).alias("iy"))
    grid = grid.select("ix", "iy", (F.lit(lo_a) + F.col("ix") * F.lit(step_age)).alias("age"),
                       (F.lit(lo_s) + F.col("iy") * F.lit(step_salary)).alias("salary"))
    scored = ml.predict_nb(ml.scale(grid.withColumn("features", F.array("age", "salary")), scaler), model)
    return scored.select("ix", "iy", "age", "salary", F.col("predicted_label").cast("int"))


def fit_purchase_model(spark: SparkSession, base: str, path: str) -> None:
    """Fit scaler and naive Bayes on all ad responses and store them at ``path``."""
    groups = ml.class_stats(ad_frame(spark, base), 2).part(False)
    scaler = ml.scaler_from_stats(groups, 2)
    ml.save_nb(spark, scaler, ml.nb_from_stats(groups, 2, scaler), path)


def score_purchases(people: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_label`` to ``people`` (age, estimated_salary) with the model stored at ``path``.

    People are scored one by one with the stored statistics; a missing value
    gives no prediction.
    """
    scaler, model = ml.load_nb(people.sparkSession, path)
    scored = ml.predict_nb(ml.scale(people.withColumn("features", F.array(*AD_FEATURES)), scaler), model)
    known = F.col("age").isNotNull() & F.col("estimated_salary").isNotNull()
    return scored.withColumn("predicted_label", F.when(known, F.col("predicted_label"))).drop("features")


def train_test_split(spark: SparkSession, base: str, test_share: float = 0.2, seed: int = 77) -> DataFrame:
    fl = read_table(spark, base, "flower_measurements").select("flower_id")
    return ml.assign_test_set(fl, "flower_id", test_share, seed)


def standard_scale_frame(spark: SparkSession, base: str) -> tuple[DataFrame, ml.Scaler]:
    ads = ad_frame(spark, base)
    scaler = ml.fit_scaler(ads, 2)
    return ml.scale(ads, scaler), scaler


def standard_scale(spark: SparkSession, base: str) -> DataFrame:
    """Ad features centred and scaled by the whole table's mean and population deviation."""
    scaled, _ = standard_scale_frame(spark, base)
    return scaled.select("user_id", F.col("features")[0].alias("age_z"),
                         F.col("features")[1].alias("salary_z"))


def inverse_scale(spark: SparkSession, base: str) -> DataFrame:
    """Scaled ad features mapped back to original units with the stored statistics."""
    scaled, scaler = standard_scale_frame(spark, base)
    back = ml.unscale(scaled, scaler)
    return back.select("user_id", F.col("features")[0].alias("age"),
                       F.col("features")[1].alias("estimated_salary"))


def _whole_table_nb(spark: SparkSession, base: str):
    ads = ad_frame(spark, base)
    return ads, ml.fit_gaussian_nb(ads, 2)


def gaussian_nb_fit(spark: SparkSession, base: str) -> DataFrame:
    """Priors and per-class mean and smoothed variance on unscaled ad features."""
    _, model = _whole_table_nb(spark, base)
    return literal_rows(spark, model.rows(AD_FEATURES),
                                 "label int, feature string, prior double, mean double, var double")


def gaussian_nb_predict(spark: SparkSession, base: str) -> DataFrame:
    ads, model = _whole_table_nb(spark, base)
    return ml.predict_nb(ads, model).select("user_id", F.col("predicted_label").cast("int"))


def align_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Each prediction beside its true label, prediction first."""
    ads, model = _whole_table_nb(spark, base)
    return ml.predict_nb(ads, model).select("user_id", F.col("predicted_label").cast("int"),
                                            F.col("label").alias("true_label"))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return ml.confusion_counts(align_predictions(spark, base))


def accuracy(spark: SparkSession, base: str) -> DataFrame:
    return ml.accuracy(align_predictions(spark, base))


def padded_bounds(spark: SparkSession, base: str) -> DataFrame:
    ads = read_table(spark, base, "ad_responses")
    return _padded_bounds(ads, {"age": 10.0, "estimated_salary": 1000.0})


def class_slices(spark: SparkSession, base: str) -> DataFrame:
    """The two plotted features of every row, labelled by class."""
    ads = read_table(spark, base, "ad_responses")
    return ads.select("user_id", F.col("purchased").alias("label"), F.col("age").alias("x"),
                      F.col("estimated_salary").alias("y"))


def distinct_labels(spark: SparkSession, base: str) -> DataFrame:
    from tidewater.operators.ordering import number_rows
    labels = read_table(spark, base, "flower_measurements").select(F.col("species").alias("label")) \
        .filter(F.col("label").isNotNull()).distinct()
    return number_rows(labels, [F.col("label").asc()], "idx").select(F.col("idx").cast("int"), "label")


def describe(spark: SparkSession, base: str) -> DataFrame:
    return describe_columns(read_table(spark, base, "flower_measurements"), FLOWER_FEATURES)


def feature_label_split(spark: SparkSession, base: str) -> DataFrame:
    return flower_frame(spark, base)


def label_encode(spark: SparkSession, base: str) -> DataFrame:
    ads = read_table(spark, base, "ad_responses").select("user_id", "gender")
    return ml.label_codes(ads, "gender", "gender_code").select("user_id", "gender", "gender_code")


def one_hot_encode(spark: SparkSession, base: str) -> DataFrame:
    ads = read_table(spark, base, "ad_responses").select("user_id", "gender")
    encoded, names = ml.one_hot(ads, "gender")
    return encoded.select("user_id", *names)


# ---- random forest -------------------------------------------------------

def flower_forest_evaluation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """100-tree forest on the training four fifths; predicted species for the held-out fifth.

    The fitted forest is saved for reuse and the test accuracy is stored.
    """
    out = out or work_path(spark, "flower_forest_evaluation", table_path(base, "flower_measurements"))
    fl = read_table(spark, base, "flower_measurements")
    flagged = ml.assign_test_set(fl, "flower_id", 0.2, 77)
    # every tree draws from all training rows: give that all cores
    train, test = spread(flagged.filter(~F.col("is_test"))), flagged.filter(F.col("is_test"))
    trained = forest.fit_forest(train, "flower_id", FLOWER_FEATURES, "species")
    forest.save_forest(spark, trained, f"{out}/forest")
    pred = forest.predict(spread(test), trained, "predicted_species").select("flower_id", "species", "predicted_species")
    pred.write.mode("overwrite").parquet(f"{out}/predictions")
    stored = spark.read.parquet(f"{out}/predictions")
    ml.accuracy(stored, "species", "predicted_species").write.mode("overwrite").parquet(f"{out}/accuracy")
    return stored


def flower_species_scoring(spark: SparkSession, base: str, saved: str | None = None) -> DataFrame:
    """Species of every flower as the saved forest sees it, from the measurements alone.

    The forest is the one that :func:`flower_forest_evaluation` keeps; that job
    runs first if there is none yet.
    """
    from pyspark.errors import AnalysisException
    saved = saved or work_path(spark, "flower_forest_evaluation", table_path(base, "flower_measurements"))
    try:
        trained = forest.load_forest(spark, f"{saved}/forest")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        flower_forest_evaluation(spark, base, saved)
        trained = forest.load_forest(spark, f"{saved}/forest")
    flowers = read_table(spark, base, "flower_measurements").select("flower_id", *FLOWER_FEATURES)
    return forest.predict(spread(flowers), trained, "predicted_species").select("flower_id", "predicted_species")


def forest_grid_search(spark: SparkSession, base: str, folds: int = 3, seed: int = 77) -> DataFrame:
    """Cross-validated accuracy of forest settings on the flower data, best first.

    One row per (num_trees, max_depth) with the mean fold accuracy and its
    rank; rank 1 is the chosen setting.
    """
    fl = spread(read_table(spark, base, "flower_measurements"))
    fold = F.pmod(F.xxhash64(F.lit(seed), "flower_id"), F.lit(folds))
    rows = []
    for num_trees in (10, 50, 100):
        for max_depth in (3, 30):
            shares = []
            for k in range(folds):
                trained = forest.fit_forest(fl.filter(fold != k), "flower_id", FLOWER_FEATURES, "species",
                                            num_trees, max_depth, seed)
                held_out = forest.predict(fl.filter(fold == k), trained, "predicted")
                shares.append(held_out.agg(F.avg((F.col("species") == F.col("predicted")).cast("double"))).first()[0])
            rows.append((num_trees, max_depth, sum(shares) / folds))
    rows.sort(key=lambda r: (-r[2], r[0], r[1]))
    return literal_rows(spark, [(i + 1, *r) for i, r in enumerate(rows)],
                                 "rank int, num_trees int, max_depth int, mean_accuracy double")


def nb_sql(table: str, key: str, features: str, label: str, *, split: tuple[float, int] | None,
           scaled: bool, output: str) -> str:
    """Reference SQL (DuckDB) for the naive Bayes jobs.

    ``split`` is (test share, seed) or None to train and predict on all rows;
    ``output`` is one of 'confusion', 'predict', 'align', 'accuracy', 'fit'.
    """
    usable = f"WHERE {label} IS NOT NULL AND {features} IS NOT NULL"
    if split:
        share, seed = split
        test = f"""rn <= ceil({share} * n)"""
        order = f"row_number() OVER (ORDER BY md5('{seed}:' || CAST(k AS VARCHAR)), k)"
    else:
        test, order = "true", "0"
    train_filter = "NOT is_test" if split else "true"
    value = "(l.v - st.mu) / st.sd" if scaled else "l.v"
    sql = f"""
WITH base AS (SELECT {key} AS k, {label} AS y, CAST({features} AS DOUBLE[]) AS x FROM {table} {usable}),
r AS (SELECT *, {order} AS rn, count(*) OVER () AS n FROM base),
s AS (SELECT k, y, x, {test} AS is_test FROM r),
long AS (SELECT k, y, is_test, i, x[i] AS v FROM (SELECT *, unnest(range(1, len(x) + 1)) AS i FROM s)),
st AS (SELECT i, avg(v) AS mu, CASE WHEN coalesce(stddev_pop(v), 0) = 0 THEN 1 ELSE stddev_pop(v) END AS sd
       FROM long WHERE {train_filter} GROUP BY i),
z AS (SELECT l.k, l.y, l.is_test, l.i, {value} AS v FROM long l JOIN st USING (i)),
eps AS (SELECT 1e-9 * max(vp) AS e FROM (SELECT i, var_pop(v) AS vp FROM z WHERE {train_filter} GROUP BY i)),
prior AS (SELECT y, count(*) / (SELECT count(*) FROM s WHERE {train_filter}) AS p
          FROM s WHERE {train_filter} GROUP BY y),
theta AS (SELECT y, i, avg(v) AS mu, var_pop(v) + (SELECT e FROM eps) AS var
          FROM z WHERE {train_filter} GROUP BY y, i),
score AS (SELECT z.k, z.y AS true_label, th.y AS c,
                 ln(p.p) - 0.5 * sum(ln(2 * pi() * th.var) + (z.v - th.mu) * (z.v - th.mu) / th.var) AS sc
          FROM z JOIN theta th ON z.i = th.i JOIN prior p ON p.y = th.y
          WHERE z.is_test GROUP BY z.k, z.y, th.y, p.p),
pred AS (SELECT k, true_label, c AS predicted_label FROM (
           SELECT *, row_number() OVER (PARTITION BY k ORDER BY sc DESC, c ASC) AS pick FROM score)
         WHERE pick = 1),
classes AS (SELECT DISTINCT y AS c FROM base UNION SELECT DISTINCT predicted_label FROM pred),
counts AS (SELECT true_label, predicted_label, count(*) AS n FROM pred GROUP BY ALL)
"""
    if output == "confusion":
        return sql + """SELECT a.c AS true_label, b.c AS predicted_label, CAST(coalesce(n, 0) AS BIGINT) AS n
FROM classes a CROSS JOIN classes b
LEFT JOIN counts ON counts.true_label = a.c AND counts.predicted_label = b.c"""
    if output == "predict":
        return sql + f"SELECT k AS {key}, CAST(predicted_label AS INTEGER) AS predicted_label FROM pred"
    if output == "align":
        return sql + (f"SELECT k AS {key}, CAST(predicted_label AS INTEGER) AS predicted_label, "
                      "true_label FROM pred")
    if output == "accuracy":
        return sql + ("SELECT count(*) AS n, CAST(sum(CASE WHEN true_label = predicted_label THEN 1 ELSE 0 END) "
                      "AS BIGINT) AS correct, avg(CASE WHEN true_label = predicted_label THEN 1.0 ELSE 0.0 END) "
                      "AS accuracy FROM pred")
    if output == "fit":
        return sql + """SELECT CAST(th.y AS INTEGER) AS label,
       CASE th.i WHEN 1 THEN 'age' ELSE 'estimated_salary' END AS feature, p.p AS prior, th.mu AS mean, th.var AS var
FROM theta th JOIN prior p USING (y)"""
    raise ValueError(output)


AD_FEATURES_SQL = "[age, estimated_salary]"
FLOWER_FEATURES_SQL = "[sepal_length, sepal_width, petal_length, petal_width]"

AD_PURCHASE_NB_EVALUATION_SQL = nb_sql("ad_responses", "user_id", AD_FEATURES_SQL, "purchased",
                                       split=(0.25, 0), scaled=True, output="confusion")
FLOWER_NB_EVALUATION_SQL = nb_sql("flower_measurements", "flower_id", FLOWER_FEATURES_SQL, "species",
                                  split=(0.25, 0), scaled=True, output="confusion")
EMBEDDINGS_NB_EVALUATION_SQL = nb_sql("embeddings", "vec_id", "embedding", "label",
                                      split=(0.25, 0), scaled=True, output="confusion")
GAUSSIAN_NB_FIT_SQL = nb_sql("ad_responses", "user_id", AD_FEATURES_SQL, "purchased",
                             split=None, scaled=False, output="fit")
GAUSSIAN_NB_PREDICT_SQL = nb_sql("ad_responses", "user_id", AD_FEATURES_SQL, "purchased",
                                 split=None, scaled=False, output="predict")
ALIGN_PREDICTIONS_SQL = nb_sql("ad_responses", "user_id", AD_FEATURES_SQL, "purchased",
                               split=None, scaled=False, output="align")
CONFUSION_MATRIX_SQL = nb_sql("ad_responses", "user_id", AD_FEATURES_SQL, "purchased",
                              split=None, scaled=False, output="confusion")
ACCURACY_SQL = nb_sql("ad_responses", "user_id", AD_FEATURES_SQL, "purchased",
                      split=None, scaled=False, output="accuracy")

TRAIN_TEST_SPLIT_SQL = """
SELECT flower_id, row_number() OVER (ORDER BY md5('77:' || CAST(flower_id AS VARCHAR)), flower_id)
       <= ceil(0.2 * count(*) OVER ()) AS is_test
FROM flower_measurements"""

STANDARD_SCALE_SQL = """
WITH st AS (SELECT avg(age) AS ma, CASE WHEN stddev_pop(age) = 0 THEN 1 ELSE stddev_pop(age) END AS sa,
                   avg(estimated_salary) AS ms,
                   CASE WHEN stddev_pop(estimated_salary) = 0 THEN 1 ELSE stddev_pop(estimated_salary) END AS ss
            FROM ad_responses)
SELECT user_id, (age - ma) / sa AS age_z, (estimated_salary - ms) / ss AS salary_z FROM ad_responses, st"""

INVERSE_SCALE_SQL = "SELECT user_id, CAST(age AS DOUBLE) AS age, CAST(estimated_salary AS DOUBLE) AS estimated_salary FROM ad_responses"

PADDED_BOUNDS_SQL = """
SELECT 'age' AS feature, min(age) - 10 AS lo, max(age) + 10 AS hi FROM ad_responses
UNION ALL
SELECT 'estimated_salary', min(estimated_salary) - 1000, max(estimated_salary) + 1000 FROM ad_responses"""

CLASS_SLICES_SQL = "SELECT user_id, purchased AS label, age AS x, estimated_salary AS y FROM ad_responses"

DISTINCT_LABELS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS idx, label
FROM (SELECT DISTINCT species AS label FROM flower_measurements WHERE species IS NOT NULL)"""

DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std,
       min({c}) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
       quantile_cont({c}, 0.75) AS p75, max({c}) AS max FROM flower_measurements""" for c in FLOWER_FEATURES)

FEATURE_LABEL_SPLIT_SQL = f"SELECT flower_id, CAST({FLOWER_FEATURES_SQL} AS DOUBLE[]) AS features, species AS label FROM flower_measurements"

LABEL_ENCODE_SQL = """
WITH d AS (SELECT gender, CAST(row_number() OVER (ORDER BY gender) - 1 AS INTEGER) AS gender_code
           FROM (SELECT DISTINCT gender FROM ad_responses WHERE gender IS NOT NULL))
SELECT a.user_id, a.gender, d.gender_code FROM ad_responses a LEFT JOIN d USING (gender)"""

ONE_HOT_ENCODE_SQL = """
SELECT user_id, CAST(coalesce(gender = 'Female', false) AS INTEGER) AS gender_Female,
       CAST(coalesce(gender = 'Male', false) AS INTEGER) AS gender_Male FROM ad_responses"""

AD_PURCHASE_DECISION_GRID_SQL = nb_sql("ad_responses", "user_id", AD_FEATURES_SQL, "purchased",
                                       split=(0.25, 0), scaled=True, output="confusion").split("\nscore AS")[0] + """
b AS (SELECT min(x[1]) - 10 AS lo_a, max(x[1]) + 10 AS hi_a, min(x[2]) - 1000 AS lo_s, max(x[2]) + 1000 AS hi_s
      FROM s WHERE NOT is_test),
ax AS (SELECT lo_a, lo_s, CAST(ceil((hi_a - lo_a) / 0.25) AS BIGINT) AS nx,
              CAST(ceil((hi_s - lo_s) / 0.25) AS BIGINT) AS ny FROM b),
grid AS (SELECT ix, iy, lo_a + ix * 0.25 AS age, lo_s + iy * 0.25 AS salary
         FROM ax, range(nx) t1(ix), range(ny) t2(iy)),
zg AS (SELECT ix, iy, age, salary, 1 AS i, (age - st.mu) / st.sd AS v FROM grid, st WHERE st.i = 1
       UNION ALL SELECT ix, iy, age, salary, 2, (salary - st.mu) / st.sd FROM grid, st WHERE st.i = 2),
sc AS (SELECT ix, iy, age, salary, th.y AS c,
              ln(p.p) - 0.5 * sum(ln(2 * pi() * th.var) + (zg.v - th.mu) * (zg.v - th.mu) / th.var) AS s
       FROM zg JOIN theta th ON zg.i = th.i JOIN prior p ON p.y = th.y GROUP BY ix, iy, age, salary, th.y, p.p)
SELECT ix, iy, age, salary, CAST(c AS INTEGER) AS predicted_label FROM (
  SELECT *, row_number() OVER (PARTITION BY ix, iy ORDER BY s DESC, c ASC) AS pick FROM sc) WHERE pick = 1"""
