import pytest

from compare import assert_same, rows_of
from tidewater.operators import ml
from tidewater.plans import classification as c

CASES = [
    ("ad_purchase_nb_evaluation", c.AD_PURCHASE_NB_EVALUATION_SQL),
    ("flower_nb_evaluation", c.FLOWER_NB_EVALUATION_SQL),
    ("embeddings_nb_evaluation", c.EMBEDDINGS_NB_EVALUATION_SQL),
    ("gaussian_nb_fit", c.GAUSSIAN_NB_FIT_SQL),
    ("gaussian_nb_predict", c.GAUSSIAN_NB_PREDICT_SQL),
    ("align_predictions", c.ALIGN_PREDICTIONS_SQL),
    ("confusion_matrix", c.CONFUSION_MATRIX_SQL),
    ("accuracy", c.ACCURACY_SQL),
    ("train_test_split", c.TRAIN_TEST_SPLIT_SQL),
    ("standard_scale", c.STANDARD_SCALE_SQL),
    ("inverse_scale", c.INVERSE_SCALE_SQL),
    ("padded_bounds", c.PADDED_BOUNDS_SQL),
    ("class_slices", c.CLASS_SLICES_SQL),
    ("distinct_labels", c.DISTINCT_LABELS_SQL),
    ("describe", c.DESCRIBE_SQL),
    ("feature_label_split", c.FEATURE_LABEL_SPLIT_SQL),
    ("label_encode", c.LABEL_ENCODE_SQL),
    ("one_hot_encode", c.ONE_HOT_ENCODE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[x[0] for x in CASES])
def test_classification_matches_sql(spark, base, name, sql):
    assert_same(getattr(c, name)(spark, base), base, sql)


def test_decision_grid_coarse_step_matches_sql(spark, small_base):
    grid = c.ad_purchase_decision_grid(spark, small_base, step_age=2.0, step_salary=2000.0)
    sql = c.AD_PURCHASE_DECISION_GRID_SQL.replace("0.25) AS BIGINT) AS nx", "2.0) AS BIGINT) AS nx") \
        .replace("0.25) AS BIGINT) AS ny", "2000.0) AS BIGINT) AS ny") \
        .replace("lo_a + ix * 0.25", "lo_a + ix * 2.0").replace("lo_s + iy * 0.25", "lo_s + iy * 2000.0")
    assert_same(grid, small_base, sql)


def test_split_is_exact_and_independent_of_partitioning(spark, base):
    fl = spark.read.parquet(f"{base}/flower_measurements.parquet").select("flower_id")
    a = {r.flower_id for r in ml.assign_test_set(fl, "flower_id", 0.2, 77).filter("is_test").collect()}
    b = {r.flower_id for r in ml.assign_test_set(fl.repartition(7).orderBy("flower_id", ascending=False),
                                                 "flower_id", 0.2, 77).filter("is_test").collect()}
    other = {r.flower_id for r in ml.assign_test_set(fl, "flower_id", 0.2, 78).filter("is_test").collect()}
    n = fl.count()
    assert a == b and len(a) == -(-n * 2 // 10) and a != other


def test_scaler_roundtrip_and_constant_feature(spark):
    df = spark.createDataFrame([(1, [1.0, 5.0]), (2, [3.0, 5.0]), (3, [5.0, 5.0])], "k long, features array<double>")
    sc = ml.fit_scaler(df, 2)
    assert sc.sds[1] == 1.0
    back = ml.unscale(ml.scale(df, sc), sc)
    got = [r.features for r in back.orderBy("k").collect()]
    assert all(g == pytest.approx(w) for g, w in zip(got, [[1.0, 5.0], [3.0, 5.0], [5.0, 5.0]]))


def test_wide_model_arrays_agree_with_expressions(spark, base):
    frame, dim = c.embedding_frame(spark, base)
    model = ml.fit_gaussian_nb(frame, dim)
    wide = rows_of(ml._predict_nb_arrays(frame, model, "features", "p").select("vec_id", "p"))
    narrow_model = ml.GaussianNB(model.labels, model.priors, model.means, model.variances)
    import tidewater.operators.ml as m
    old = m.EXPRESSION_TERMS
    m.EXPRESSION_TERMS = 10 ** 9
    try:
        narrow = rows_of(ml.predict_nb(frame, narrow_model, "features", "p").select("vec_id", "p"))
    finally:
        m.EXPRESSION_TERMS = old
    assert wide == narrow


def test_tied_scores_go_to_smaller_label(spark):
    df = spark.createDataFrame([(1, [0.0], 1), (2, [0.0], 0)], "k long, features array<double>, label int")
    model = ml.GaussianNB((0, 1), (0.5, 0.5), ((0.0,), (0.0,)), ((1.0,), (1.0,)))
    assert {r.predicted_label for r in ml.predict_nb(df, model).collect()} == {0}


def test_forest_beats_majority_class(spark, base, tmp_path):
    pred = c.flower_forest_evaluation(spark, base, out=str(tmp_path / "forest"))
    rows = pred.collect()
    assert len(rows) == -(-spark.read.parquet(f"{base}/flower_measurements.parquet").count() * 2 // 10)
    acc = sum(r.species == r.predicted_species for r in rows) / len(rows)
    majority = max(sum(r.species == s for r in rows) for s in {r.species for r in rows}) / len(rows)
    assert acc > majority + 0.2


def test_embeddings_on_odd_rows(spark, odd_base):
    assert_same(c.embeddings_nb_evaluation(spark, odd_base), odd_base, c.EMBEDDINGS_NB_EVALUATION_SQL)


def test_stored_models_score_like_those_in_memory(spark, base, tmp_path):
    path = str(tmp_path / "model")
    c.fit_purchase_model(spark, base, path)
    people = c.read_table(spark, base, "ad_responses").select("user_id", "age", "estimated_salary")
    odd = people.limit(3).selectExpr("-user_id AS user_id", "age", "CAST(NULL AS DOUBLE) AS estimated_salary")
    scored = {r["user_id"]: r["predicted_label"] for r in c.score_purchases(people.union(odd), path).collect()}
    groups = c.ml.class_stats(c.ad_frame(spark, base), 2).part(False)
    scaler = c.ml.scaler_from_stats(groups, 2)
    fitted = c.ml.predict_nb(c.ml.scale(c.ad_frame(spark, base), scaler), c.ml.nb_from_stats(groups, 2, scaler))
    assert {k: v for k, v in scored.items() if k > 0} == {r["user_id"]: r["predicted_label"] for r in fitted.collect()}
    assert [v for k, v in scored.items() if k < 0] == [None] * 3


def test_saved_forest_scores_every_flower(spark, small_base, tmp_path):
    saved = str(tmp_path / "forest")
    scored = {r["flower_id"]: r["predicted_species"] for r in c.flower_species_scoring(spark, small_base, saved).collect()}
    held_out = spark.read.parquet(f"{saved}/predictions").collect()
    assert all(scored[r["flower_id"]] == r["predicted_species"] for r in held_out)
    flowers = c.read_table(spark, small_base, "flower_measurements").collect()
    assert len(scored) == len(flowers)
    assert sum(scored[r["flower_id"]] == r["species"] for r in flowers) > 0.85 * len(flowers)
    assert rows_of(c.flower_species_scoring(spark, small_base, saved)) == sorted(scored.items(), key=repr)


def test_scoring_leaves_the_saved_forest_as_it_is(spark, small_base, tmp_path):
    saved, unlabelled = str(tmp_path / "forest"), str(tmp_path)
    c.flower_forest_evaluation(spark, small_base, saved)
    c.read_table(spark, small_base, "flower_measurements").drop("species").write.parquet(f"{unlabelled}/flower_measurements.parquet")
    before = sorted(p.stat().st_mtime_ns for p in tmp_path.glob("forest/**/*"))
    assert rows_of(c.flower_species_scoring(spark, unlabelled, saved)) == rows_of(c.flower_species_scoring(spark, small_base, saved))
    assert before == sorted(p.stat().st_mtime_ns for p in tmp_path.glob("forest/**/*"))
