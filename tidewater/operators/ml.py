"""Classification building blocks on DataFrames: seeded split, standard
scaling, Gaussian naive Bayes, evaluation and encoders.

Features travel as one ``features ARRAY<DOUBLE>`` column beside a key and a
label.  Fitting is a grouped aggregation with map-side combine; the fitted
parameters are small (classes x features), so scoring turns them into
literal column expressions and runs as a plain projection inside
whole-stage code generation, with no join and no Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import literal_rows, reliable_checkpoint

MAX_MODEL_CELLS = 1_000_000  # classes x features collected to build scoring expressions
_BUCKET_HEX = 3             # hash hex digits per refinement pass (4,096 buckets)
_SMALL_BUCKET = 10_000      # a boundary bucket this small is ordered directly


def split_hash(key: Column, seed: int) -> Column:
    """Pseudo-random order of a row as a function of ``seed`` and its key only."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def _bucket_counts(df: DataFrame, prefix: Column) -> list[tuple[str, int]]:
    rows = df.groupBy(prefix.alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()
    return sorted((r["b"], r["n"]) for r in rows)


def _locate(counts: list[tuple[str, int]], k: int) -> tuple[str | None, int]:
    """Bucket holding the k-th smallest row (1-based) and the rank inside it."""
    seen = 0
    for bucket, n in counts:
        if seen + n >= k:
            return bucket, k - seen
        seen += n
    return None, 0


def assign_test_set(df: DataFrame, key: str, share: float, seed: int,
                    flag: str = "is_test") -> DataFrame:
    """Flag exactly ``ceil(share * n)`` rows as test rows.

    Rows are ordered by ``md5(seed:key)`` then key, and the smallest
    ``ceil(share * n)`` are the test set, so membership depends on the seed and
    the key alone.  The cut is found without sorting the table: counts per
    hash prefix (at most 4,096 small rows per pass) locate the bucket holding
    the boundary, each further pass refines that bucket by three more hex
    digits, and once it holds at most 10,000 rows those rows alone are ordered.
    A table of n rows needs about log_4096(n / 10,000) + 2 light passes.
    """
    h = split_hash(F.col(key), seed)
    hashed = df.select(F.col(key).alias("_k"), h.alias("_h"))
    width = _BUCKET_HEX
    counts = _bucket_counts(hashed, F.substring("_h", 1, width))
    n = sum(c for _, c in counts)
    k = math.ceil(share * n - 1e-12)
    if k <= 0:
        return df.withColumn(flag, F.lit(False))
    if k >= n:
        return df.withColumn(flag, F.lit(True))
    inner, rank = hashed, k
    while True:
        bucket, rank = _locate(counts, rank)
        inner = inner.filter(F.substring("_h", 1, width) == bucket)
        if dict(counts)[bucket] <= _SMALL_BUCKET or width >= 32:
            break
        width += _BUCKET_HEX
        counts = _bucket_counts(inner, F.substring("_h", 1, width))
    edge = inner.orderBy("_h", "_k").limit(rank).collect()[-1]
    th, tk = edge["_h"], edge["_k"]
    return df.withColumn(flag, (h < F.lit(th)) | ((h == F.lit(th)) & (F.col(key) <= F.lit(tk))))


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and population deviation (0 replaced by 1)."""
    means: tuple[float, ...]
    sds: tuple[float, ...]

    def rows(self) -> list[tuple[int, float, float]]:
        return [(i, m, s) for i, (m, s) in enumerate(zip(self.means, self.sds))]


def fit_scaler(df: DataFrame, dim: int, features: str = "features") -> Scaler:
    """Fit a scaler on ``df`` in one aggregation pass."""
    aggs = []
    for i in range(dim):
        x = F.col(features)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs).collect()[0]
    means = tuple(float(row[f"m{i}"]) for i in range(dim))
    sds = tuple(1.0 if not row[f"s{i}"] else float(row[f"s{i}"]) for i in range(dim))
    return Scaler(means, sds)


def scale(df: DataFrame, scaler: Scaler, features: str = "features", out: str = "features") -> DataFrame:
    """``z = (x - mean) / sd`` per feature."""
    cols = [(F.col(features)[i] - F.lit(m)) / F.lit(s)
            for i, (m, s) in enumerate(zip(scaler.means, scaler.sds))]
    return df.withColumn(out, F.array(*cols))


def unscale(df: DataFrame, scaler: Scaler, features: str = "features", out: str = "features") -> DataFrame:
    """``x = z * sd + mean`` per feature, undoing :func:`scale`."""
    cols = [F.col(features)[i] * F.lit(s) + F.lit(m)
            for i, (m, s) in enumerate(zip(scaler.means, scaler.sds))]
    return df.withColumn(out, F.array(*cols))


@dataclass(frozen=True)
class GaussianNB:
    """Class labels (sorted), priors, and per class and feature mean and variance."""
    labels: tuple
    priors: tuple[float, ...]
    means: tuple[tuple[float, ...], ...]
    variances: tuple[tuple[float, ...], ...]

    def rows(self, feature_names: list[str]):
        for c, label in enumerate(self.labels):
            for i, name in enumerate(feature_names):
                yield (label, name, self.priors[c], self.means[c][i], self.variances[c][i])


@dataclass(frozen=True)
class ClassStats:
    """Per (label, part) row counts and population mean and variance of each feature."""
    rows: tuple  # (label, part, n, means tuple, variances tuple)
    dim: int

    def part(self, part) -> list[tuple]:
        return sorted((r for r in self.rows if r[1] == part), key=lambda r: r[0])

    def labels(self) -> list:
        return sorted({r[0] for r in self.rows})


def class_stats(df: DataFrame, dim: int, label: str = "label", part: Column | None = None,
                features: str = "features") -> ClassStats:
    """One grouped aggregation: count, mean and population variance of every
    feature per label (and per ``part``, e.g. the test flag)."""
    keys = [F.col(label).alias("_label"), (part if part is not None else F.lit(False)).alias("_part")]
    if dim > WIDE_FEATURES:
        return _class_stats_vector(df, dim, keys, features)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i in range(dim):
        x = F.col(features)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}")]
    grouped = df.groupBy(*keys).agg(*aggs).collect()
    if len(grouped) * dim > MAX_MODEL_CELLS:
        raise ValueError("model too large to score as expressions")
    rows = tuple((r["_label"], r["_part"], r["_n"], tuple(float(r[f"m{i}"]) for i in range(dim)),
                  tuple(float(r[f"v{i}"]) for i in range(dim))) for r in grouped)
    return ClassStats(rows, dim)


WIDE_FEATURES = 8  # above this many features, summarise vectors instead of one aggregate per feature


def _class_stats_vector(df: DataFrame, dim: int, keys: list[Column], features: str) -> ClassStats:
    """Per-group count, mean and population variance with MLlib's vector summarizer:
    one aggregate per group however wide the vectors are."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    summary = Summarizer.metrics("count", "mean", "variance").summary(array_to_vector(F.col(features)))
    grouped = df.groupBy(*keys).agg(summary.alias("s")).select(
        "_label", "_part", F.col("s.count").alias("_n"), vector_to_array(F.col("s.mean")).alias("m"),
        vector_to_array(F.col("s.variance")).alias("v")).collect()
    if len(grouped) * dim > MAX_MODEL_CELLS:
        raise ValueError("model too large to score as expressions")
    rows = []
    for r in grouped:
        n = r["_n"]
        # the summarizer reports the sample variance; scale to the population variance
        rows.append((r["_label"], r["_part"], n, tuple(float(x) for x in r["m"]),
                     tuple(float(x) * (n - 1) / n for x in r["v"])))
    return ClassStats(tuple(rows), dim)


def pooled(groups: list[tuple], dim: int) -> tuple[int, list[float], list[float]]:
    """Row count, mean and population variance over the union of groups."""
    n = sum(g[2] for g in groups)
    means = [sum(g[2] * g[3][i] for g in groups) / n for i in range(dim)]
    variances = [max(0.0, sum(g[2] * (g[4][i] + (g[3][i] - means[i]) ** 2) for g in groups) / n)
                 for i in range(dim)]
    return n, means, variances


def scaler_from_stats(groups: list[tuple], dim: int) -> Scaler:
    _, means, variances = pooled(groups, dim)
    return Scaler(tuple(means), tuple(math.sqrt(v) if v > 0 else 1.0 for v in variances))


def nb_from_stats(groups: list[tuple], dim: int, scaler: Scaler | None = None,
                  smoothing: float = 1e-9) -> GaussianNB:
    """Gaussian naive Bayes from per-class statistics, optionally in scaled units
    (``(x - mean) / sd`` maps a class mean and variance exactly)."""
    n, _, variances = pooled(groups, dim)
    mu = scaler.means if scaler else (0.0,) * dim
    sd = scaler.sds if scaler else (1.0,) * dim
    eps = smoothing * max(v / (s * s) for v, s in zip(variances, sd))
    return GaussianNB(
        labels=tuple(g[0] for g in groups),
        priors=tuple(g[2] / n for g in groups),
        means=tuple(tuple((g[3][i] - mu[i]) / sd[i] for i in range(dim)) for g in groups),
        variances=tuple(tuple(g[4][i] / (sd[i] * sd[i]) + eps for i in range(dim)) for g in groups))


def fit_gaussian_nb(df: DataFrame, dim: int, label: str = "label", features: str = "features",
                    smoothing: float = 1e-9) -> GaussianNB:
    """Priors ``n_c / n``; per class population mean and variance of each
    feature plus ``smoothing`` times the largest whole-set feature variance,
    all from one grouped aggregation."""
    stats = class_stats(df, dim, label, features=features)
    return nb_from_stats(stats.part(False), dim, smoothing=smoothing)


def save_nb(spark: SparkSession, scaler: Scaler, model: GaussianNB, path: str) -> None:
    """Store a fitted scaler and model as one small table, replacing what is there."""
    rows = [(None, None, scaler.means, scaler.sds), *zip(model.labels, model.priors, model.means, model.variances)]
    literal_rows(spark, [(label, prior, list(means), list(spreads)) for label, prior, means, spreads in rows],
                 "label int, prior double, means array<double>, spreads array<double>").coalesce(1).write.mode("overwrite").parquet(path)


def load_nb(spark: SparkSession, path: str) -> tuple[Scaler, GaussianNB]:
    """The scaler and model stored by :func:`save_nb`."""
    scaler, *classes = spark.read.parquet(path).orderBy(F.col("prior").isNotNull(), "label").collect()
    return Scaler(tuple(scaler["means"]), tuple(scaler["spreads"])), GaussianNB(
        tuple(c["label"] for c in classes), tuple(c["prior"] for c in classes),
        tuple(tuple(c["means"]) for c in classes), tuple(tuple(c["spreads"]) for c in classes))


def nb_scores(model: GaussianNB, features: str = "features") -> list[Column]:
    """Joint log-likelihood of each class as a column expression."""
    scores = []
    for c in range(len(model.labels)):
        const = math.log(model.priors[c]) - 0.5 * sum(
            math.log(2.0 * math.pi * v) for v in model.variances[c])
        quad = None
        for i, (m, v) in enumerate(zip(model.means[c], model.variances[c])):
            d = F.col(features)[i] - F.lit(m)
            term = d * d / F.lit(v)
            quad = term if quad is None else quad + term
        scores.append(F.lit(const) - F.lit(0.5) * quad)
    return scores


EXPRESSION_TERMS = 64  # above this many classes x features terms, fold over arrays instead


def predict_nb(df: DataFrame, model: GaussianNB, features: str = "features",
               out: str = "predicted_label") -> DataFrame:
    """Most likely class per row; an exact tie goes to the smaller label.

    Small models become literal column expressions (whole-stage codegen);
    wide ones (many classes x features) would overflow the generated method,
    so they are scored by folding over the feature array instead.
    """
    if len(model.labels) * len(model.means[0]) > EXPRESSION_TERMS:
        return _predict_nb_arrays(df, model, features, out)
    best = F.greatest(*[F.struct(s.alias("s"), F.lit(-c).alias("o"))
                        for c, s in enumerate(nb_scores(model, features))]) \
        if len(model.labels) > 1 else F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("o"))
    labels = F.array(*[F.lit(x) for x in model.labels])
    return df.withColumn(out, labels[-best["o"]])


def _predict_nb_arrays(df: DataFrame, model: GaussianNB, features: str, out: str) -> DataFrame:
    """Wide-model scoring inside the JVM: per class, the squared standardised
    distance is folded over the feature array with higher-order functions
    against literal arrays of that class's means and variances."""
    f = F.col(features)
    scored = []
    for c in range(len(model.labels)):
        const = math.log(model.priors[c]) - 0.5 * sum(math.log(2.0 * math.pi * v) for v in model.variances[c])
        means = F.array(*[F.lit(float(m)) for m in model.means[c]])
        variances = F.array(*[F.lit(float(v)) for v in model.variances[c]])
        sq = F.zip_with(f, means, lambda x, m: (x - m) * (x - m))
        quad = F.aggregate(F.zip_with(sq, variances, lambda a, v: a / v), F.lit(0.0), lambda acc, t: acc + t)
        scored.append(F.struct((F.lit(const) - F.lit(0.5) * quad).alias("s"), F.lit(-c).alias("o")))
    best = F.greatest(*scored) if len(scored) > 1 else scored[0]
    labels = F.array(*[F.lit(x) for x in model.labels])
    return df.withColumn(out, labels[-best["o"]])


def confusion_counts(pred: DataFrame, classes: list | None = None, true: str = "true_label",
                     predicted: str = "predicted_label") -> DataFrame:
    """Counts for every (true, predicted) pair of ``classes``, zeros included.

    ``classes`` is the small, already collected class list, by default every
    class that occurs; the pairs come from it and the counts from one grouped
    aggregation.
    """
    spark = pred.sparkSession
    counts = pred.groupBy(true, predicted).agg(F.count(F.lit(1)).alias("n"))
    if classes is None:
        counts = reliable_checkpoint(counts)  # one row per pair that occurs, so rows are scored once
        classes = [label for row in counts.select(true, predicted).collect() for label in row]
    ordered = sorted(set(classes))
    pair_type = pred.schema[true].dataType.simpleString()
    classes_lit = F.array(*[F.lit(c).cast(pair_type) for c in ordered])
    pairs = spark.range(1).select(F.explode(classes_lit).alias(true)) \
        .select(true, F.explode(classes_lit).alias(predicted))
    return (pairs.join(F.broadcast(counts), [true, predicted], "left")
            .select(true, predicted, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def accuracy(pred: DataFrame, true: str = "true_label", predicted: str = "predicted_label") -> DataFrame:
    """Rows, correct rows and their share."""
    hit = (F.col(true) == F.col(predicted)).cast("long")
    return pred.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(hit), F.lit(0)).alias("correct")) \
        .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("n")))


def label_codes(df: DataFrame, column: str, out: str) -> DataFrame:
    """Integer codes 0, 1, ... for the distinct non-null values of ``column`` in
    code-point order; NULL stays NULL.

    The dictionary is built distributed (distinct, then numbered) and joined
    back; adaptive execution broadcasts it when it is small.
    """
    from tidewater.operators.ordering import number_rows
    values = df.select(F.col(column).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    codes = number_rows(values, [F.col("_v").asc()], "_code")
    return (df.join(codes, df[column].eqNullSafe(codes["_v"]), "left")
            .withColumn(out, F.col("_code").cast("int")).drop("_v", "_code"))


MAX_ONE_HOT = 1000


def one_hot(df: DataFrame, column: str, prefix: str | None = None) -> tuple[DataFrame, list[str]]:
    """One 0/1 column per distinct non-null value (code-point order), none dropped."""
    values = sorted(r[0] for r in df.select(column).filter(F.col(column).isNotNull())
                    .distinct().limit(MAX_ONE_HOT + 1).collect())
    if len(values) > MAX_ONE_HOT:
        raise ValueError(f"{column} has more than {MAX_ONE_HOT} categories")
    prefix = f"{column}_" if prefix is None else prefix
    names = [f"{prefix}{v}" for v in values]
    cols = {n: F.coalesce((F.col(column) == F.lit(v)).cast("int"), F.lit(0))
            for n, v in zip(names, values)}
    return df.withColumns(cols), names
