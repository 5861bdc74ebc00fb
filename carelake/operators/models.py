"""Model fitting, scoring and feature selection on example tables.

An example table has ``corr_id``, ``features`` (array<double> in a fixed
feature order) and ``label``. Standard learners are MLlib estimators; regression
forests and boosted trees come from :mod:`carelake.operators.trees`.
Boosted stumps and permutation importance have no MLlib
counterpart and are composed from DataFrame operations: every pass over the
rows is an executor-side aggregate, and only small fitted parameters (split
thresholds, per-feature totals, importances) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (LinearSVC, LogisticRegression, MultilayerPerceptronClassifier,
                                       RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from carelake.operators.blocks import add_up, matrix, pack
from carelake.operators.ranking import running_totals, shuffle_key
from carelake.operators.trees import fit_bagged_trees, fit_boosted_trees
from carelake.session import cut_lineage
from carelake.sources.store import new_run_id, table_location


def with_vector(df: DataFrame, col: str = "features") -> DataFrame:
    ready = isinstance(df.schema[col].dataType, VectorUDT)
    return df.withColumn("_vec", F.col(col) if ready else array_to_vector(F.col(col)))


def sparse_vectors(df: DataFrame, size: int) -> DataFrame:
    """``df`` with ``features`` as vectors of ``size`` features instead of arrays of (place, value); 0 elsewhere."""
    names = df.columns
    schema = StructType([StructField(f.name, VectorUDT()) if f.name == "features" else f for f in df.schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = batch.column("features"), batch.num_rows
            found, offsets = pairs.flatten(), pa.array(np.append(0, np.cumsum(pairs.value_lengths())), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, found.field(c)) for c in ("place", "value")]
            vectors = pa.StructArray.from_arrays([pa.array(np.zeros(n), pa.int8()), pa.array(np.full(n, size), pa.int32()), *lists],
                                                 ["type", "size", "indices", "values"])
            yield pa.RecordBatch.from_arrays([vectors if c == "features" else batch.column(c) for c in names], names)

    return df.withColumn("features", F.array_sort("features")).mapInArrow(run, schema)


def _label_double(df: DataFrame, label: str = "label") -> DataFrame:
    return df.withColumn("_y", F.col(label).cast("double"))


def _arrays(df: DataFrame, y: Column) -> DataFrame:
    return with_vector(df).select(vector_to_array("_vec").alias("features"), y.cast("double").alias("y"))


def fit_forest(train: DataFrame, num_trees: int = 100, subsample: float = 0.8, seed: int = 42, max_depth: int = 8):
    """Gini random forest on row samples."""
    est = RandomForestClassifier(featuresCol="_vec", labelCol="_y", numTrees=num_trees, subsamplingRate=subsample,
                                 impurity="gini", seed=seed, maxDepth=max_depth)
    return est.fit(_label_double(with_vector(train)))


def fit_logistic(train: DataFrame, max_iter: int = 4000):
    """L2 logistic regression with penalty 1/n on unstandardised features."""
    n = train.count()
    est = LogisticRegression(featuresCol="_vec", labelCol="_y", maxIter=max_iter, regParam=1.0 / max(n, 1),
                             elasticNetParam=0.0, standardization=False)
    return est.fit(_label_double(with_vector(train)))


def fit_boosted(train: DataFrame, rounds: int = 512, depth: int = 3, step: float = 0.1):
    """Gradient-boosted trees."""
    return fit_boosted_trees(_arrays(train, 2 * F.col("label") - 1), rounds, depth, step, classes=True)


def fit_linear_svm(train: DataFrame, reg: float = 1e-4, max_iter: int = 200):
    """Linear hinge-loss classifier with an L2 penalty."""
    est = LinearSVC(featuresCol="_vec", labelCol="_y", regParam=reg, maxIter=max_iter)
    return est.fit(_label_double(with_vector(train)))


def fit_mlp(train: DataFrame, hidden: list[int] | None = None, max_iter: int = 200, seed: int = 42):
    """Feed-forward network: sigmoid hidden layers, two-way softmax output.

    The default hidden layer is as wide as the input.
    """
    d = len(train.select("features").first()[0])
    layers = [d, *(hidden or [d]), 2]
    est = MultilayerPerceptronClassifier(featuresCol="_vec", labelCol="_y", layers=layers, maxIter=max_iter,
                                         seed=seed)
    return est.fit(_label_double(with_vector(train)))


def score(model, df: DataFrame, kind: str = "probability", keep: list[str] | None = None) -> DataFrame:
    """Apply a fitted model: ``score`` is P(class 1), or the margin for 'raw'."""
    keep = keep or ["corr_id", "label"]
    out = model.transform(with_vector(df))
    col = "rawPrediction" if kind == "raw" else "probability"
    arr = vector_to_array(F.col(col))
    return out.select(*keep, arr.alias("probs"), arr[1].alias("score"))


def fit_regressor(train: DataFrame, kind: str = "forest", trees: int = 1024, rounds: int = 1024, seed: int = 42,
                  max_depth: int = 8, label: str = "target"):
    """Forest, single tree, L2 linear or boosted regression."""
    data = with_vector(train).withColumn("_y", F.col(label).cast("double"))
    rows = _arrays(train, F.col(label))
    if kind == "forest":
        return fit_bagged_trees(rows, trees, max_depth, seed)
    if kind == "boosted":
        return fit_boosted_trees(rows, rounds, depth=5, step=0.1)
    if kind == "tree":
        est = DecisionTreeRegressor(featuresCol="_vec", labelCol="_y", maxDepth=max_depth, seed=seed)
    elif kind == "linear":
        est = LinearRegression(featuresCol="_vec", labelCol="_y", regParam=1.0 / max(train.count(), 1),
                               elasticNetParam=0.0)
    else:
        raise ValueError(kind)
    return est.fit(data)


def predict(model, df: DataFrame, keep: list[str]) -> DataFrame:
    return model.transform(with_vector(df)).select(*keep, F.col("prediction"))


# Boosted decision stumps ---------------------------------------------------


def _candidate_thresholds(train: DataFrame, d: int, max_bins: int) -> list[list[float]]:
    """Per feature, up to ``max_bins`` distinct quantile split points."""
    cols = [F.col("features")[i].alias(f"_f{i}") for i in range(d)]
    wide = train.select(*cols)
    probs = [(k + 1) / (max_bins + 1) for k in range(max_bins)]
    qs = wide.approxQuantile([f"_f{i}" for i in range(d)], probs, 0.001)
    return [sorted(set(q)) for q in qs]


def fit_adaboost(train: DataFrame, rounds: int = 512, max_bins: int = 32) -> list[tuple]:
    """Boosted one-split trees (discrete AdaBoost, SAMME with two classes).

    Each round reweights rows misclassified so far and picks the stump with
    the smallest weighted error. One round is one pass that adds up weighted
    class totals per (feature, threshold bin); the driver scans that small
    table for the best split. A stump reads one feature, so the log weight of
    a row is a sum with one term per feature, looked up by its bin and label:
    later rounds cost no more than early ones, and no weights are stored.
    Returns the stumps (feature, threshold, left class, right class, alpha).
    """
    d = len(train.select("features").first()[0])
    thresholds = _candidate_thresholds(train, d, max_bins)
    # A row's code for a feature: how many thresholds are below the value, and a step further for label 1.
    step = max(map(len, thresholds)) + 1
    code = np.min_scalar_type(2 * step)

    def codes(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        x, positive = matrix(batch.column("features")), batch.column("label").to_numpy(zero_copy_only=False) == 1
        return {"codes": np.stack([np.searchsorted(t, x[:, i]) + step * positive for i, t in enumerate(thresholds)]).astype(code)}

    def totals(log_weight: np.ndarray, log_norm: float) -> Callable[[dict[str, np.ndarray]], np.ndarray]:
        def run(block: dict[str, np.ndarray]) -> np.ndarray:
            rows = block["codes"].reshape(d, -1).astype(np.int64)
            w = np.exp(sum(log_weight[i][rows[i]] for i in range(d)) - log_norm)
            return np.concatenate([np.bincount(r, w, 2 * step) for r in rows])
        return run

    data = pack(train.select("features", F.col("label").cast("int").alias("label")), codes, ["codes"])
    stumps: list[tuple] = []
    log_weight, log_norm = np.zeros((d, 2 * step)), 0.0
    for _ in range(rounds):
        sums = add_up(data, totals(log_weight.copy(), log_norm), {"codes": code})
        best = None
        total = None
        for f, (wn, wp) in enumerate(np.reshape(sums, (d, 2, step))):
            total = wp.sum() + wn.sum()
            k = len(thresholds[f])
            lp, ln = np.cumsum(wp)[:k], np.cumsum(wn)[:k]
            rp, rn = wp.sum() - lp, wn.sum() - ln
            err = np.minimum(lp, ln) + np.minimum(rp, rn)
            if len(err) == 0:
                continue
            k = int(np.argmin(err))
            if best is None or err[k] < best[0] - 1e-12:
                best = (err[k], f, k, int(lp[k] > ln[k]), int(rp[k] > rn[k]))
        if best is None or not total:
            break
        e = min(max(best[0] / total, 1e-10), 1 - 1e-10)
        alpha = math.log((1 - e) / e)
        log_norm += math.log(total)
        _, f, k, left, right = best
        stumps.append((f, thresholds[f][k], left, right, alpha))
        said = np.where(np.arange(step) <= k, left, right)
        log_weight[f] += alpha * np.concatenate([said != 0, said != 1])
        if e >= 0.5:
            break
    data.unpersist()
    return stumps


def adaboost_score(stumps: list[tuple], df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Weighted share of stump votes for class 1, in [0, 1]."""
    keep = keep or ["corr_id", "label"]
    total = sum(a for *_, a in stumps) or 1.0
    # One array of stumps, so that the expression doesn't get deeper with each of them.
    table = F.array(*[F.struct(F.lit(f).alias("f"), F.lit(float(thr)).alias("thr"), F.lit(float(alpha * left)).alias("low"),
                               F.lit(float(alpha * right)).alias("high")) for f, thr, left, right, alpha in stumps])
    votes = F.aggregate(table, F.lit(0.0), lambda s, x: s + F.when(F.get("features", x["f"]) <= x["thr"], x["low"]).otherwise(x["high"])
                        ) if stumps else F.lit(0.0)
    return df.select(*keep, (votes / F.lit(total)).alias("score"))


# Importances and selection ---------------------------------------------------


def impurity_importance(model, features: list[str]) -> DataFrame:
    """The forest's own importances (summing to 1), ranked; ties by name."""
    spark = SparkSession.getActiveSession()
    imp = model.featureImportances.toArray().tolist()
    df = spark.createDataFrame([(f, float(v)) for f, v in zip(features, imp)], "feature string, importance double")
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return df.withColumn("rank", F.row_number().over(w))


class ForestVotes:
    """Nodes of a fitted two-class forest as arrays, to score many changed rows at once."""

    def __init__(self, model):
        spark = SparkSession.getActiveSession()
        path = f"{table_location(spark, 'forests')}/{new_run_id()}"
        model.write().save(path)
        node = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").toPandas().sort_values(["treeID", "id"])
        size = node.groupby("treeID").size().to_numpy()
        self.roots = np.cumsum(size) - size
        base, own = np.repeat(self.roots, size), np.arange(len(node))
        leaf = node["leftChild"].to_numpy() < 0
        self.used = np.flatnonzero(model.featureImportances.toArray())
        feature = np.array([x["featureIndex"] for x in node["split"]])
        # A split without gain can be on a feature of importance 0.
        self.used = np.union1d(self.used, feature[~leaf]).astype(int)
        self.feature = np.where(leaf, 0, np.searchsorted(self.used, feature))
        self.threshold = np.array([0.0 if end else x["leftCategoriesOrThreshold"][0] for x, end in zip(node["split"], leaf, strict=True)])
        self.left, self.right = (np.where(leaf, own, base + node[c].to_numpy()) for c in ("leftChild", "rightChild"))
        stats = np.array([list(x) for x in node["impurityStats"]])
        self.votes = (stats / stats.sum(1, keepdims=True)) @ [-1.0, 1.0]
        self.leaf = leaf
        # Only the thresholds below a value count, so their number stands for it: 1 byte a feature as a rule.
        steps = [np.unique(self.threshold[(self.feature == j) & ~leaf]) for j in range(len(self.used))]
        self.steps, self.code = steps, np.min_scalar_type(max(map(len, steps), default=0))
        self.values = np.full((len(steps), max(map(len, steps), default=0) + 1), np.inf)
        for row, t in zip(self.values, steps, strict=True):
            row[:len(t)] = t
        self.place = np.full(model.numFeatures, -1)
        self.place[self.used] = np.arange(len(self.used))

    def encode(self, features: pa.ListArray) -> list[bytes]:
        """Codes of the used features of each row, from arrays of (place, value); absent values are 0."""
        found, rows = features.flatten(), features.value_parent_indices().to_numpy()
        place = self.place[found.field("place").to_numpy()]
        used = place >= 0
        values = np.zeros((len(self.used), len(features)))
        values[place[used], rows[used]] = found.field("value").fill_null(0.0).to_numpy()[used]
        codes = np.empty((len(features), len(self.used)), self.code)
        for j, (t, x) in enumerate(zip(self.steps, values, strict=True)):
            codes[:, j] = np.searchsorted(t, x)
        return [row.tobytes() for row in codes]

    def decode(self, codes: pa.BinaryArray) -> np.ndarray:
        """Values that the forest's splits treat as those encoded."""
        rows = np.frombuffer(b"".join(codes.to_pylist()), self.code).reshape(len(codes), -1)
        return self.values[np.arange(len(self.used)), rows]

    def swaps(self, rows: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Class of each row, and ``row, place, class`` where the class may differ with the ``other`` row's value at that place.

        Changing a value moves a row in a tree only if a split on the row's path tells the two values apart.
        So only these trees are walked again, from that split on.
        """
        at = np.tile(self.roots, len(rows))
        row, places = np.repeat(np.arange(len(rows)), len(self.roots)), len(self.used)
        passed: list[tuple[np.ndarray, np.ndarray]] = []
        found = []
        while not self.leaf[at].all():
            feature, threshold = self.feature[at], self.threshold[at]
            low, turns = rows[row, feature] <= threshold, other[row, feature] <= threshold
            apart = (low != turns) & ~self.leaf[at]
            tree = np.flatnonzero(apart)
            for before, place in passed:
                tree = tree[~(before[tree] & (place[tree] == feature[tree]))]
            found.append((tree, feature[tree], np.where(turns[tree], self.left[at[tree]], self.right[at[tree]])))
            passed.append((apart, feature))
            at = np.where(low, self.left[at], self.right[at])
        votes = self.votes[at].reshape(len(rows), -1).sum(1)
        if not found:
            return (votes > 1e-12).astype(int), *np.zeros((3, 0), int)
        tree, place, node = map(np.concatenate, zip(*found, strict=True))
        going = np.flatnonzero(~self.leaf[node])
        while len(going):
            now, i = node[going], row[tree[going]]
            feature = self.feature[now]
            x = np.where(feature == place[going], other[i, feature], rows[i, feature])
            node[going] = np.where(x <= self.threshold[now], self.left[now], self.right[now])
            going = going[~self.leaf[node[going]]]
        change = np.bincount(row[tree] * places + place, self.votes[node] - self.votes[at[tree]], len(rows) * places)
        where = np.flatnonzero(change)
        i, j = where // places, where % places
        return (votes > 1e-12).astype(int), i, j, (votes[i] + change[where] > 1e-12).astype(int)


def permutation_importance(model, examples: DataFrame, features: list[str], repeats: int = 10,
                           seed: int = 42) -> DataFrame:
    """Fall in accuracy when one feature column is shuffled, per repeat.

    For each repeat every row receives a donor row: the row at the same
    position of a seeded shuffle. A row is scored again only in trees where a split
    on its path tells its value from the donor's; nothing else can change a prediction. ``features`` of the examples is an array of all values, or one of (place, value)
    for those that aren't 0. Returns (feature, repeat, importance, mean_importance).
    """
    spark = examples.sparkSession
    forest = ForestVotes(model)
    shared = spark.sparkContext.broadcast(forest)
    pairs = F.col("features")
    if "struct" not in examples.schema["features"].dataType.simpleString():
        pairs = F.transform(pairs, lambda x, i: F.struct(i.alias("place"), x.alias("value")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000)
                codes = pa.array(shared.value.encode(part.column("features")), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("corr_id"), part.column("label"), codes], ["corr_id", "label", "own"])

    # Every row travels once for each repeat, so it is packed before.
    base = examples.select("corr_id", F.col("label").cast("int").alias("label"), pairs.alias("features")).mapInArrow(
        encode, f"corr_id {examples.schema['corr_id'].dataType.simpleString()}, label int, own binary")
    by_id = cut_lineage(running_totals(base, ["corr_id"]))
    n = by_id.count()
    each = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("repeat")
    order = shuffle_key(F.concat_ws(":", F.col("repeat").cast("string"), F.col("corr_id").cast("string")), seed)
    donors = running_totals(by_id.select(each, F.col("position").alias("donor"), "corr_id").withColumn("_h", order),
                            ["_h", "corr_id"], group_cols=["repeat"]).select("repeat", "position", "donor")
    given = by_id.select(F.col("position").alias("donor"), F.col("own").alias("given"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = shared.value

        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows, other = forest.decode(part.column("own")), forest.decode(part.column("given"))
                label, repeat = (part.column(c).to_numpy() for c in ("label", "repeat"))
                said, i, j, after = forest.swaps(rows, other)
                lost = np.zeros((repeats, len(forest.used)), np.int64)
                np.add.at(lost, (repeat[i], j), (said == label)[i].astype(int) - (after == label[i]))
                which, j = np.nonzero(lost)
                yield pa.RecordBatch.from_arrays([pa.array(which, pa.int32()), pa.array(forest.used[j], pa.int32()), pa.array(lost[which, j])],
                                                 ["repeat", "j", "lost"])

    # Packed rows are small for the work that they need, so their partitions aren't left to be joined by size.
    parts = max(spark.sparkContext.defaultParallelism * 4, int(spark.conf.get("spark.sql.shuffle.partitions")))
    lost = (by_id.join(donors, "position").join(given, "donor").select("repeat", "label", "own", "given").repartition(parts)
            .mapInArrow(score, "repeat int, j int, lost long").groupBy("repeat", "j").agg(F.sum("lost").alias("lost")))
    names = spark.createDataFrame(list(enumerate(features)), "j int, feature string").select("j", "feature", each)
    out = names.join(lost, ["repeat", "j"], "left").select(
        "feature", "repeat", F.try_divide(F.coalesce("lost", F.lit(0)), F.lit(n)).alias("importance"))
    return out.withColumn("mean_importance", F.avg("importance").over(Window.partitionBy("feature")))


def select_features(importance: DataFrame, k: int = 100, always: str = "hospital_id") -> DataFrame:
    """The k features with the highest mean importance (ties by name), plus
    ``always`` with a NULL rank."""
    means = importance.groupBy("feature").agg(F.avg("importance").alias("_m"))
    w = Window.orderBy(F.desc("_m"), F.asc("feature"))
    ranked = means.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select("feature", "rank")
    spark = importance.sparkSession
    extra = spark.createDataFrame([(always, None)], "feature string, rank int")
    return ranked.select("feature", F.col("rank").cast("int")).unionByName(extra)


# Projection ------------------------------------------------------------------


def project_2d(df: DataFrame, features: list[str], key: str = "corr_id", carry: list[str] | None = None) -> DataFrame:
    """First two principal components of mean-centred features.

    The covariance matrix is one aggregate (features x features values); its
    eigenvectors are found on the driver and each axis is signed so that its
    largest-magnitude loading is positive.
    """
    d = len(features)
    aggs = [F.avg(c).alias(f"_m{i}") for i, c in enumerate(features)]
    aggs += [F.covar_samp(features[i], features[j]).alias(f"_c{i}_{j}") for i in range(d) for j in range(i, d)]
    row = df.agg(*aggs).first()
    means = np.array([row[f"_m{i}"] for i in range(d)])
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"_c{i}_{j}"] or 0.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:2]
    axes = []
    for k in order:
        v = vecs[:, k]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        axes.append(v)

    def proj(v):
        return sum(F.lit(float(v[i])) * (F.col(c) - F.lit(float(means[i]))) for i, c in enumerate(features))

    return df.select(key, proj(axes[0]).alias("x"), proj(axes[1]).alias("y"), *(carry or []))
