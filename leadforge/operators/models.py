"""Propensity models on MLlib: boosted trees, leaf encoding, a logistic model
stacked on the leaves, a perceptron classifier and Platt calibration.

Training data are small (labelled accounts) but scoring covers every
candidate, so fitted models are applied as narrow maps over the candidate
table.  Model selection is a seeded random search with stratified folds;
fits of different draws run concurrently on the same cached training set.
"""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .prep import auc_rank_sum

SEED = 1000


def stable_layout(df: DataFrame, key: str = "id", rows_per_partition: int = 250_000) -> DataFrame:
    """Training rows hash-partitioned and sorted on ``key``, one partition per
    ``rows_per_partition`` rows, and cached.

    Row sampling inside tree fitting is seeded per partition, so a fixed
    layout makes fits reproducible; small training sets also avoid paying
    per-task overhead on many near-empty partitions.
    """
    n = df.count()
    parts = max(1, -(-n // rows_per_partition))
    return df.repartition(parts, key).sortWithinPartitions(key).cache()


def assemble(df: DataFrame, features, out: str = "features") -> DataFrame:
    """Features as one dense vector column."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def positive_probability(df: DataFrame, col: str = "probability", out: str = "probability") -> DataFrame:
    """Replace a probability vector by P(label = 1)."""
    return df.withColumn(out, vector_to_array(F.col(col))[1])


def fit_gbt(train: DataFrame, features, label: str = "label", weight: str | None = "tree_weight",
            max_iter: int = 10, max_depth: int = 4, step_size: float = 0.1,
            subsampling_rate: float = 1.0, min_instances: int = 1, min_info_gain: float = 0.0,
            feature_subset: str = "all", seed: int = SEED) -> PipelineModel:
    """Boosted trees with logistic loss on assembled ``features``."""
    gbt = GBTClassifier(featuresCol="features", labelCol="_label", maxIter=max_iter,
                        maxDepth=max_depth, stepSize=step_size, subsamplingRate=subsampling_rate,
                        minInstancesPerNode=min_instances, minInfoGain=min_info_gain,
                        featureSubsetStrategy=feature_subset, seed=seed, leafCol="leaves")
    if weight:
        gbt.setWeightCol(weight)
    data = train.withColumn("_label", F.col(label).cast("double"))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), gbt])
    return pipe.fit(data)


def score(model: PipelineModel, df: DataFrame, keep=("id",)) -> DataFrame:
    """``keep`` columns and P(label = 1) as ``probability``."""
    out = model.transform(df)
    return positive_probability(out).select(*keep, "probability")


def tree_model(model: PipelineModel):
    """The fitted tree ensemble inside a boosted-tree pipeline."""
    return model.stages[-1]


def feature_importances(spark: SparkSession, model: PipelineModel, names) -> DataFrame:
    """Importance per feature (> 0 only), ranked ascending, ties by name."""
    imp = tree_model(model).featureImportances.toArray().tolist()
    rows = sorted([(n, float(v)) for n, v in zip(names, imp) if v > 0], key=lambda r: (r[1], r[0]))
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(rows)],
                                 "feature STRING, importance DOUBLE, rank INT")


def staged_losses(model: PipelineModel, df: DataFrame, positive_weight: float, label: str = "label") -> list[float]:
    """Weighted mean logistic loss of the first 1, 2, ... trees, in one pass per class.

    Positives weigh ``positive_weight``, negatives 1.  MLlib's loss is twice
    the negative log-probability.
    """
    *first, trees = model.stages
    data = PipelineModel(first).transform(df.withColumns({"_label": F.col(label).cast("double"), "tree_weight": F.lit(1.0)}))
    total, losses = 0.0, [0.0] * trees.getNumTrees
    for value, weight in ((1.0, positive_weight), (0.0, 1.0)):
        rows = data.where(F.col("_label") == value)
        n = rows.count() * weight
        if n:
            total += n
            losses = [a + n * b / 2 for a, b in zip(losses, trees.evaluateEachIteration(rows))]
    return [x / total for x in losses]


def leaf_encoder(model: PipelineModel, features, out: str = "stacked_features"):
    """Function mapping rows to one-hot leaf memberships (one block per tree)
    followed by the raw features, as a sparse vector column ``out``."""
    trees = tree_model(model)
    n_trees = trees.getNumTrees
    widths = [int((t.numNodes + 1) // 2) for t in trees.trees]
    leaf_cols = [f"_leaf{i}" for i in range(n_trees)]
    hot_cols = [f"_hot{i}" for i in range(n_trees)]

    def encode(df: DataFrame) -> DataFrame:
        leaves = model.transform(df).drop("features", "rawPrediction", "probability", "prediction")
        leaves = leaves.withColumns({c: vector_to_array(F.col("leaves"))[i] for i, c in enumerate(leaf_cols)})
        ohe = OneHotEncoder(inputCols=leaf_cols, outputCols=hot_cols, dropLast=False,
                            handleInvalid="error")
        fitted = ohe.fit(leaves.sparkSession.createDataFrame(
            [tuple(float(w - 1) for w in widths)], ", ".join(f"{c} DOUBLE" for c in leaf_cols)))
        hot = fitted.transform(leaves)
        asm = VectorAssembler(inputCols=hot_cols + list(features), outputCol=out, handleInvalid="keep")
        return asm.transform(hot).drop("leaves", *leaf_cols, *hot_cols)
    return encode


def fit_stacked_encoded(encoded: DataFrame, label: str = "label",
                        weight: str | None = "balanced_weight", reg_param: float = 0.0,
                        elastic_net: float = 0.0, max_iter: int = 100):
    """Logistic model on rows that already carry ``stacked_features``.

    Inputs are standardised inside the fit (raw features sit next to 0/1 leaf
    indicators on very different scales); coefficients are returned on the
    original scale.
    """
    lr = LogisticRegression(featuresCol="stacked_features", labelCol="_label", regParam=reg_param,
                            elasticNetParam=elastic_net, maxIter=max_iter, standardization=True)
    if weight:
        lr.setWeightCol(weight)
    return lr.fit(encoded.withColumn("_label", F.col(label).cast("double")))


def fit_stacked(train: DataFrame, encode, label: str = "label", weight: str | None = "balanced_weight",
                reg_param: float = 0.0, elastic_net: float = 0.0, max_iter: int = 100):
    """Logistic model on the leaf encoding of ``train``."""
    return fit_stacked_encoded(encode(train), label, weight, reg_param, elastic_net, max_iter)


def score_stacked(lr_model, encode, df: DataFrame, keep=("id",)) -> DataFrame:
    """``keep`` columns and the stacked model's P(label = 1)."""
    out = lr_model.transform(encode(df))
    return positive_probability(out).select(*keep, "probability")


def quality(df: DataFrame, prob: str = "probability", label: str = "label") -> dict:
    """Accuracy at 0.5, ROC AUC (ties one half) and balanced accuracy."""
    pred = (F.col(prob) > 0.5).cast("int")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(pred == F.col(label)).alias("hit"),
                 F.count_if((pred == 1) & (F.col(label) == 1)).alias("tp"),
                 F.count_if((pred == 0) & (F.col(label) == 0)).alias("tn"),
                 F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("q")).first()
    n = row["n"]
    bal = None
    if row["p"] and row["q"]:
        bal = (row["tp"] / row["p"] + row["tn"] / row["q"]) / 2.0
    return {"rows": n, "accuracy": row["hit"] / n if n else None,
            "auc": auc_rank_sum(df, prob, label), "balanced_accuracy": bal}


# Search spaces: value grids of the tree and logistic settings.
TREE_SPACE = {
    "max_iter": list(range(10, 47, 4)),
    "max_depth": list(range(2, 7)),
    "step_size": [round(0.05 * i, 2) for i in range(1, 21)],
    "subsampling_rate": [round(0.72 + 0.02 * i, 2) for i in range(10)],
    "min_instances": [1, 2, 3, 4],
}
LOGISTIC_SPACE = {
    "penalty": ["l1", "l2"],
    "C": [round(0.1 * i, 1) for i in range(1, 61)],
    "max_iter": list(range(50, 1001, 50)),
}


def draw_params(space: dict, n: int, seed: int) -> list[dict]:
    """``n`` seeded random draws from a grid space."""
    rng = random.Random(seed)
    return [{k: rng.choice(v) for k, v in space.items()} for _ in range(n)]


def logistic_args(params: dict, n_rows: int) -> dict:
    """Map (penalty, C, max_iter) onto MLlib: ``regParam = 1 / (C n)``."""
    return {"reg_param": 1.0 / (params["C"] * max(n_rows, 1)),
            "elastic_net": 1.0 if params["penalty"] == "l1" else 0.0,
            "max_iter": int(params["max_iter"])}


def cross_validate(folded: DataFrame, fit_and_score, params: list[dict], k: int = 5,
                   label: str = "label", parallelism: int = 1) -> list[dict]:
    """Mean fold accuracy and AUC per parameter draw.

    ``fit_and_score(fold, test, params)`` returns the fold's test rows with
    ``probability`` and ``label``.  Up to ``parallelism`` (draw, fold) fits
    run at once: the jobs of one fit follow each other, and on small training
    sets each has a single task.
    """
    def one(task):
        i, f = task
        scored = fit_and_score(f, folded.filter(F.col("fold") == f), params[i])
        return i, quality(scored, "probability", label)

    tasks = [(i, f) for i in range(len(params)) for f in range(k)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        done = list(pool.map(one, tasks))
    out = []
    for i, p in enumerate(params):
        qs = [q for j, q in done if j == i]
        accs = [q["accuracy"] for q in qs if q["accuracy"] is not None]
        aucs = [q["auc"] for q in qs if q["auc"] is not None]
        out.append({"draw": i, "params": p, "accuracy": sum(accs) / len(accs) if accs else None,
                    "auc": sum(aucs) / len(aucs) if aucs else None})
    return out


def fit_mlp(train: DataFrame, features, layers, label: str = "label", max_iter: int = 50,
            seed: int = SEED, solver: str = "gd", step_size: float = 0.3) -> PipelineModel:
    """Perceptron classifier (sigmoid hidden layers, softmax output).

    The default is 50 full-batch gradient-descent epochs: on a few hundred
    labelled rows, L-BFGS without a penalty drives the network to certainty
    (hold-out cross-entropy above 10), while these epochs keep calibrated
    probabilities (about 0.65 on the same hold-out).
    """
    mlp = MultilayerPerceptronClassifier(featuresCol="features", labelCol="_label", layers=list(layers),
                                         maxIter=max_iter, seed=seed, solver=solver, stepSize=step_size)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), mlp])
    return pipe.fit(train.withColumn("_label", F.col(label).cast("double")))


def fit_platt(df: DataFrame, score_col: str, label: str = "label", tol: float = 1e-12,
              max_iter: int = 1000) -> tuple[float, float]:
    """Sigmoid calibration ``1 / (1 + exp(-(a s + b)))`` by maximum likelihood."""
    data = assemble(df.withColumn("_label", F.col(label).cast("double")), [score_col], "_x")
    lr = LogisticRegression(featuresCol="_x", labelCol="_label", regParam=0.0, tol=tol,
                            maxIter=max_iter, standardization=True).fit(data)
    return float(lr.coefficients[0]), float(lr.intercept)
