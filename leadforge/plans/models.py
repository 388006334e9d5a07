"""Training tables and the model-driven jobs: propensity trees, the stacked
logistic model, the routed call list, the neural classifier and calibration."""

from __future__ import annotations

import json
import sys
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dispatch as dp
from ..operators import events as ev
from ..operators import expert as ex
from ..operators import lists as ls
from ..operators import models as md
from ..operators import prep as pp
from ..operators.ranking import by_score_then_id, ensure_checkpoint_dir, with_position
from ..sources.io import run_folder, sink_by_route, write_table
from .accounts import EVENT_COUNTS_SQL, _filled_sql, feature_rows
from .common import BASE_FEATURES, LABELLED_SQL, MODEL_FEATURES, NETWORK_FEATURES, Inputs, with_sql
from .scorecard import fit_scorecard

NETWORK_LAYERS = (len(NETWORK_FEATURES), 32, 16, 3)
METHODS = ["expert", "scorecard", "trees", "stacked", "neural"]
TABLE_COLUMNS = ["id", "name", "province", "dataset", "label", "cohort", *BASE_FEATURES,
                 "operate_total", "years"]


def training_tables(inp: Inputs) -> DataFrame:
    """Labelled samples (sample_new / sample_old) and candidates, with features."""
    rows = feature_rows(inp).withColumn("cohort", F.when(F.col("days") <= 91, "new").otherwise("old"))
    labels = ls.label_table(inp.t.name_lists)
    labelled = (rows.join(labels, "name", "inner")
                .withColumn("dataset", F.concat(F.lit("sample_"), F.col("cohort"))))
    excluded = ls.excluded_names(inp.t.name_lists, labelled.select("name"), inp.t.accounts)
    candidates = (rows.join(excluded, "name", "left_anti")
                  .withColumn("label", F.lit(None).cast("int"))
                  .withColumn("dataset", F.lit("candidates")))
    cols = [F.col(c).cast("int").alias(c) if c == "label" else F.col(c) for c in TABLE_COLUMNS]
    return labelled.select(*cols).unionByName(candidates.select(*cols))


def stored_tables(inp: Inputs, folder: str) -> DataFrame:
    """``training_tables`` written once under ``folder`` and read back, so that
    training and scoring share one pass over the click log."""
    return write_table(training_tables(inp), f"{folder}/tables")


def _old_of(tables: DataFrame) -> DataFrame:
    return md.stable_layout(pp.class_weights(tables.filter(F.col("dataset") == "sample_old")))


def feature_label_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and write the training samples and the table of accounts to score.

    Writes one folder per dataset (``tables/dataset=sample_new|sample_old|
    candidates``), plus ``unmatched_list_names`` and ``orphan_event_counts``
    for reconciliation.  Returns the written rows.
    """
    inp = Inputs(spark, root)
    folder = run_folder(spark, "feature_label_tables", out)
    tables = training_tables(inp)
    tables.write.mode("overwrite").partitionBy("dataset").parquet(f"{folder}/tables")
    write_table(ls.unmatched_list_names(inp.profile, inp.t.name_lists), f"{folder}/unmatched_list_names")
    write_table(ev.orphan_event_counts(inp.event_counts(), inp.profile, inp.t.accounts),
                f"{folder}/orphan_event_counts")
    return spark.read.parquet(f"{folder}/tables").select(*TABLE_COLUMNS)


FEATURE_LABEL_TABLES_SQL = with_sql(LABELLED_SQL, EVENT_COUNTS_SQL, (
    "ds AS (SELECT t.*, l.label, 'sample_' || CASE WHEN t.days <= 91 THEN 'new' ELSE 'old' END AS dataset "
    "FROM tenured t JOIN labels l ON l.name = t.name UNION ALL SELECT c.*, NULL, 'candidates' FROM candidates c)"
)) + (
    "SELECT d.id, d.name, d.province, d.dataset, CAST(d.label AS INTEGER) AS label, CASE WHEN d.days <= 91 "
    "THEN 'new' ELSE 'old' END AS cohort, " + ", ".join(_filled_sql("d." + c, c) for c in BASE_FEATURES)
    + ", CAST(coalesce((SELECT sum(operate_num) FROM etc WHERE etc.company_id = d.id), 0) AS DOUBLE) "
    "AS operate_total, d.years FROM ds d")


# --------------------------------------------------------------------- trees

GBT_SETTINGS = {"max_iter": 10, "max_depth": 4, "step_size": 0.1}


def _old_training(inp: Inputs) -> DataFrame:
    old = training_tables(inp).filter(F.col("dataset") == "sample_old")
    return md.stable_layout(pp.class_weights(old))


def gbt_propensity_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Boosted-tree P(pay) of every candidate, trained on old labelled accounts."""
    tables = stored_tables(Inputs(spark, root), run_folder(spark, "gbt_propensity_scores", out))
    train = _old_of(tables)
    model = md.fit_gbt(train, MODEL_FEATURES, **GBT_SETTINGS)
    train.unpersist()
    return md.score(model, tables.filter(F.col("dataset") == "candidates"))


def feature_importances(spark: SparkSession, root: str) -> DataFrame:
    """Importance of each feature in the propensity trees."""
    train = _old_training(Inputs(spark, root))
    model = md.fit_gbt(train, MODEL_FEATURES, **GBT_SETTINGS)
    train.unpersist()
    return md.feature_importances(spark, model, MODEL_FEATURES)


def leaf_encoded_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each labelled or candidate account as one-hot leaves of the fitted trees
    followed by its raw features (a sparse vector)."""
    tables = stored_tables(Inputs(spark, root), run_folder(spark, "leaf_encoded_features", out))
    train = _old_of(tables)
    model = md.fit_gbt(train, MODEL_FEATURES, **GBT_SETTINGS)
    train.unpersist()
    encode = md.leaf_encoder(model, MODEL_FEATURES)
    return encode(tables).select("id", "dataset", "label", "stacked_features")


def stacked_model_holdout_quality(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out quality of the trees and of the logistic model on their leaves."""
    inp = Inputs(spark, root)
    old = md.stable_layout(pp.holdout_split(
        training_tables(inp).filter(F.col("dataset") == "sample_old"), "id", 0, 0.2))
    train = md.stable_layout(pp.class_weights(old.filter(F.col("split") == "train")))
    test = md.stable_layout(old.filter(F.col("split") == "test"))
    gbt = md.fit_gbt(train, MODEL_FEATURES, **GBT_SETTINGS)
    encode = md.leaf_encoder(gbt, MODEL_FEATURES)
    lr = md.fit_stacked(train, encode, reg_param=0.01)
    rows = []
    for name, scored in (("trees", md.score(gbt, test, ("id", "label"))),
                         ("stacked", md.score_stacked(lr, encode, test, ("id", "label")))):
        q = md.quality(scored)
        rows.append((name, q["rows"], q["accuracy"], q["auc"], q["balanced_accuracy"]))
    for df in (old, train, test):
        df.unpersist()
    return spark.createDataFrame(rows, "model STRING, test_rows BIGINT, accuracy DOUBLE, auc DOUBLE, "
                                       "balanced_accuracy DOUBLE")


def training_candidate_drift(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per feature, how far the old candidates differ from the accounts that the propensity trees learned from."""
    tables = stored_tables(Inputs(spark, root), run_folder(spark, "training_candidate_drift", out))
    return pp.population_drift(tables.filter(F.col("dataset") == "sample_old"), tables.filter(
        (F.col("dataset") == "candidates") & (F.col("cohort") == "old")), MODEL_FEATURES)


METHOD_SCHEMA = "method STRING, test_rows BIGINT, buyers BIGINT, auc DOUBLE, top_fifth_rate DOUBLE"


def method_scores(train: DataFrame, test: DataFrame) -> dict[str, DataFrame]:
    """(id, score) of the test rows by every trained method, all fitted on the train rows alone."""
    card = fit_scorecard(train, MODEL_FEATURES, "label", "province")
    gbt = md.fit_gbt(train, MODEL_FEATURES, **GBT_SETTINGS)
    encode = md.leaf_encoder(gbt, MODEL_FEATURES)
    stacked = md.fit_stacked(train, encode, reg_param=0.01)
    z_cols = [f"z_{c}" for c in NETWORK_FEATURES]
    net = md.fit_mlp(pp.standardize(train, train, NETWORK_FEATURES), z_cols, NETWORK_LAYERS)
    accept = net.transform(pp.standardize(test, train, NETWORK_FEATURES))
    return {"scorecard": card.encode(test).select("id", card.logit().alias("score")),
            "trees": md.score(gbt, test).toDF("id", "score"),
            "stacked": md.score_stacked(stacked, encode, test).toDF("id", "score"),
            "neural": accept.select("id", vector_to_array(F.col("probability"))[1].alias("score"))}


def method_comparison(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every way to predict buyers, judged on the same held-out accounts.

    Writes ``scores``: each method's score of each held-out account.  Without
    both classes among the train rows only the expert score is at hand, and
    the other methods score nobody.
    """
    inp = Inputs(spark, root)
    folder = run_folder(spark, "method_comparison", out)
    ensure_checkpoint_dir(spark)
    old = pp.holdout_split(stored_tables(inp, folder).filter(F.col("dataset") == "sample_old"), "id", 0, 0.2)
    train = md.stable_layout(pp.class_weights(old.filter(F.col("split") == "train")))
    test = md.stable_layout(old.filter(F.col("split") == "test"))
    found = {"expert": ex.expert_scores(inp.profile).select("id", F.col("score").cast("double"))}
    if all(pp.class_counts(train)):
        found |= method_scores(train, test)
    scores = test.select("id", "label")
    for method in METHODS:
        given = found.get(method, test.select("id", F.lit(None).cast("double").alias("score")))
        scores = scores.join(given.withColumnRenamed("score", method), "id", "left")
    scores = write_table(scores, f"{folder}/scores")
    buyers, refusers = pp.class_counts(scores)
    n, rows = buyers + refusers, []
    for method in METHODS:
        ranked = scores.select("id", "label", F.coalesce(method, F.lit(-sys.float_info.max)).alias("score"))
        best = with_position(ranked, by_score_then_id("score")).where(F.col("position") <= -(-n // 5))
        rows.append((method, n, buyers, pp.auc_rank_sum(ranked, "score"), best.agg(F.avg("label")).first()[0]))
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(rows, METHOD_SCHEMA)


TREE_COUNT_SCHEMA = "trees INT, train_loss DOUBLE, validation_loss DOUBLE, chosen BOOLEAN"


def chosen_tree_count(losses: list[float], patience: int = 5) -> tuple[int, int]:
    """(best count, last count tried) when adding trees stops after ``patience`` trees without a new least loss."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        if i - best == patience:
            return best + 1, i + 1
    return best + 1, len(losses)


def tree_count_selection(spark: SparkSession, root: str, out: str | None = None, most: int = 46,
                         patience: int = 5) -> DataFrame:
    """Loss on held-out accounts after each further tree, until it stops falling.

    One fit gives the losses of all tree counts, since a smaller model is a
    prefix of a larger one.  Writes ``model``, with the chosen number of trees.
    """
    folder = run_folder(spark, "tree_count_selection", out)
    tables = stored_tables(Inputs(spark, root), folder)
    old = pp.holdout_split(tables.filter(F.col("dataset") == "sample_old"), "id", 0, 0.2)
    test = md.stable_layout(old.filter(F.col("split") == "test"))
    train = md.stable_layout(pp.class_weights(old.filter(F.col("split") == "train")))
    pos, neg = pp.class_counts(train)
    rows = []
    if pos and neg and not test.isEmpty():
        settings = GBT_SETTINGS | {"max_iter": most}
        model = md.fit_gbt(train, MODEL_FEATURES, **settings)
        held_out = md.staged_losses(model, test, neg / pos)
        chosen, last = chosen_tree_count(held_out, patience)
        rows = [(i + 1, a, b, i + 1 == chosen) for i, (a, b) in
                enumerate(zip(md.staged_losses(model, train, neg / pos)[:last], held_out))]
        if chosen < most:
            model = md.fit_gbt(train, MODEL_FEATURES, **settings | {"max_iter": chosen})
        model.write().overwrite().save(f"{folder}/model")
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(rows, TREE_COUNT_SCHEMA)


# -------------------------------------------------------------------- search

AT_ONCE = 8            # fits that run at the same time


def _search(train: DataFrame, n_draws: int, folds: int, seed: int):
    """Random search over tree settings, then over logistic settings stacked on
    the best trees; returns (results, best tree params, best logistic params, rows).

    The logistic draws use the trees that the best tree settings gave for each
    fold, and its leaf encoding is cached, so only the logistic model is
    refitted per draw.
    """
    folded = md.stable_layout(pp.stratified_folds(train, folds, "label", "id", seed))
    n = folded.count()
    weighted = [pp.class_weights(folded.filter(F.col("fold") != f)) for f in range(folds)]
    fitted = {}

    def trees(f, te, p):
        model = fitted[f, json.dumps(p)] = md.fit_gbt(weighted[f], MODEL_FEATURES, **p)
        return md.score(model, te, ("id", "label"))

    tree_draws = md.draw_params(md.TREE_SPACE, n_draws, seed)
    tree_res = md.cross_validate(folded, trees, tree_draws, folds, parallelism=AT_ONCE)
    top_tree = max(tree_res, key=lambda r: (r["accuracy"] or 0.0, -r["draw"]))
    best_tree = top_tree["params"]

    def encode_fold(f):
        enc = md.leaf_encoder(fitted[f, json.dumps(best_tree)], MODEL_FEATURES)
        return f, (enc(weighted[f]).cache(), enc(folded.filter(F.col("fold") == f)).cache())

    with ThreadPoolExecutor(max_workers=folds) as pool:
        encoded = dict(pool.map(encode_fold, range(folds)))

    def stacked(f, _te, p):
        tr_enc, te_enc = encoded[f]
        lr = md.fit_stacked_encoded(tr_enc, **md.logistic_args(p, n))
        return md.positive_probability(lr.transform(te_enc)).select("id", "label", "probability")

    lr_draws = md.draw_params(md.LOGISTIC_SPACE, n_draws, seed + 1)
    lr_res = md.cross_validate(folded, stacked, lr_draws, folds, parallelism=AT_ONCE)
    top_lr = max(lr_res, key=lambda r: (r["accuracy"] or 0.0, -r["draw"]))
    best_lr = top_lr["params"]
    results = ([("trees", r["draw"], json.dumps(r["params"], sort_keys=True), r["accuracy"], r["auc"],
                 r["draw"] == top_tree["draw"]) for r in tree_res]
               + [("stacked", r["draw"], json.dumps(r["params"], sort_keys=True), r["accuracy"], r["auc"],
                    r["draw"] == top_lr["draw"]) for r in lr_res])
    for tr_enc, te_enc in encoded.values():
        tr_enc.unpersist()
        te_enc.unpersist()
    folded.unpersist()
    return results, best_tree, best_lr, n


SEARCH_SCHEMA = "model STRING, draw INT, params STRING, accuracy DOUBLE, auc DOUBLE, chosen BOOLEAN"


def propensity_search(spark: SparkSession, root: str, n_draws: int = 3, folds: int = 5,
                      seed: int = 0) -> DataFrame:
    """Seeded random search with stratified folds: accuracy and AUC per
    draw; ``chosen`` marks the settings that the final models use."""
    train = _old_of(stored_tables(Inputs(spark, root), run_folder(spark, "propensity_search")))
    results, _, _, _ = _search(train, n_draws, folds, seed)
    train.unpersist()
    return spark.createDataFrame(results, SEARCH_SCHEMA)


def propensity_call_list(spark: SparkSession, root: str, out: str | None = None, n_draws: int = 3,
                         folds: int = 5, seed: int = 0, old_quota: int = 220,
                         new_quota: int = 30) -> DataFrame:
    """Train, score and issue the routed call list of at most 250 leads.

    Writes ``call_list``, one call sheet folder per route (``sheets/route=...``,
    replacing the previous period's sheets), ``feature_importances`` and
    ``search`` (cross-validated accuracy and AUC of every draw; ``chosen``
    marks the best-accuracy settings, which are used).  Returns the written list.
    """
    inp = Inputs(spark, root)
    folder = run_folder(spark, "propensity_call_list", out)
    tables = stored_tables(inp, folder)
    train = _old_of(tables)
    results, best_tree, best_lr, n = _search(train, n_draws, folds, seed)
    write_table(spark.createDataFrame(results, SEARCH_SCHEMA), f"{folder}/search")
    gbt = md.fit_gbt(train, MODEL_FEATURES, **best_tree)
    write_table(md.feature_importances(spark, gbt, MODEL_FEATURES), f"{folder}/feature_importances")
    encode = md.leaf_encoder(gbt, MODEL_FEATURES)
    lr = md.fit_stacked(train, encode, **md.logistic_args(best_lr, n))
    candidates = tables.filter(F.col("dataset") == "candidates")
    scored = md.score_stacked(lr, encode, candidates, ("id", "name", "province", "cohort", "years"))
    old = dp.threshold_filter(scored.filter(F.col("cohort") == "old"))
    new = dp.threshold_filter(dp.touchpoint_filter(scored))
    routed = dp.dispatch_routing(dp.quota_merge(old, new, old_quota, new_quota))
    listed = write_table(routed.select("position", "id", "name", "province", "cohort", "probability", "route"),
                         f"{folder}/call_list")
    sink_by_route(dp.call_sheet(listed), f"{folder}/sheets")
    train.unpersist()
    return listed


def new_account_top_leads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trees trained on all labelled accounts rank touchpoint new accounts;
    the 50 best above 0.5 are written and returned."""
    folder = run_folder(spark, "new_account_top_leads", out)
    tables = stored_tables(Inputs(spark, root), folder)
    labelled = md.stable_layout(pp.class_weights(tables.filter(F.col("dataset") != "candidates")))
    model = md.fit_gbt(labelled, MODEL_FEATURES, **GBT_SETTINGS)
    tp = dp.touchpoint_filter(tables.filter(F.col("dataset") == "candidates"))
    scored = md.score(model, tp, ("id", "name", "province"))
    top = dp.top_leads(scored, 50).select("rank", "id", "name", "province", "probability")
    result = write_table(top, f"{folder}/top_leads")
    labelled.unpersist()
    return result


# ------------------------------------------------------------------ network

def neural_accept_leads(spark: SparkSession, root: str, out: str | None = None,
                        layers=NETWORK_LAYERS) -> DataFrame:
    """Perceptron on z-scored features; unlabelled accounts predicted to accept.

    Writes ``holdout`` (accuracy and cross-entropy on the 20% hold-out),
    ``class_counts`` (refuse / accept / uncertain over unlabelled accounts)
    and ``accepted``; returns the accepted list.
    """
    inp = Inputs(spark, root)
    folder = run_folder(spark, "neural_accept_leads", out)
    population = write_table(feature_rows(inp).select("id", "name", "province", *NETWORK_FEATURES),
                             f"{folder}/features")
    sample = ls.labelled_sample(inp.profile, inp.t.name_lists).select("id", "label")
    z_cols = [f"z_{c}" for c in NETWORK_FEATURES]
    z_all = pp.standardize(population, population, NETWORK_FEATURES)
    labelled = md.stable_layout(pp.holdout_split(z_all.join(sample, "id", "inner"), "id", 0, 0.2))
    model = md.fit_mlp(labelled.filter(F.col("split") == "train"), z_cols, layers)
    test = model.transform(labelled.filter(F.col("split") == "test"))
    p_true = F.element_at(vector_to_array(F.col("probability")), F.col("label") + 1)
    hold = test.agg(F.count(F.lit(1)).alias("rows"),
                    F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                    F.avg(-F.log(F.greatest(p_true, F.lit(1e-15)))).alias("cross_entropy"))
    write_table(hold, f"{folder}/holdout")
    unlabelled = z_all.join(sample, "id", "left_anti")
    predicted = model.transform(unlabelled).withColumn("class_id", F.col("prediction").cast("int"))
    write_table(dp.predicted_class_counts(spark, predicted), f"{folder}/class_counts")
    accepted = (predicted.filter(F.col("class_id") == 1)
                .select("id", "name", "province", F.element_at(vector_to_array(F.col("probability")), 2).alias("p_accept")))
    result = write_table(accepted, f"{folder}/accepted")
    labelled.unpersist()
    return result


# --------------------------------------------------------------- calibration

def platt_calibrated_scores(spark: SparkSession, root: str) -> DataFrame:
    """Expert score calibrated into P(pay) by a fitted sigmoid."""
    inp = Inputs(spark, root)
    scores = ex.expert_scores(inp.profile)
    sample = ls.labelled_sample(inp.profile, inp.t.name_lists).select("id", "label")
    fit_rows = scores.join(sample, "id", "inner").filter(F.col("score").isNotNull())
    a, b = md.fit_platt(fit_rows, "score")
    calibrated = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) * F.col("score") + F.lit(b))))
    return scores.select("id", "score", F.when(F.col("score").isNotNull(), calibrated).alias("calibrated"))


def calibrated_quota_list(spark: SparkSession, root: str, old_quota: int = 220,
                          new_quota: int = 30) -> DataFrame:
    """Quota call list ranked by the Platt-calibrated expert score instead of a
    trained propensity model: 220 best old candidates above 0.5, then the 30
    best touchpoint new candidates above 0.5, routed to calling teams."""
    inp = Inputs(spark, root)
    scored = ex.with_expert_score(inp.profile).select("id", "score")
    sample = ls.labelled_sample(inp.profile, inp.t.name_lists).select("id", "label")
    a, b = md.fit_platt(scored.join(sample, "id", "inner").filter(F.col("score").isNotNull()), "score")
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) * F.col("score") + F.lit(b))))
    pool = ls.candidate_accounts(inp.profile, inp.t.name_lists, inp.t.accounts)
    leads = (pool.join(scored.filter(F.col("score").isNotNull()), "id", "inner")
             .select("id", "name", "province", "cohort", "years", prob.alias("probability")))
    old = dp.threshold_filter(leads.filter(F.col("cohort") == "old"))
    new = dp.threshold_filter(dp.touchpoint_filter(leads))
    return dp.dispatch_routing(dp.quota_merge(old, new, old_quota, new_quota)).select(
        "position", "id", "name", "province", "cohort", "probability", "route")
