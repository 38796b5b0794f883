"""Model inputs, class-balanced classifiers, random search and scoring.

Preprocessing is learned on training rows only and compiled into a Spark
SQL statement (bands, one-hot levels and standardization constants as
literals) inside a ``SQLTransformer``, so a fitted ``PipelineModel`` holds
the whole path from raw rows to scores and can be stored and reused.

Search follows the project's recipe: a seeded 20% hold-out, balanced class
weights, ten sampled settings per family, each scored by mean 5-fold
stratified recall of class 1, and the best refitted on all training rows.
How the usual cost parameters (C, gamma) map to Spark's objectives:

- logistic regression and linear SVM minimise a weighted mean loss, so
  ``C`` becomes ``regParam = 1 / (C * sum of weights)``; for the SVM the
  kernel scale ``gamma`` multiplies ``C``;
- settings are compared on all training rows; ``SEARCH_ROWS`` bounds them for a trial;
- a single decision tree is a one-tree random forest without bootstrap, which can
  draw features for each split. For random thresholds, inputs with many values are
  first cut at as many places, drawn at random, as a tree has levels.
"""

from __future__ import annotations

import json
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from statistics import fmean

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import (OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VarianceThresholdSelector,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab import presets
from churnlab.operators import evaluation, preparation, ranking
from churnlab.plans import side_by_side
from churnlab.session import stored

SEED = 42
N_CANDIDATES = 10
FOLDS = 5
TEST_SIZE = 0.2
SVM_GAMMA = 0.202
TREE_DEPTHS = [6, 7, 8]
# Training rows, about, on which settings are compared: all of them.
SEARCH_ROWS = float("inf")


def model_rows(records: DataFrame) -> DataFrame:
    """Records with every model input present."""
    cond = None
    for c in presets.MODEL_REQUIRED:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return records.where(cond)


def _sql_str(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _band_exprs() -> dict[str, str]:
    """SQL expressions of the banded inputs (kept as text for the stored model)."""
    def cut_sql(x: str, bins, right: bool) -> str:
        parts = []
        for lo, hi, label in bins:
            if right:
                cond = f"{x} > {lo}" + ("" if hi is None else f" AND {x} <= {hi}")
            else:
                cond = f"{x} >= {lo}" + ("" if hi is None else f" AND {x} < {hi}")
            parts.append(f"WHEN {cond} THEN {_sql_str(label)}")
        return "CASE " + " ".join(parts) + " END"
    return {
        "credit_band": cut_sql("CreditScore", presets.CREDIT_BANDS, True),
        "age_band": cut_sql("Age", presets.AGE_BANDS, True),
        "has_balance": "CASE WHEN Balance > 0 THEN 1 ELSE 0 END",
        "product_band": ("CASE WHEN NumOfProducts = 1 THEN '1_Product' WHEN NumOfProducts = 2 THEN '2_Products' "
                         "WHEN NumOfProducts >= 3 THEN '3_MoreProducts' END"),
    }


BANDED_CATEGORIES = ["credit_band", "age_band", "product_band", "Geography"]
BANDED_NUMERIC = ["has_balance", "Tenure", "HasCrCard", "IsActiveMember", "EstimatedSalary"]
MANY_VALUED = ["gender_code", "Tenure", "EstimatedSalary"]


@dataclass
class BandedEncoder:
    """Learned levels and scaling constants of the banded feature set."""

    levels: dict[str, list[str]]
    gender_levels: list[str]
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)
    ranges: dict[str, tuple[float, float]] = field(default_factory=dict)

    def raw_feature_sql(self) -> dict[str, str]:
        bands = _band_exprs()
        out: dict[str, str] = {}
        for cat in BANDED_CATEGORIES:
            src = f"({bands[cat]})" if cat in bands else f"`{cat}`"
            # Indicators are named by level position: levels such as 'France' and
            # 'france' differ only in case, which Spark's name resolution ignores.
            for i, lv in enumerate(self.levels[cat]):
                out[f"{cat}_{i}"] = f"CASE WHEN {src} = {_sql_str(lv)} THEN 1.0D ELSE 0.0D END"
        arr = ", ".join(_sql_str(v) for v in self.gender_levels)
        out["gender_code"] = f"CAST(array_position(array({arr}), Gender) - 1 AS DOUBLE)"
        for c in BANDED_NUMERIC:
            out[c] = f"CAST(({bands[c]}) AS DOUBLE)" if c in bands else f"CAST(`{c}` AS DOUBLE)"
        return out

    def feature_names(self) -> list[str]:
        return list(self.raw_feature_sql())

    def statement(self) -> str:
        """SELECT adding every standardized feature column to the input rows."""
        cols = []
        for name, expr in self.raw_feature_sql().items():
            m, s = self.means[name], self.stds[name]
            # Double literals (suffix D); plain 0.5 would be parsed as a decimal.
            scaled = "0.0D" if not s else f"(({expr}) - ({m!r}D)) / ({s!r}D)"
            cols.append(f"{scaled} AS `f_{name}`")
        return "SELECT *, " + ", ".join(cols) + " FROM __THIS__"

    def drawn_statement(self, seed: int) -> str:
        """SELECT adding, for each feature with many values, how many randomly drawn thresholds it exceeds."""
        rnd = random.Random(seed)
        cols = [" + ".join(f"CAST({e} > {rnd.uniform(*self.ranges[n])!r}D AS DOUBLE)" for _ in range(max(TREE_DEPTHS))) + f" AS `t_{n}`"
                for n, e in self.raw_feature_sql().items() if n in MANY_VALUED]
        return "SELECT *, " + ", ".join(cols) + " FROM __THIS__"


def fit_banded_encoder(fit: DataFrame) -> BandedEncoder:
    """Learn levels (sorted, from ``fit``) and population mean and deviation of each feature."""
    bands = _band_exprs()
    staged = fit.select(*[(F.expr(bands[c]) if c in bands else F.col(c)).alias(c) for c in BANDED_CATEGORIES],
                        "Gender")
    found = preparation.multi_levels(staged, [*BANDED_CATEGORIES, "Gender"])
    enc = BandedEncoder({c: found[c] for c in BANDED_CATEGORIES}, found["Gender"])
    raw = enc.raw_feature_sql()
    stats = fit.select(*[F.expr(e).alias(n) for n, e in raw.items()]).agg(
        *[F.struct(F.avg(n).alias("m"), F.stddev_pop(n).alias("s"), F.min(n).alias("a"), F.max(n).alias("b")).alias(n) for n in raw]).first()
    enc.means = {n: float(stats[n]["m"]) for n in raw}
    enc.stds = {n: float(stats[n]["s"] or 0.0) for n in raw}
    enc.ranges = {n: (float(stats[n]["a"]), float(stats[n]["b"])) for n in raw}
    return enc


def banded_feature_frame(df: DataFrame, encoder: BandedEncoder) -> DataFrame:
    """Input rows with the standardized banded feature columns ``f_*`` added."""
    return SQLTransformer(statement=encoder.statement()).transform(df)


# ---------------------------------------------------------------- search spaces

def logistic_space(rnd: random.Random) -> list[dict]:
    cs = [10 ** (-1 + 2 * i / 49) for i in range(50)]
    grid = [{"C": c, "penalty": p} for c in cs for p in ("l1", "l2")]
    return rnd.sample(grid, N_CANDIDATES)


def tree_space(rnd: random.Random) -> list[dict]:
    grid = [{"max_depth": d, "criterion": "entropy", "max_features": f, "splitter": s}
            for d in TREE_DEPTHS for f in ("sqrt", "all") for s in ("best", "random")]
    return rnd.sample(grid, N_CANDIDATES)


def forest_space(rnd: random.Random) -> list[dict]:
    grid = [{"max_depth": d, "n_estimators": t, "criterion": "gini", "max_features": "sqrt"}
            for d in range(4, 9) for t in range(40, 100, 10)]
    return rnd.sample(grid, N_CANDIDATES)


def svm_space(rnd: random.Random) -> list[dict]:
    return [{"C": round(rnd.uniform(4.20, 4.28), 6), "gamma": SVM_GAMMA} for _ in range(N_CANDIDATES)]


@dataclass
class Family:
    name: str
    space: callable
    make: callable           # () -> estimator
    params: callable         # (estimator, setting, weight_sum) -> {Param: value}
    margin: bool = False     # score is a signed margin rather than a probability
    loss: callable = None    # loss of a linear model


def _logistic():
    return LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                              standardization=False, maxIter=100, family="binomial")


def _logistic_params(est, s, wsum):
    return {est.regParam: 1.0 / (s["C"] * wsum), est.elasticNetParam: 1.0 if s["penalty"] == "l1" else 0.0}


def _tree():
    return RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                  numTrees=1, bootstrap=False, impurity="entropy", seed=SEED)


def _tree_params(est, s, wsum):
    return {est.maxDepth: s["max_depth"], est.featureSubsetStrategy: s["max_features"],
            est.featuresCol: "features" if s["splitter"] == "best" else "drawn_features"}


def _forest():
    # With cached node ids, rows need not pass down every tree again for each level that it grows.
    return RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                  featureSubsetStrategy="sqrt", impurity="gini", seed=SEED, cacheNodeIds=True)


def _forest_params(est, s, wsum):
    return {est.maxDepth: s["max_depth"], est.numTrees: s["n_estimators"]}


def _svm():
    return LinearSVC(featuresCol="features", labelCol="label", weightCol="weight",
                     standardization=False, maxIter=100)


def _svm_params(est, s, wsum):
    return {est.regParam: 1.0 / (s["C"] * s["gamma"] * wsum)}


FAMILIES = {
    "logistic_regression": Family("logistic_regression", logistic_space, _logistic, _logistic_params,
                                  loss=side_by_side.log_loss),
    "decision_tree": Family("decision_tree", tree_space, _tree, _tree_params),
    "random_forest": Family("random_forest", forest_space, _forest, _forest_params),
    "linear_svm": Family("linear_svm", svm_space, _svm, _svm_params, margin=True, loss=side_by_side.hinge_loss),
}


# ---------------------------------------------------------------- data preparation

@dataclass
class PreparedData:
    """Weighted, fold-assigned training rows and test rows with assembled features.

    ``held_out`` are the test rows as they came, without features. ``stages``
    turn such rows into features. Settings are compared on the ``searched`` rows.
    """

    train: DataFrame
    test: DataFrame
    held_out: DataFrame
    stages: list
    weight_sum: float
    encoder: BandedEncoder | None = None


def prepare(records: DataFrame, work_dir: str, seed: int = SEED) -> PreparedData:
    """Split, learn preprocessing on training rows, weight, assign folds and store the result.

    The prepared rows are written under ``work_dir`` and read back, which cuts
    the lineage before the many fits of the search.
    """
    spark = records.sparkSession
    rows = model_rows(records).select(*presets.RECORD_ID, *[c for c in presets.MODEL_REQUIRED
                                                            if c != "CustomerId"])
    split = ranking.seeded_split(rows, TEST_SIZE, seed)
    path = f"{work_dir}/split"
    split.write.mode("overwrite").partitionBy("split").parquet(path)
    split = spark.read.parquet(path)
    train = split.where(F.col("split") == "train").drop("split")
    held_out = split.where(F.col("split") == "test").drop("split")
    encoder = fit_banded_encoder(train)
    feats = [f"f_{n}" for n in encoder.feature_names()]
    drawn = [f"t_{n}" if n in MANY_VALUED else f"f_{n}" for n in encoder.feature_names()]
    stages = [SQLTransformer(statement=encoder.statement()), VectorAssembler(inputCols=feats, outputCol="features"),
              SQLTransformer(statement=encoder.drawn_statement(seed)), VectorAssembler(inputCols=drawn, outputCol="drawn_features")]
    # The same share of both classes, chosen by a hash.
    share = min(1.0, SEARCH_ROWS / max(1, train.count()))
    train = preparation.with_class_weights(train, "Exited", "weight")
    train = ranking.stratified_folds(train, "Exited", FOLDS, seed)
    drawn = F.pmod(F.xxhash64(F.lit(seed + 1), *presets.RECORD_ID), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))
    return _featurized(train.withColumn("searched", drawn), held_out, stages, work_dir, encoder)


def _featurized(train: DataFrame, held_out: DataFrame, stages: list, work_dir: str,
                encoder: BandedEncoder | None = None) -> PreparedData:
    """Store both parts with their features and read them back."""
    spark, featurize = train.sparkSession, PipelineModel(stages=stages).transform
    label = F.col("Exited").cast("double").alias("label")
    ids = [*presets.RECORD_ID, "Exited", label]
    features = ["features", *(["drawn_features"] if encoder else [])]
    featurize(train).select(*ids, "weight", "fold", "searched", *features).write.mode("overwrite").parquet(f"{work_dir}/train")
    featurize(held_out).select(*ids, *features).write.mode("overwrite").parquet(f"{work_dir}/test")
    train, test = spark.read.parquet(f"{work_dir}/train"), spark.read.parquet(f"{work_dir}/test")
    return PreparedData(train, test, held_out, stages, float(train.agg(F.sum("weight")).first()[0]), encoder)


def with_other_features(data: PreparedData, table: DataFrame, work_dir: str) -> PreparedData:
    """The same training and test rows, folds and weights with features from another table.

    ``table`` has a row for each record, found by file, row number and customer;
    copies of one are equal. Numbers: NULL becomes 0, constant ones are dropped,
    the rest standardized. Texts and 0/1 flags: NULL becomes 'missing', then one
    sparse indicator for each value; values unseen in training give all zeros.
    All of it is learned on training rows and kept in the pipeline, however many
    values there are.
    """
    inputs = [c for c in table.columns if c not in presets.RECORD_ID]
    rows = table.dropDuplicates(presets.RECORD_ID)
    train = stored(data.train.drop("features", "drawn_features", "label").join(rows, presets.RECORD_ID), "other_train")
    held_out = stored(data.test.select(*presets.RECORD_ID, "Exited").join(rows, presets.RECORD_ID), "other_test")
    roles = {r["column"]: r["role"] for r in preparation.column_roles(train.select(*inputs)).collect()}
    numbers = [c for c in inputs if roles[c] == "numeric"]
    values = [c for c in inputs if roles[c] != "numeric"]
    filled = ", ".join([f"COALESCE(CAST(`{c}` AS DOUBLE), 0.0D) AS `n_{c}`" for c in numbers]
                       + [f"COALESCE(CAST(`{c}` AS STRING), 'missing') AS `v_{c}`" for c in values])
    pipeline = Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"),
        VectorAssembler(inputCols=[f"n_{c}" for c in numbers], outputCol="numbers"),
        VarianceThresholdSelector(featuresCol="numbers", outputCol="varying"),
        StandardScaler(inputCol="varying", outputCol="scaled", withMean=True),
        # The level kept for unseen values is the last one, which has no indicator.
        StringIndexer(inputCols=[f"v_{c}" for c in values], outputCols=[f"i_{c}" for c in values], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"i_{c}" for c in values], outputCols=[f"o_{c}" for c in values]),
        VectorAssembler(inputCols=["scaled", *[f"o_{c}" for c in values]], outputCol="features")])
    return _featurized(train, held_out, pipeline.fit(train).stages, work_dir)


# ---------------------------------------------------------------- search and scoring

@dataclass
class TunedModel:
    family: str
    setting: dict
    mean_cv_recall: float
    model: object           # fitted classifier (on assembled features)
    pipeline: PipelineModel  # raw rows -> scores
    candidates: list[tuple[dict, list[float]]]  # each setting tried, with its recall (%) on every fold


def score_column(family: Family) -> F.Column:
    src = "rawPrediction" if family.margin else "probability"
    return vector_to_array(F.col(src))[1]


def predicted_from_score(family: Family, score: F.Column) -> F.Column:
    return F.when(score > 0 if family.margin else score >= 0.5, 1).otherwise(0)


def _fold_recalls(fam: Family, est, searched: DataFrame, maps: list[dict], parallelism: int) -> list[list[float]]:
    """Recall (%) of class 1 of every setting on every fold, fitted to the other folds."""
    if fam.loss and searched.first()["features"].size <= side_by_side.WIDEST:
        shares = [m.get(est.elasticNetParam, 0.0) if est.hasParam("elasticNetParam") else 0.0 for m in maps]
        penalties = [side_by_side.Penalty(m[est.regParam] * a, m[est.regParam] * (1 - a)) for m, a in zip(maps, shares)]
        return side_by_side.linear_recalls(searched, fam.loss, penalties, FOLDS)
    if fam.name == "random_forest":
        return side_by_side.forest_recalls(searched, est, [(m[est.numTrees], m[est.maxDepth]) for m in maps], FOLDS)
    if fam.name == "decision_tree":
        return _tree_recalls(est, searched, maps, parallelism)
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                                  metricName="recallByLabel", metricLabel=1.0)

    def fold_recall(params: dict, fold: int) -> float:
        model = est.fit(searched.where(F.col("fold") != fold), params)
        return 100.0 * evaluator.evaluate(model.transform(searched.where(F.col("fold") == fold)))

    with ThreadPoolExecutor(parallelism) as pool:
        running = [[pool.submit(fold_recall, m, k) for k in range(FOLDS)] for m in maps]
        return [[r.result() for r in folds] for folds in running]


def _tree_recalls(est, searched: DataFrame, maps: list[dict], parallelism: int) -> list[list[float]]:
    """Recalls of single trees: those that differ only in depth are parts of one, grown once for each fold."""
    alike = {}
    for i, m in enumerate(maps):
        alike.setdefault((m[est.featuresCol], m[est.featureSubsetStrategy]), []).append(i)

    def grown(places: list[int]) -> list[list[float]]:
        return side_by_side.forest_recalls(searched, est.copy(maps[places[0]]), [(1, maps[i][est.maxDepth]) for i in places], FOLDS)

    with ThreadPoolExecutor(parallelism) as pool:
        found = dict(zip((i for places in alike.values() for i in places),
                         (r for recalls in pool.map(grown, alike.values()) for r in recalls)))
    return [found[i] for i in range(len(maps))]


def tune(data: PreparedData, family_name: str, seed: int = SEED, parallelism: int = 8,
         cache: bool = True) -> TunedModel:
    """Random search by mean cross-validated recall of class 1, then refit on all training rows.

    With ``cache=False`` the caller keeps ``data.train`` cached (e.g. while
    several families are tuned at once).
    """
    fam = FAMILIES[family_name]
    rnd = random.Random(f"{seed}:{family_name}")
    settings = fam.space(rnd)
    est = fam.make()
    train = data.train.cache() if cache else data.train
    searched = train.where("searched")
    # Fold models see (k-1)/k of the searched weight; scale so the penalty matches the refit.
    cv_wsum = searched.agg(F.sum("weight")).first()[0] * (FOLDS - 1) / FOLDS
    maps = [fam.params(est, s, cv_wsum) for s in settings]
    try:
        recalls = _fold_recalls(fam, est, searched, maps, parallelism)
        means = [fmean(r) for r in recalls]
        best = means.index(max(means))
        final = est.copy(fam.params(est, settings[best], data.weight_sum)).fit(train)
    finally:
        if cache:
            train.unpersist()
    pipeline = PipelineModel(stages=[*data.stages, final])
    return TunedModel(family_name, settings[best], means[best], final, pipeline, list(zip(settings, recalls)))


def scored(tuned: TunedModel, df: DataFrame) -> DataFrame:
    """Rows with ``score`` and ``predicted`` from a tuned model (assembled features)."""
    fam = FAMILIES[tuned.family]
    s = score_column(fam)
    out = tuned.model.transform(df).withColumn("score", s)
    return out.withColumn("predicted", predicted_from_score(fam, F.col("score")))


def score_rows(tuned: TunedModel, rows: DataFrame) -> DataFrame:
    """Rows with ``score`` and ``predicted`` from a stored pipeline, which takes raw attributes.

    Texts that training never saw, such as a new country, belong to no level.
    """
    fam = FAMILIES[tuned.family]
    out = tuned.pipeline.transform(rows).withColumn("score", score_column(fam))
    return out.select(*rows.columns, "score", predicted_from_score(fam, F.col("score")).alias("predicted"))


def missing_inputs() -> F.Column:
    """The names of a row's model inputs that are NULL or not a number."""
    def absent(c: str) -> F.Column:
        return F.col(c).isNull() | (F.isnan(c) if c in ("Balance", "EstimatedSalary") else F.lit(False))
    return F.array_compact(F.array(*[F.when(absent(c), F.lit(c)) for c in presets.MODEL_INPUTS]))


def permutation_influence(tuned: TunedModel, rows: DataFrame, attributes: list[str], seed: int = SEED) -> DataFrame:
    """How much worse a model does on labelled rows if one attribute is shuffled among them.

    Rows are numbered in a seeded random order, and each takes the attribute's
    value from the row before it, the first one from the last. All attributes and
    the unchanged rows are scored together. Returns ``attribute``, ``test_auc``
    and ``test_recall`` of the unchanged rows, ``auc_drop``, ``recall_drop`` and
    ``rank`` (from 1, largest ``auc_drop`` first, ties by attribute name).
    """
    known = ["Exited", *presets.MODEL_INPUTS]
    keyed = rows.select(*known).withColumns({"__h": F.xxhash64(F.lit(seed), *known), "__tie": F.rand(seed)})
    numbered = ranking.row_numbers(keyed, [], ["__h", "__tie"], "number").drop("__h", "__tie")
    after = F.col("number") % numbered.count() + 1
    donors = numbered.select(after.alias("number"), F.struct(*presets.MODEL_INPUTS).alias("donor"))
    variants = [F.struct(F.lit(a).alias("attribute"), *[(F.col("donor")[c] if c == a else F.col(c)).alias(c) for c in known])
                for a in ["", *attributes]]
    scored_rows = score_rows(tuned, numbered.join(donors, "number").select(F.inline(F.array(*variants))))
    scored_rows = stored(scored_rows.select("attribute", "Exited", "score", "predicted"), "shuffled_scores")
    # One row per attribute from here on.
    found = (evaluation.roc_auc(scored_rows, ["attribute"], label="Exited")
             .join(evaluation.classification_metrics(scored_rows, ["attribute"], label="Exited", places=None), "attribute"))
    whole = found.where("attribute = ''").select(F.col("auc").alias("test_auc"), F.col("recall").alias("test_recall"))
    drops = (found.where("attribute <> ''").crossJoin(F.broadcast(whole))
             .withColumns({"auc_drop": F.col("test_auc") - F.col("auc"), "recall_drop": F.col("test_recall") - F.col("recall")}))
    return drops.select("attribute", "test_auc", "test_recall", "auc_drop", "recall_drop",
                        F.row_number().over(Window.orderBy(F.desc("auc_drop"), "attribute")).alias("rank"))


def params_json(setting: dict) -> str:
    return json.dumps(setting, sort_keys=True)
