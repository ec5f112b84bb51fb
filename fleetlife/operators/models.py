"""Model fitting: class weights, the balanced logistic failure classifier,
least-squares life regression and the bagged regression-tree forest.

Training data stay distributed; only coefficient-sized state reaches the
driver.  The logistic model and the forest are MLlib pipelines whose
assembler records the feature names, so a reordered input cannot silently
swap features.  Least squares is solved from a distributed centered Gram
matrix, which gives the exact smallest-norm solution even when a feature is
constant or collinear, where MLlib's normal-equation solver would fall back
to an approximate iterative fit.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlife import constants as K
from fleetlife.functions import flag_from_probability
from fleetlife.operators.forest import fit_on_bins
from fleetlife.operators.schema import complete, require_features

FEATURE_VECTOR = "_features"
PREDICTION = "_prediction"
PROBABILITY = "_probability"


def vector_sum(df: DataFrame, terms: list[Column]) -> np.ndarray:
    """The column sums of ``terms`` over all rows, as one vector-valued aggregate.

    MLlib's Summarizer sums the whole vector in a single typed aggregate,
    without generating a buffer slot per sum.
    """
    vector = array_to_vector(F.array(*[t.cast("double") for t in terms]))
    row = df.select(vector.alias("_v")).select(Summarizer.sum(F.col("_v")).alias("_s")).first()
    return row["_s"].toArray()


def gram_matrix(df: DataFrame, columns: list[Column]) -> np.ndarray:
    """``X'X`` of the given columns, summed by MLlib's packed matrix kernel."""
    vectors = df.select(array_to_vector(F.array(*[c.cast("double") for c in columns])).alias("_v"))
    return RowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "_v")).computeGramianMatrix().toArray()


def expression_pipeline(features: Sequence[str], output: str, value: str) -> PipelineModel:
    """A model that is one SQL expression over its features, as a savable MLlib pipeline."""
    known = " AND ".join(f"`{f}` IS NOT NULL AND NOT isnan(`{f}`)" for f in features) or "true"
    sql = SQLTransformer(statement=f"SELECT *, CASE WHEN {known} THEN {value} END AS {output} FROM __THIS__")
    return PipelineModel([_assembler(features), sql])


def _linear_sql(features: Sequence[str], coefficients: Sequence[float], intercept: float) -> str:
    return " + ".join([f"{intercept!r}D", *(f"({w!r}D) * CAST(`{f}` AS DOUBLE)" for f, w in zip(features, coefficients))])


def balanced_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Per class present: ``rows`` and ``weight = n / (2 * rows)``; the rarer class weighs more."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # One row per class: the total is a window over a table of at most two rows.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(F.col(label).cast("int").alias(label), "rows",
                         (total / (2.0 * F.col("rows"))).alias("weight"))


def class_counts(df: DataFrame, label: str = "label") -> dict:
    """Row count of each class (a dictionary of at most a few entries)."""
    rows = df.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    return {r[0]: r[1] for r in rows}


def _assembler(features: Sequence[str]) -> VectorAssembler:
    # "keep" passes missing values on as NaN; callers null the prediction of
    # any row with a missing feature instead of dropping the row.
    return VectorAssembler(inputCols=list(features), outputCol=FEATURE_VECTOR, handleInvalid="keep")


@dataclass(frozen=True)
class FailureClassifier:
    """A fitted logistic failure model; it predicts as a native Column expression."""

    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float

    def margin(self) -> Column:
        expr = F.lit(float(self.intercept))
        for f, w in zip(self.features, self.coefficients):
            expr = expr + F.lit(float(w)) * F.col(f).cast("double")
        return expr

    def probability(self) -> Column:
        """Probability of class 1; null when a feature is missing."""
        return F.when(complete(self.features), F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin())))

    def terms(self) -> list[tuple[str, float]]:
        return list(zip(self.features, map(float, self.coefficients))) + [("intercept", float(self.intercept))]

    def pipeline(self) -> PipelineModel:
        """The same model in MLlib's format; its output is the probability of class 1."""
        margin = _linear_sql(self.features, self.coefficients, self.intercept)
        return expression_pipeline(self.features, PROBABILITY, f"1D / (1D + exp(-({margin})))")


def fit_failure_classifier(train: DataFrame, features: Sequence[str], label: str = "label",
                           C: float = 1.0, max_iter: int = 1000, tol: float = 1e-6,
                           newton_steps: int = 20) -> FailureClassifier:
    """Class-balanced logistic regression with an unpenalised intercept and L2 penalty ``C``.

    Minimises ``1/2 |w|^2 + C * sum(s * logloss)`` with ``s = n / (2 * class count)``.
    MLlib's L-BFGS finds the optimum's neighbourhood (it averages the
    weighted loss, so its penalty is ``1 / (C * sum(s))`` on unstandardised
    coefficients); exact Newton steps then finish the solve, each one pass for
    the gradient and one for the Hessian, until a step no longer matters.  Only
    that ``(p + 1)``-square system reaches the driver.  Raises ``ValueError`` with a single class.
    """
    require_features(train, features)
    features = list(features)
    counts = class_counts(train, label)
    if len(counts) < 2:
        raise ValueError(f"the failure classifier needs both classes; found {sorted(counts)}")
    n = sum(counts.values())
    weight = F.lit(None).cast("double")
    for cls, rows in counts.items():
        weight = F.when(F.col(label) == F.lit(cls), F.lit(n / (2.0 * rows))).otherwise(weight)
    data = train.where(F.col(label).isNotNull()).withColumns(
        {"_label": F.col(label).cast("double"), "_weight": weight})
    lr = LogisticRegression(featuresCol=FEATURE_VECTOR, labelCol="_label", weightCol="_weight",
                            regParam=1.0 / (C * n), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial",
                            predictionCol=PREDICTION, probabilityCol=PROBABILITY,
                            rawPredictionCol="_raw")
    fitted = Pipeline(stages=[_assembler(features), lr]).fit(data).stages[-1]
    beta = np.append(fitted.coefficients.toArray(), fitted.intercept)
    rows = data.select(*[F.col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)],
                       "_label", "_weight")
    for _ in range(newton_steps):
        step = _newton_step(rows, len(features), beta, C)
        beta = beta - step
        # Convergence is quadratic: after a step this small the next would change nothing.
        if np.max(np.abs(step)) <= 1e-6 * max(1.0, np.max(np.abs(beta))):
            break
    else:
        raise RuntimeError(f"the logistic fit did not converge in {newton_steps} Newton steps")
    return FailureClassifier(tuple(features), tuple(float(v) for v in beta[:-1]), float(beta[-1]))


def _newton_step(rows: DataFrame, p: int, beta: np.ndarray, C: float) -> np.ndarray:
    """The Newton step ``H^-1 g`` of the penalised weighted log loss at ``beta``."""
    margin = F.lit(float(beta[-1]))
    for i in range(p):
        margin = margin + F.lit(float(beta[i])) * F.col(f"_x{i}")
    staged = rows.withColumn("_p", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).select(
        *[F.col(f"_x{i}") for i in range(p)],
        (F.col("_weight") * (F.col("_p") - F.col("_label"))).alias("_r"),
        (F.col("_weight") * F.col("_p") * (F.lit(1.0) - F.col("_p"))).alias("_q"))
    xs = [F.col(f"_x{i}") for i in range(p)] + [F.lit(1.0)]
    gradient = vector_sum(staged, [F.col("_r") * x for x in xs])
    curvature = gram_matrix(staged, [F.sqrt("_q") * x for x in xs])
    penalty = np.ones(p + 1)
    penalty[-1] = 0.0
    grad = penalty * beta + C * gradient
    hess = np.diag(penalty) + C * curvature
    return np.linalg.solve(hess, grad)


def classifier_terms(model) -> list[tuple[str, float]]:
    """(term, coefficient) pairs of a fitted classifier, intercept last."""
    if isinstance(model, FailureClassifier):
        return model.terms()
    features = model_features(model)
    lr = model.stages[-1]
    coefficients = lr.coefficients.toArray().tolist()
    return list(zip(features, coefficients)) + [("intercept", float(lr.intercept))]


def failure_probability(df: DataFrame, model, probability: str = "probability") -> DataFrame:
    """Every row plus the class-1 probability of a fitted classifier; null when a feature is missing."""
    if isinstance(model, FailureClassifier):
        require_features(df, model.features)
        return df.withColumn(probability, model.probability())
    features = model_features(model)
    scored = model.transform(df)
    name = output_column(model, "probabilityCol", PROBABILITY)
    p = F.col(name) if scored.schema[name].dataType.simpleString() == "double" else vector_to_array(F.col(name))[1]
    return scored.select(*df.columns, F.when(complete(features), p).alias(probability))


def predict_failure(df: DataFrame, model, probability: str = "probability",
                    flag: str = "flag", threshold: float = K.PROBABILITY_THRESHOLD) -> DataFrame:
    """Every row plus the class-1 probability and its inclusive flag; both null when a feature is missing."""
    scored = failure_probability(df, model, probability)
    return scored.withColumn(flag, flag_from_probability(F.col(probability), threshold))


@dataclass(frozen=True)
class LinearRul:
    """A fitted linear model; it predicts as a native Column expression."""

    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float

    def prediction(self) -> Column:
        expr = F.lit(float(self.intercept))
        for f, w in zip(self.features, self.coefficients):
            expr = expr + F.lit(float(w)) * F.col(f).cast("double")
        return expr

    def terms(self) -> list[tuple[str, float]]:
        return list(zip(self.features, map(float, self.coefficients))) + [("intercept", float(self.intercept))]

    def pipeline(self) -> PipelineModel:
        """The same model in MLlib's format."""
        return expression_pipeline(self.features, PREDICTION, _linear_sql(self.features, self.coefficients, self.intercept))


def fit_linear_rul(train: DataFrame, features: Sequence[str], label: str) -> LinearRul:
    """Least squares with intercept and no penalty; the smallest-norm minimiser.

    Two aggregation passes: the means, then the centered cross-products
    ``X'X`` and ``X'y`` summed as one vector.  Each is one partially
    aggregated scan, and only the ``(p + 1)``-square matrix reaches the
    driver, where a pseudo-inverse solve gives the minimum-norm coefficients
    (a column constant over the rows gets 0).
    """
    require_features(train, features)
    features = list(features)
    cols = {f"_x{i}": F.col(f).cast("double") for i, f in enumerate(features)}
    cols["_y"] = F.col(label).cast("double")
    data = train.select(*[c.alias(name) for name, c in cols.items()])
    names = list(cols)
    means_row = data.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in names]).first()
    n = means_row["_n"]
    if not n:
        raise ValueError("least squares needs at least one row")
    means = np.array([means_row[c] for c in names])
    centered = [F.col(c) - F.lit(float(m)) for c, m in zip(names, means)]
    p = len(features)
    gram = gram_matrix(data, centered)
    # Rounding leaves a constant column with a trace of spread; it explains nothing.
    moves = np.diag(gram)[:p] > 1e-20 * n * np.maximum(1.0, means[:p] ** 2)
    w = np.zeros(p)
    if moves.any():
        w[moves] = np.linalg.pinv(gram[:p, :p][np.ix_(moves, moves)], hermitian=True) @ gram[:p, p][moves]
    intercept = means[p] - float(w @ means[:p]) if p else means[p]
    return LinearRul(tuple(features), tuple(float(v) for v in w), float(intercept))


def in_tree_order(data: DataFrame, features: Sequence[str], label: str, max_depth: int, max_bins: int, seed: int = K.SEED) -> DataFrame:
    """The same rows in the same partitions, each sorted by the leaf of one tree fitted on all of them.

    The trees of a forest split alike, so neighbouring rows then meet the same few nodes in
    each of them, and those nodes' sums stay in the processor's cache while a forest is fitted.
    """
    tree = DecisionTreeRegressor(featuresCol=FEATURE_VECTOR, labelCol=label, predictionCol=PREDICTION, leafCol="_leaf",
                                 maxDepth=max_depth, maxBins=max_bins, seed=seed)
    placed = Pipeline(stages=[_assembler(features), tree]).fit(data).transform(data)
    return placed.sortWithinPartitions("_leaf", *data.columns).select(*data.columns)


def fit_forest_rul(train: DataFrame, features: Sequence[str], label: str,
                   trees: int = K.FOREST_TREES, seed: int = K.SEED, max_depth: int = K.FOREST_DEPTH,
                   max_bins: int = K.FOREST_BINS, rows_per_partition: int = K.FOREST_PARTITION_ROWS,
                   tree_order_above: int | None = None) -> PipelineModel:
    """Bagged regression trees; every split considers all features; each tree sees a bootstrap sample.

    Bootstrap samples are drawn by a row's place in its partition.  Rows are
    therefore dealt out and sorted by their values, into a number of partitions
    that follows from the row count alone, so the same rows and seed give the
    same forest on any machine and from any input layout.  Every partition sends the
    sums of all nodes, so partitions are large.  Above ``tree_order_above`` rows they are put in
    the order of a first tree's leaves, for trees so deep that a feature's sums outgrow the cache.
    Raises ``ValueError`` without rows or where a label is missing.
    """
    require_features(train, features)
    data = train.select(*features, F.col(label).cast("double").alias("_label"))
    columns = [*features, "_label"]
    rows, labels, mean, most = data.select(F.count("*"), F.count(F.nanvl("_label", F.lit(None))), F.avg("_label"), F.max(F.abs("_label"))).first()
    if not rows or labels < rows:
        raise ValueError(f"the forest needs rows that all have a label; {labels} of {rows} have one")
    partitions = max(K.FOREST_MIN_PARTITIONS, -(-rows // rows_per_partition))
    data = data.repartition(partitions, *columns).sortWithinPartitions(*columns)
    if tree_order_above is not None and rows > tree_order_above:
        data = in_tree_order(data, features, "_label", max_depth, max_bins, seed)
    forest = RandomForestRegressor(featuresCol=FEATURE_VECTOR, labelCol="_label", predictionCol=PREDICTION,
                                   numTrees=trees, featureSubsetStrategy="all", bootstrap=True,
                                   subsamplingRate=1.0, seed=seed, maxDepth=max_depth, maxBins=max_bins)
    return PipelineModel([_assembler(features), fit_on_bins(data, features, "_label", forest, rows, mean, most)])


def model_features(model) -> list[str]:
    """The feature names a fitted model was trained on, in its input order."""
    if isinstance(model, (LinearRul, FailureClassifier)):
        return list(model.features)
    stages = model.stages if isinstance(model, PipelineModel) else [model]
    for stage in stages:
        if isinstance(stage, VectorAssembler):
            return list(stage.getInputCols())
    raise ValueError("the model records no feature names; fit it as a pipeline with an assembler")


def output_column(model, param: str, default: str) -> str:
    """The column that a fitted model's last stage writes, by its ``param``; ``default`` for an expression."""
    last = model.stages[-1] if isinstance(model, PipelineModel) else model
    return last.getOrDefault(param) if last.hasParam(param) else default


def terms_frame(spark: SparkSession, terms: list[tuple[str, float]]) -> DataFrame:
    """A (term, coefficient) table of a fitted model."""
    return spark.createDataFrame(terms, "term string, coefficient double")
