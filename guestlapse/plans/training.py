"""Category codes, feature vectors, SMOTE oversampling, class weights and the logistic churn model.

Category codes come from ``StringIndexer`` fitted on the training split
(alphabetical, unseen values fail).  SMOTE finds each base row's exact nearest
churned neighbours in cells of similar guests.  The model is a weighted, L2-penalised logistic regression (C = 1 on
unscaled features), fitted by Newton's method on Spark aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlapse import config, schemas
from guestlapse.functions.hashing import uniform
from guestlapse.operators.neighbours import nearest_rows
from guestlapse.operators.ranking import checkpoint, with_position
from guestlapse.plans import evaluation, features, splits
from guestlapse.session import run_dir, work_dir
from guestlapse.sources.csv_io import read_csv
from guestlapse.sources.tables import read_table

CATEGORY_COLUMNS = ("job_category", "value_tier")
NUMERIC_FEATURES = config.MODEL_FEATURES[:15]


# --- category codes -----------------------------------------------------------------------------


def fit_category_codes(train: DataFrame) -> PipelineModel:
    """Alphabetical codes per category column, learned from the training rows only."""
    stages = [
        StringIndexer(inputCol=c, outputCol=f"{c}_index", stringOrderType="alphabetAsc", handleInvalid="error")
        for c in CATEGORY_COLUMNS
    ]
    return Pipeline(stages=stages).fit(train.select(*CATEGORY_COLUMNS))


def encode(codes: PipelineModel, df: DataFrame) -> DataFrame:
    """Add job_category_encoded and value_tier_encoded; a value unseen in training fails the job."""
    out = codes.transform(df)
    for c in CATEGORY_COLUMNS:
        out = out.withColumn(f"{c}_encoded", F.col(f"{c}_index").cast("int")).drop(f"{c}_index")
    return out


def label_encode(master: DataFrame, assignment: DataFrame) -> tuple[DataFrame, PipelineModel]:
    rows = master.join(assignment.select("customer_id", "split"), "customer_id")
    codes = fit_category_codes(rows.where(F.col("split") == "train"))
    encoded = encode(codes, rows).select("customer_id", "split", "job_category_encoded", "value_tier_encoded")
    return encoded, codes


# --- feature vectors ------------------------------------------------------------------------------


def feature_array() -> Column:
    return F.array(*[F.col(c).cast("double") for c in config.MODEL_FEATURES])


def assemble_features(encoded_master: DataFrame) -> DataFrame:
    """customer_id, is_churned and the 17 unscaled features in model order (nulls kept in place)."""
    return encoded_master.select("customer_id", "is_churned", feature_array().alias("features"))


# --- SMOTE ---------------------------------------------------------------------------------------


def _truncate_integer_features(arr: Column) -> Column:
    ints = set(config.INTEGER_FEATURES)
    return F.transform(
        arr,
        lambda v, i: F.when(i.isin(*ints), F.when(v < 0, F.ceil(v)).otherwise(F.floor(v)).cast("double")).otherwise(v),
    )


def exact_neighbours(bases: DataFrame, pool: DataFrame, k: int = config.SMOTE_NEIGHBOURS) -> DataFrame:
    """The k nearest pool rows (other than itself) of every base row; see ``nearest_rows``."""
    return nearest_rows(bases, pool, k)


def smote_oversample(
    train_rows: DataFrame, seed: int = config.SEED, ratio: float = config.SMOTE_TARGET_RATIO, neighbours=None
) -> DataFrame:
    """All training rows (is_synthetic false) plus max(0, floor(ratio * active) - churned) synthetic churned rows.

    Each churned row with complete features is a base for q or q + 1 synthetic
    rows (k = q * bases + r; the r extra go to the first r bases in seeded hash
    order).  A synthetic row is x + u (y - x) for one of x's 5 nearest churned
    neighbours y and one u in [0, 1), both drawn from seeded hashes; the
    integer-valued features are then truncated toward zero.  ``neighbours``
    replaces the exact neighbour search (e.g. with an approximate one).
    """
    spark = train_rows.sparkSession
    work_dir(spark)  # checkpoints below need the shared folder
    counts = {r["is_churned"]: r["n"] for r in train_rows.groupBy("is_churned").agg(F.count(F.lit(1)).alias("n")).collect()}
    active, churned = counts.get(0, 0), counts.get(1, 0)
    k = max(0, int(ratio * active) - churned)
    original = train_rows.withColumn("is_synthetic", F.lit(False))
    if k == 0:
        return original
    complete = F.forall("features", lambda v: v.isNotNull())
    minority = train_rows.where((F.col("is_churned") == 1) & complete).select(F.col("customer_id").alias("_id"), "features")
    ranked = with_position(minority.withColumn("_draw", uniform(seed, "smote_base", F.col("_id"))), [F.col("_draw"), F.col("_id")])
    n_bases = ranked.select(F.coalesce(F.max("position"), F.lit(0))).first()[0]
    if n_bases < 2:
        return original
    q, r = divmod(k, n_bases)
    ranked = ranked.withColumn("_children", F.lit(q) + F.when(F.col("position") <= r, 1).otherwise(0)).where("_children > 0")
    ranked = checkpoint(ranked)
    find = neighbours or exact_neighbours
    neighbours = checkpoint(find(ranked.select("_id", "features"), minority))
    n_count = neighbours.groupBy("_id").agg(F.count(F.lit(1)).alias("_m"))
    children = ranked.join(n_count, "_id").select(
        "_id", "features", "_m", F.explode(F.sequence(F.lit(1), F.col("_children"))).alias("_child")
    )
    children = children.withColumn(
        "rank", (F.floor(uniform(seed, "smote_neighbour", F.col("_id"), F.col("_child")) * F.col("_m")) + 1).cast("int")
    ).withColumn("_u", uniform(seed, "smote_gap", F.col("_id"), F.col("_child")))
    paired = children.join(neighbours.select("_id", "rank", "n_features"), ["_id", "rank"])
    mixed = F.zip_with(F.col("features"), F.col("n_features"), lambda x, y: x + F.col("_u") * (y - x))
    synthetic = paired.select(
        F.lit(None).cast("long").alias("customer_id"),
        F.lit(1).alias("is_churned"),
        _truncate_integer_features(mixed).alias("features"),
        F.lit(True).alias("is_synthetic"),
    )
    return original.unionByName(synthetic)


def class_weights(rows: DataFrame) -> DataFrame:
    """Balanced weights: n / (2 * rows of the class)."""
    per_class = rows.groupBy("is_churned").agg(F.count(F.lit(1)).alias("rows"))
    n = rows.select(F.count(F.lit(1))).scalar()
    return per_class.withColumn("weight", n / (F.lit(2.0) * F.col("rows")))


def class_balance(before: DataFrame, after: DataFrame) -> DataFrame:
    def stage(name: str, df: DataFrame) -> DataFrame:
        agg = df.agg(F.count_if(F.col("is_churned") == 0).alias("active"), F.count_if(F.col("is_churned") == 1).alias("churned"))
        return agg.select(F.lit(name).alias("stage"), "active", "churned", F.try_divide(F.col("churned").cast("double"), F.col("active")).alias("ratio"))

    return stage("before_oversampling", before).unionByName(stage("after_oversampling", after))


# --- logistic regression ------------------------------------------------------------------------------


class ChurnModel:
    """A fitted logistic churn model: intercept and one coefficient per model feature.

    It is stored as a small Parquet table of (term, coefficient, stand_in) and applied
    as a plain column expression, so scoring stays inside whole-stage codegen.  A
    feature's stand-in, its mean over the training rows, takes the place of a null.
    """

    def __init__(
        self,
        intercept: float,
        coefficients: list[float],
        iterations: int = 0,
        stand_ins: list[float] | None = None,
        names: Sequence[str] = config.MODEL_FEATURES,
    ):
        self.names = tuple(names)
        self.intercept = float(intercept)
        self.coefficients = [float(c) for c in coefficients]
        self.iterations = iterations
        self.stand_ins = [float(v) for v in stand_ins or [0.0] * len(self.coefficients)]

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept)] + list(zip(self.names, self.coefficients))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(*term, stand_in) for term, stand_in in zip(self.terms(), [None, *self.stand_ins])]
        spark.createDataFrame(rows, "term string, coefficient double, stand_in double").coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, names: Sequence[str] = config.MODEL_FEATURES) -> ChurnModel:
        # The model has one row per feature, so bringing it to the driver is bounded.
        terms = {r["term"]: r for r in spark.read.parquet(path).collect()}
        features = [terms[f] for f in names]
        return cls(terms["intercept"]["coefficient"], [f["coefficient"] for f in features], stand_ins=[f["stand_in"] for f in features], names=names)

    def logit(self, features: Column) -> Column:
        z = F.lit(self.intercept)
        for i, b in enumerate(self.coefficients):
            z = z + F.lit(b) * features[i]
        return z

    def probability(self, features: Column) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.logit(features)))


def weighted_rows(rows: DataFrame) -> DataFrame:
    """Rows with complete features and their balanced class weights (computed over all rows)."""
    weights = class_weights(rows).select("is_churned", "weight")
    usable = rows.where(F.forall("features", lambda v: v.isNotNull()))
    return usable.join(F.broadcast(weights), "is_churned").select(
        F.col("is_churned").cast("double").alias("label"), "features", "weight"
    )


def packed_rows(data: DataFrame) -> DataFrame:
    """Label, weight and features of the rows as matrices of doubles, one per batch of rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                features = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                matrix = np.column_stack([batch.column("label").to_numpy(), batch.column("weight").to_numpy(), features])
                yield pa.RecordBatch.from_arrays([pa.array([len(batch)]), pa.array([matrix.tobytes()], pa.binary())], ["n", "matrix"])

    return data.select("label", "weight", "features").mapInArrow(pack, "n long, matrix binary")


def _newton_sums(packed: DataFrame, beta: Sequence[float]) -> tuple[float, np.ndarray, np.ndarray]:
    """Objective, gradient and Hessian of the weighted log-loss at beta, in one pass over ``packed_rows``.

    Each task adds up its matrices to one vector of d² + d + 1 sums for d coefficients, and
    ``Summarizer.sum`` adds those on the executors, so the driver receives a fixed-size
    vector whatever the number of rows.
    """
    beta = np.array(beta, float)
    d = len(beta)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + d + d * d)
        for batch in batches:
            for n, matrix in zip(batch.column("n").to_pylist(), batch.column("matrix")):
                rows = np.frombuffer(matrix.as_buffer()).reshape(n, d + 1)
                label, weight = rows[:, 0], rows[:, 1]
                x = np.column_stack([np.ones(n), rows[:, 2:]])
                z = x @ beta
                small = np.exp(-np.abs(z))
                p = np.where(z >= 0, 1.0, small) / (1.0 + small)
                total[0] += weight @ (np.maximum(z, 0.0) + np.log1p(small) - label * z)
                total[1 : d + 1] += (weight * (p - label)) @ x
                total[d + 1 :] += ((x * (weight * small / (1.0 + small) ** 2)[:, None]).T @ x).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["sums"])

    sums = packed.mapInArrow(add, "sums array<double>").select(array_to_vector("sums").alias("sums"))
    total = sums.select(Summarizer.sum(F.col("sums")).alias("s")).first()["s"].toArray()
    return float(total[0]), total[1 : d + 1], total[d + 1 :].reshape(d, d)


def fit_logistic(
    rows: DataFrame, c: float = 1.0, max_iter: int = 100, tol: float = 1e-10, names: Sequence[str] = config.MODEL_FEATURES
) -> ChurnModel:
    """Minimise sum(weight * log-loss) + ||beta||^2 / (2 C); intercept free, features unscaled.

    Newton's method with step halving: each step is one aggregation pass over the
    rows that returns the objective, gradient and Hessian, all bounded by the
    number of features.  Newton steps do not depend on feature scale, so the
    unscaled spend and recency columns need no standardisation, and the exact
    minimiser is reached in a few dozen passes.  ``names`` are those of the features.
    """
    data = packed_rows(weighted_rows(rows)).persist()
    d = len(names)
    penalty = np.eye(d + 1) / c
    penalty[0, 0] = 0.0
    beta = np.zeros(d + 1)
    j, g, h = _newton_sums(data, beta)
    obj = j + 0.5 * beta @ penalty @ beta
    iterations = 0
    for iterations in range(1, max_iter + 1):
        grad = g + penalty @ beta
        hess = h + penalty
        step = np.linalg.solve(hess, grad)
        t = 1.0
        while True:
            cand = beta - t * step
            j2, g2, h2 = _newton_sums(data, cand)
            obj2 = j2 + 0.5 * cand @ penalty @ cand
            if obj2 <= obj + 1e-12 * abs(obj) or t < 1e-8:
                break
            t *= 0.5
        converged = np.max(np.abs(cand - beta)) <= tol * (1.0 + np.max(np.abs(cand)))
        beta, obj, g, h = cand, obj2, g2, h2
        if converged:
            break
    else:
        raise RuntimeError(f"the fit did not converge in {max_iter} steps")
    data.unpersist()
    means = rows.agg(*[F.coalesce(F.avg(F.col("features")[i]), F.lit(0.0)) for i in range(d)]).first()
    return ChurnModel(beta[0], list(beta[1:]), iterations, list(means), names)


def coefficients(model: ChurnModel) -> DataFrame:
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(model.terms(), "term string, coefficient double")


def score(model: ChurnModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Add churn_probability (class 1) and predicted_churn (probability > 0.5).

    Every row is scored: a missing feature (an unknown age, or an engagement score
    undefined for a check-in on the day after the reference date) counts as the model's
    stand-in for it.
    """
    filled = F.array(*[F.coalesce(F.col("features")[i], F.lit(v)) for i, v in enumerate(model.stand_ins)])
    out = rows.withColumn("_filled", filled).select(*keep, model.probability(F.col("_filled")).alias("churn_probability"))
    return out.withColumn("predicted_churn", (F.col("churn_probability") > config.PROBABILITY_THRESHOLD).cast("int"))


# --- composed jobs ------------------------------------------------------------------------------------


def prepare_model_inputs(spark: SparkSession, master: DataFrame, assignment: DataFrame, out_dir: str, seed: int = config.SEED):
    """Encode, assemble and oversample; write model inputs per split and the fitted codes.

    Returns (model inputs read back from storage, codes).
    """
    rows = master.join(assignment.select("customer_id", "split"), "customer_id")
    codes = fit_category_codes(rows.where(F.col("split") == "train"))
    codes.write().overwrite().save(f"{out_dir}/category_codes")
    assembled = encode(codes, rows).select("split", "customer_id", "is_churned", feature_array().alias("features"))
    assembled.write.mode("overwrite").parquet(f"{out_dir}/assembled")
    assembled = spark.read.parquet(f"{out_dir}/assembled")
    train = smote_oversample(assembled.where(F.col("split") == "train").drop("split"), seed).withColumn("split", F.lit("train"))
    rest = assembled.where(F.col("split") != "train").withColumn("is_synthetic", F.lit(False))
    inputs = train.unionByName(rest).select("split", "customer_id", "is_churned", "features", "is_synthetic")
    inputs.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/model_inputs")
    return spark.read.parquet(f"{out_dir}/model_inputs").select(
        "split", "customer_id", "is_churned", "features", "is_synthetic"
    ), codes


def train_and_evaluate(spark: SparkSession, inputs: DataFrame, out_dir: str, model_name: str = "logistic_regression") -> DataFrame:
    """Fit on the oversampled training rows, save the model, write validation curves and report metrics."""
    model = fit_logistic(inputs.where(F.col("split") == "train"))
    model.save(spark, f"{out_dir}/model")
    val = inputs.where(F.col("split") == "validation")
    scored = score(model, val, ["is_churned"]).select(
        F.lit(model_name).alias("model_name"), F.col("is_churned").alias("actual"), F.col("churn_probability").alias("score")
    )
    scored.write.mode("overwrite").parquet(f"{out_dir}/validation_scores")
    scored = spark.read.parquet(f"{out_dir}/validation_scores")
    evaluation.roc_curve(scored).write.mode("overwrite").parquet(f"{out_dir}/roc_curve")
    evaluation.pr_curve(scored).write.mode("overwrite").parquet(f"{out_dir}/pr_curve")
    evaluation.confusion_matrix(scored).write.mode("overwrite").parquet(f"{out_dir}/confusion_matrix")
    metrics = evaluation.binary_metrics(scored).join(evaluation.roc_auc(scored).select("model_name", "roc_auc"), "model_name")
    return metrics.select(
        F.lit("validation").alias("split"), "rows", "precision", "recall", "f1", "accuracy", "roc_auc"
    )


def model_ready(spark: SparkSession, customers: DataFrame, bookings: DataFrame, folder: str, as_of=config.DEFAULT_AS_OF):
    """Master saved as CSV, split, encoded and oversampled under ``folder``."""
    splits.build_master_dataset(spark, customers, bookings, f"{folder}/master", as_of)
    assignment = splits.split_master_dataset(spark, f"{folder}/master", f"{folder}/splits")
    master = read_csv(spark, f"{folder}/master", schemas.MASTER)
    inputs, codes = prepare_model_inputs(spark, master, assignment, folder)
    return master, assignment, inputs, codes


def _model_ready(spark: SparkSession, tables_dir: str, folder: str):
    return model_ready(spark, read_table(spark, tables_dir, "customers"), read_table(spark, tables_dir, "bookings"), folder)


def _stratified(spark: SparkSession, tables_dir: str):
    master = features.master_dataset_job(spark, tables_dir)
    return master, splits.stratified_split(master)


def label_encode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    master, assignment = _stratified(spark, tables_dir)
    encoded, codes = label_encode(master, assignment)
    codes.write().overwrite().save(f"{run_dir(spark, 'label_encode')}/category_codes")
    return encoded


def assemble_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    master, assignment = _stratified(spark, tables_dir)
    codes = fit_category_codes(master.join(assignment.where(F.col("split") == "train"), "customer_id"))
    return assemble_features(encode(codes, master))


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature vectors of the stratified split's training rows, stored once."""
    master, assignment = _stratified(spark, tables_dir)
    folder = run_dir(spark, "training_rows")
    rows = master.join(assignment.select("customer_id", "split"), "customer_id")
    codes = fit_category_codes(rows.where(F.col("split") == "train"))
    train = assemble_features(encode(codes, rows.where(F.col("split") == "train")))
    train.write.mode("overwrite").parquet(f"{folder}/train")
    return spark.read.parquet(f"{folder}/train")


def smote_oversample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smote_oversample(training_rows(spark, tables_dir))


def class_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_weights(smote_oversample(training_rows(spark, tables_dir)))


def class_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    before = training_rows(spark, tables_dir)
    return class_balance(before, smote_oversample(before))


def fit_churn_logistic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = smote_oversample(training_rows(spark, tables_dir))
    model = fit_logistic(rows)
    model.save(spark, f"{run_dir(spark, 'fit_churn_logistic')}/model")
    return coefficients(model)


def preprocess_training_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model_ready(spark, tables_dir, run_dir(spark, "preprocess_training_data"))[2]


def train_churn_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_dir(spark, "train_churn_model")
    inputs = _model_ready(spark, tables_dir, folder)[2]
    return train_and_evaluate(spark, inputs, folder)


def score_customers(spark: SparkSession, master: DataFrame, model_dir: str) -> DataFrame:
    """Score every master row with the saved model and category codes, both loaded from storage."""
    codes = PipelineModel.load(f"{model_dir}/category_codes")
    model = ChurnModel.load(spark, f"{model_dir}/model")
    rows = encode(codes, master).select("customer_id", feature_array().alias("features"))
    return score(model, rows, ["customer_id"])


def score_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_dir(spark, "score_customers")
    master, _, inputs, _ = _model_ready(spark, tables_dir, folder)
    train_and_evaluate(spark, inputs, folder)
    return score_customers(spark, master, folder)
