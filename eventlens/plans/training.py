"""Training jobs: oversampling, classifiers, novelty detection, the saved
scoring model and the model comparison.

Every job splits first (by host and second, so neighbouring rows of one
second never straddle the split), then fits the z-score and oversamples on
training rows only, so no test row leaks into training.
"""

from __future__ import annotations

import time as clock

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.constants import PC1_THRESHOLD, TARGET_HOSTS, event_columns, ratio_columns
from eventlens.functions.indicators import event_ratios, with_indicators
from eventlens.models import classifiers, evaluate
from eventlens.models.novelty import fit_one_class
from eventlens.models.oversample import smote
from eventlens.models.pca import principal_axes, project
from eventlens.models.prepare import column_moments, split, standardize_exprs, stratified_split
from eventlens.operators.neighbors import knn, majority_vote
from eventlens.plans.activity import evtx_features, host_features, model_table, model_table_from, playbook_features
from eventlens.session import cut_lineage, scratch_path

KEYS = ["time", "host", "is_malicious"]
FEATURES = ratio_columns()
EVENT_FEATURES = event_columns()


class Prepared:
    """A split model table: standardized test rows and standardized,
    oversampled training rows (checkpointed once, reused by every fit),
    and the feature counts that it comes from."""

    def __init__(self, spark: SparkSession, data_dir: str, features=FEATURES, hosts=TARGET_HOSTS,
                 test: float = 0.2, seed: int = 2):
        self.features = list(features)
        self.counts = cut_lineage(host_features(spark, data_dir, hosts))
        table = cut_lineage(split(model_table_from(self.counts), ["host", "time"], test, seed))
        train = table.where(F.col("split") == "train")
        self.moments = column_moments(train, self.features)
        z = standardize_exprs(self.moments)

        def vectors(df):
            return df.select(*KEYS, F.array(*[z[c] for c in self.features]).alias("features"))

        self.test = cut_lineage(vectors(table.where(F.col("split") == "test")))
        # MLlib samples (bagging, split candidates) per partition with a
        # seed, so a fixed partitioning and order keeps fits repeatable.
        grown = smote(vectors(train), KEYS, "is_malicious", "features", k=5, seed=0)
        self.train = cut_lineage(grown.repartition("sample_id").sortWithinPartitions("sample_id"))
        self.rows = self.train.count()


def smote_oversample(spark: SparkSession, data_dir: str, hosts=TARGET_HOSTS) -> DataFrame:
    """Training rows as whole-table z-scores, plus synthetic minority rows
    up to the majority's count."""
    table = cut_lineage(model_table(spark, data_dir, hosts))
    z = standardize_exprs(column_moments(table, FEATURES))
    rows = split(table, ["host", "time"], 0.2, 2).where(F.col("split") == "train")
    vectors = rows.select(*KEYS, F.array(*[z[c] for c in FEATURES]).alias("features"))
    return smote(vectors, KEYS, "is_malicious", "features", k=5, seed=0).select(
        *KEYS, "synthetic", "features")


def _classify(spark: SparkSession, data_dir: str, kind: str, hosts=TARGET_HOSTS) -> DataFrame:
    prep = Prepared(spark, data_dir, hosts=hosts)
    model = classifiers.fit(kind, prep.train, len(prep.features), prep.rows)
    return classifiers.predict(model, prep.test).select(*KEYS, "prediction")


def decision_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of an unpruned Gini decision tree."""
    return _classify(spark, data_dir, "tree")


def logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of L2 logistic regression (C = 1)."""
    return _classify(spark, data_dir, "logistic")


def random_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a 100-tree random forest."""
    return _classify(spark, data_dir, "forest")


def boosted_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of 100 gradient-boosted depth-3 trees."""
    return _classify(spark, data_dir, "boosted")


def kernel_svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of an RBF support-vector classifier."""
    return _classify(spark, data_dir, "svm")


# ---------------------------------------------------------------- saved model

SCORING_KIND = "forest"


def fit_scoring_model(spark: SparkSession, data_dir: str, kind: str = SCORING_KIND,
                      hosts=TARGET_HOSTS):
    """Fit the attack classifier; returns (scoring PipelineModel, Prepared)."""
    prep = Prepared(spark, data_dir, hosts=hosts)
    model = classifiers.fit(kind, prep.train, len(prep.features), prep.rows)
    return classifiers.scoring_pipeline(prep.features, prep.moments, model), prep


def _count_rows(spark: SparkSession, data_dir: str, hosts=TARGET_HOSTS) -> DataFrame:
    """Feature-table rows with indicator sums: what the scoring model reads."""
    return with_indicators(host_features(spark, data_dir, hosts))


def train_attack_classifier(spark: SparkSession, data_dir: str, hosts=TARGET_HOSTS,
                            model_path: str | None = None) -> DataFrame:
    """Fit, save the whole scoring transform (to ``model_path``, which must
    not exist yet, or to a fresh folder below the checkpoint root), and
    report held-out quality per class with macro and weighted means."""
    pipeline, prep = fit_scoring_model(spark, data_dir, hosts=hosts)
    path = model_path or scratch_path(spark, "attack-model")
    pipeline.save(path)
    rows = split(with_indicators(prep.counts), ["host", "time"], 0.2, 2).where(F.col("split") == "test")
    scored = PipelineModel.load(path).transform(rows)
    return evaluate.class_report(scored.select(F.col("is_malicious").alias("label"),
                                               F.col("prediction").cast("int").alias("prediction")))


def model_save_load(spark: SparkSession, data_dir: str, hosts=TARGET_HOSTS) -> DataFrame:
    """Score every row with the fitted model and with its saved copy loaded
    in a new session; both predictions side by side."""
    pipeline, prep = fit_scoring_model(spark, data_dir, hosts=hosts)
    path, table = scratch_path(spark, "saved-model"), scratch_path(spark, "scored-rows")
    pipeline.save(path)
    with_indicators(prep.counts).write.parquet(table)  # both sessions read the same rows
    before = pipeline.transform(spark.read.parquet(table)).select(*KEYS, F.col("prediction").cast("int").alias("before"))
    fresh = spark.newSession()
    loaded = PipelineModel.read().session(fresh).load(path)
    after = loaded.transform(fresh.read.parquet(table)).select(*KEYS, F.col("prediction").cast("int").alias("after"))
    return before.join(after, KEYS).select(*KEYS, "before", "after")


# ---------------------------------------------------------------- comparison

MODEL_KINDS = ("tree", "knn", "logistic", "forest", "boosted")


def _timed(action):
    start = clock.perf_counter()
    result = action()
    return result, max(clock.perf_counter() - start, 1e-9)


def compare_classifiers(spark: SparkSession, data_dir: str, hosts=TARGET_HOSTS) -> DataFrame:
    """Five classifier kinds on two feature sets (event ratios alone, and
    with the attack indicators): held-out accuracy, class-1 precision,
    recall and F1, and fit and predict wall times with the work forced."""
    results = []
    for set_name, feats in (("events", EVENT_FEATURES), ("indicators", FEATURES)):
        prep = Prepared(spark, data_dir, features=feats, hosts=hosts)
        for kind in MODEL_KINDS:
            if kind == "knn":
                def do_fit():
                    return prep.train.select("sample_id", "is_malicious", "features").cache().count()
                _, fit_s = _timed(do_fit)

                def do_predict():
                    near = knn(prep.test, prep.train, 3, "features", KEYS, ["sample_id", "is_malicious"])
                    voted = majority_vote(near, KEYS, "ref_is_malicious")
                    out = prep.test.select(*KEYS).join(voted, KEYS, "left").fillna(0, ["prediction"])
                    return cut_lineage(out)
            else:
                model, fit_s = _timed(lambda: classifiers.fit(kind, prep.train, len(feats), prep.rows))

                def do_predict():
                    return cut_lineage(classifiers.predict(model, prep.test).select(*KEYS, "prediction"))
            predicted, predict_s = _timed(do_predict)
            metrics = evaluate.binary_metrics(predicted.select(F.col("is_malicious").alias("label"), "prediction"))
            m = metrics.first()
            results.append((kind, set_name, m["accuracy"], m["precision"], m["recall"], m["f1"],
                            float(fit_s), float(predict_s)))
    schema = ("model string, feature_set string, accuracy double, precision double, recall double, "
              "f1 double, fit_seconds double, predict_seconds double")
    return spark.createDataFrame(results, schema)


# ---------------------------------------------------------------- novelty

def one_class_novelty(spark: SparkSession, data_dir: str, nu: float = 0.01, hosts=TARGET_HOSTS) -> DataFrame:
    """Fit an RBF one-class detector on benign rows (whole-table z-scores)
    and mark every row +1 (inlier) or -1 (outlier)."""
    table = cut_lineage(model_table(spark, data_dir, hosts))
    z = standardize_exprs(column_moments(table, FEATURES))
    rows = cut_lineage(table.select(*KEYS, F.array(*[z[c] for c in FEATURES]).alias("features")))
    detector = fit_one_class(rows.where(F.col("is_malicious") == 0), "features", len(FEATURES), nu=nu)
    return detector.transform(rows).select(*KEYS, "prediction")


def one_class_holdout(spark: SparkSession, data_dir: str, nu: float = 0.008, test: float = 0.3, seed: int = 2,
                      hosts=TARGET_HOSTS) -> DataFrame:
    """The one-class detector as an attack detector on held-out rows.

    The table is split first. The z-score and the detector are learnt from the
    benign training rows. A test row that it finds novel counts as an attack.
    One row: the four counts, accuracy, and precision, recall and F1 of attacks."""
    table = cut_lineage(stratified_split(cut_lineage(model_table(spark, data_dir, hosts)), KEYS, "is_malicious", test, seed))
    normal = (F.col("split") == "train") & (F.col("is_malicious") == 0)
    z = standardize_exprs(column_moments(table.where(normal), FEATURES))
    rows = table.select("is_malicious", "split", F.array(*[z[c] for c in FEATURES]).alias("features"))
    judged = fit_one_class(rows.where(normal), "features", len(FEATURES), nu=nu).transform(rows.where(F.col("split") == "test"))
    judged = judged.select(F.col("is_malicious").alias("label"), (F.col("prediction") == -1).cast("int").alias("prediction"))
    return evaluate.binary_counts(judged)


# ---------------------------------------------------------------- capture novelty

class CaptureDetector:
    """Scaler, two principal axes and a one-class detector on the axes,
    fitted on one unlabelled capture's feature table and reusable on another."""

    def __init__(self, features: DataFrame, nu: float = 0.01, threshold: float = PC1_THRESHOLD):
        self.threshold = threshold
        ratios = event_ratios(features, EVENT_FEATURES)
        self.moments = column_moments(ratios, EVENT_FEATURES)
        vectors = cut_lineage(self._vectors(ratios))
        self.axes = principal_axes(vectors, "features", len(EVENT_FEATURES), k=2, centred=True)
        pcs = cut_lineage(project(vectors, "features", self.axes).select(F.array("pc1", "pc2").alias("pcs")))
        self.detector = fit_one_class(pcs, "pcs", 2, nu=nu, out="novelty")

    def _vectors(self, ratios: DataFrame) -> DataFrame:
        z = standardize_exprs(self.moments)
        return ratios.withColumn("features", F.array(*[z[c] for c in EVENT_FEATURES]))

    def transform(self, features: DataFrame) -> DataFrame:
        """Adds pc1, pc2, ``component_outlier`` (pc1 above the threshold) and
        ``novelty`` (+1 inlier, -1 outlier)."""
        scored = project(self._vectors(event_ratios(features, EVENT_FEATURES)), "features", self.axes)
        scored = scored.withColumn("pcs", F.array("pc1", "pc2"))
        flagged = self.detector.transform(scored)
        return (flagged.withColumn("component_outlier", F.col("pc1") > self.threshold)
                .drop("features", "pcs", "novelty_score"))


def _counts_only(features: DataFrame) -> DataFrame:
    return features.select("time", "host", "total_events", *EVENT_FEATURES)


def evtx_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged rows of the unlabelled EVTX feature table: one-sided first
    component outliers and one-class novelties on the two components, with
    the row's counts, components and both flags."""
    features = cut_lineage(_counts_only(evtx_features(spark, data_dir)))
    detector = CaptureDetector(features)
    scored = detector.transform(features)
    hits = scored.where(F.col("component_outlier") | (F.col("novelty") == -1))
    return hits.select("time", "host", "total_events", *EVENT_FEATURES, "pc1", "pc2",
                       "component_outlier", "novelty")


def evtx_capture_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every playbook-capture feature row scored by the scaler, components
    and detector fitted on the EVTX capture."""
    detector = CaptureDetector(cut_lineage(_counts_only(evtx_features(spark, data_dir))))
    second = playbook_features(spark, data_dir)
    return detector.transform(_counts_only(second)).select(
        "time", "host", "total_events", "pc1", "pc2", "component_outlier", "novelty")
