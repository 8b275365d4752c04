"""Preparation, evaluation and neighbour jobs over the model table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.constants import PC1_THRESHOLD, TARGET_HOSTS, ratio_columns
from eventlens.models import evaluate
from eventlens.models.pca import principal_axes, project
from eventlens.models.prepare import min_max_scale, split, standardize, stratified_split
from eventlens.operators.neighbors import knn, majority_vote
from eventlens.plans.activity import MODEL_TABLE_SQL
from eventlens.plans.activity import model_table as _model_table
from eventlens.session import cut_lineage

KEYS = ["time", "host", "is_malicious"]
FEATURES = ratio_columns()
KNN_SPLIT_TIME = 43200


def model_table(spark: SparkSession, data_dir: str, hosts=TARGET_HOSTS) -> DataFrame:
    """The model table, written once to the checkpoint folder: these jobs
    read it at least twice (statistics, then the transform), and it is far
    smaller than the raw logs it is derived from."""
    return cut_lineage(_model_table(spark, data_dir, hosts))


def min_max_scaled_features(spark: SparkSession, data_dir: str, hosts=TARGET_HOSTS) -> DataFrame:
    """Each ratio feature rescaled to [0, 1] over the whole table, 3 places."""
    table = model_table(spark, data_dir, hosts)
    scaled = min_max_scale(table, FEATURES)
    return scaled.select(*KEYS, *[f"{c}_scaled" for c in FEATURES])


MIN_MAX_SCALED_FEATURES_SQL = f"""
SELECT time, host, is_malicious, {', '.join(
    f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.5 ELSE round(({c} - min({c}) OVER ()) / "
    f"(max({c}) OVER () - min({c}) OVER ()), 3) END AS {c}_scaled" for c in FEATURES)}
FROM ({MODEL_TABLE_SQL}) m
"""


def standardize_features(spark: SparkSession, data_dir: str, hosts=TARGET_HOSTS) -> DataFrame:
    """Each ratio feature as a z-score with the population deviation."""
    table = model_table(spark, data_dir, hosts)
    return standardize(table, FEATURES).select(*KEYS, *FEATURES)


STANDARDIZE_FEATURES_SQL = f"""
SELECT time, host, is_malicious, {', '.join(
    f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
    for c in FEATURES)}
FROM ({MODEL_TABLE_SQL}) m
"""


def _standardized_vectors(spark: SparkSession, data_dir: str, hosts=TARGET_HOSTS, keep=()):
    table = model_table(spark, data_dir, hosts)
    z = standardize(table, FEATURES, prefix="z_")
    return z.select(*KEYS, *keep, F.array(*[F.col(f"z_{c}") for c in FEATURES]).alias("features"))


def feature_pca(spark: SparkSession, data_dir: str, hosts=TARGET_HOSTS) -> DataFrame:
    """Standardized rows projected on their first two principal axes; each
    axis signed so its largest-magnitude loading is positive."""
    rows = _standardized_vectors(spark, data_dir, hosts)
    axes = principal_axes(rows, "features", len(FEATURES), k=2, centred=True)
    return project(rows, "features", axes).select(*KEYS, "pc1", "pc2")


def pca_outlier_rows(spark: SparkSession, data_dir: str, threshold: float = PC1_THRESHOLD,
                     hosts=TARGET_HOSTS) -> DataFrame:
    """Model-table rows whose first component exceeds ``threshold``.

    The component is computed on the same row as the ratios, so the flagged
    rows need no join back to the table."""
    rows = _standardized_vectors(spark, data_dir, hosts, keep=["total_events", *FEATURES])
    axes = principal_axes(rows, "features", len(FEATURES), k=1, centred=True)
    flagged = project(rows, "features", axes, names=("pc1",)).where(F.col("pc1") > threshold)
    return flagged.select(*KEYS, "pc1", "total_events", *FEATURES)


def novelty_metrics(spark: SparkSession, data_dir: str, threshold: float = PC1_THRESHOLD,
                    hosts=TARGET_HOSTS) -> DataFrame:
    """Component outliers scored against labels with attack (-1) positive."""
    pcs = feature_pca(spark, data_dir, hosts)
    recoded = pcs.select(F.when(F.col("pc1") > threshold, -1).otherwise(1).alias("prediction"),
                         F.when(F.col("is_malicious") == 1, -1).otherwise(1).alias("label"))
    return evaluate.binary_metrics(recoded, "label", "prediction", positive=-1, negative=1)


def _hash_unit_sql(seed: int, *cols: str) -> str:
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), chr(0))" for c in cols)
    return (f"(CAST(('0x' || substr(sha256(concat_ws(chr(1), '{seed}', {parts})), 1, 13)) AS UBIGINT)"
            f" / CAST(16 AS DOUBLE) ^ 13)")


def train_test_split(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 2,
                     hosts=TARGET_HOSTS) -> DataFrame:
    """Reproducible split keeping rows of one (host, second) together."""
    return split(_model_table(spark, data_dir, hosts), ["host", "time"], test, seed).select(*KEYS, "split")


TRAIN_TEST_SPLIT_SQL = f"""
SELECT time, host, is_malicious, CASE WHEN {_hash_unit_sql(2, 'host', 'time')} < 0.2 THEN 'test' ELSE 'train' END AS split
FROM ({MODEL_TABLE_SQL}) m
"""


def stratified_split_job(spark: SparkSession, data_dir: str, test: float = 0.3, seed: int = 2,
                         hosts=TARGET_HOSTS) -> DataFrame:
    """Reproducible split that keeps each label's share."""
    table = model_table(spark, data_dir, hosts)
    return stratified_split(table, KEYS, "is_malicious", test, seed).select(*KEYS, "split")


STRATIFIED_SPLIT_SQL = f"""
WITH u AS (SELECT time, host, is_malicious, {_hash_unit_sql(2, 'time', 'host', 'is_malicious')} AS u
           FROM ({MODEL_TABLE_SQL}) m),
r AS (SELECT *, row_number() OVER (PARTITION BY is_malicious ORDER BY u, time, host, is_malicious) - 1 AS pos,
             count(*) OVER (PARTITION BY is_malicious) AS n FROM u)
SELECT time, host, is_malicious, CASE WHEN pos < round(n * 0.3) THEN 'test' ELSE 'train' END AS split FROM r
"""


def _fixed_predictions(spark: SparkSession, data_dir: str, hosts=TARGET_HOSTS) -> DataFrame:
    """The fixed test model over the model table: attack when the event-1
    ratio exceeds 0.4."""
    table = _model_table(spark, data_dir, hosts)
    return table.select(F.col("is_malicious").alias("label"),
                        F.when(F.col("event_1") > 0.4, 1).otherwise(0).alias("prediction"))


def confusion_matrix(spark: SparkSession, data_dir: str, hosts=TARGET_HOSTS) -> DataFrame:
    return evaluate.confusion(_fixed_predictions(spark, data_dir, hosts))


_FIXED_SQL = f"SELECT is_malicious AS label, CASE WHEN event_1 > 0.4 THEN 1 ELSE 0 END AS prediction FROM ({MODEL_TABLE_SQL}) m"

CONFUSION_MATRIX_SQL = f"""
WITH p AS ({_FIXED_SQL}), g AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(label, prediction))
SELECT g.label, g.prediction, CAST(count(p.label) AS BIGINT) AS row_count
FROM g LEFT JOIN p ON p.label = g.label AND p.prediction = g.prediction GROUP BY g.label, g.prediction
"""


def binary_metrics(spark: SparkSession, data_dir: str, hosts=TARGET_HOSTS) -> DataFrame:
    return evaluate.binary_metrics(_fixed_predictions(spark, data_dir, hosts))


_CELLS_SQL = f"""
SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
FROM ({_FIXED_SQL}) p
"""

BINARY_METRICS_SQL = f"""
WITH c AS ({_CELLS_SQL}),
m AS (SELECT (tp + tn) / (tp + tn + fp + fn)::DOUBLE AS accuracy,
             CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp)::DOUBLE END AS precision,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn)::DOUBLE END AS recall FROM c)
SELECT accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""


def class_report(spark: SparkSession, data_dir: str, hosts=TARGET_HOSTS) -> DataFrame:
    return evaluate.class_report(_fixed_predictions(spark, data_dir, hosts))


CLASS_REPORT_SQL = f"""
WITH c AS ({_CELLS_SQL}),
k AS (SELECT CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn)::DOUBLE END AS p0,
             CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp)::DOUBLE END AS r0, tn + fp AS s0,
             CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp)::DOUBLE END AS p1,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn)::DOUBLE END AS r1, tp + fn AS s1 FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
                CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM k)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(s0 + s1 AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1),
                 (f0 * s0 + f1 * s1) / (s0 + s1), CAST(s0 + s1 AS BIGINT) FROM f
"""


def _knn_prediction(spark: SparkSession, data_dir: str, exact: bool, k: int = 3,
                    split_time: int = KNN_SPLIT_TIME, hosts=TARGET_HOSTS) -> DataFrame:
    table = model_table(spark, data_dir, hosts).select(
        *KEYS, F.array(*[F.col(c) for c in FEATURES]).alias("vec"))
    train = table.where(F.col("time") < split_time)
    test = table.where(F.col("time") >= split_time)
    near = knn(test, train, k, "vec", KEYS, KEYS, exact=exact)
    voted = majority_vote(near, KEYS, "ref_is_malicious")
    # A test row with no training rows at all still gets a prediction (0).
    return (test.select(*KEYS).join(voted, KEYS, "left")
            .select(*KEYS, F.coalesce(F.col("prediction"), F.lit(0)).cast("int").alias("prediction")))


def knn_predict(spark: SparkSession, data_dir: str, k: int = 3, hosts=TARGET_HOSTS) -> DataFrame:
    """Later rows labelled by majority vote of their k nearest earlier rows
    (exact search, ties by time, host and label)."""
    return _knn_prediction(spark, data_dir, exact=True, k=k, hosts=hosts)


def approx_knn_predict(spark: SparkSession, data_dir: str, k: int = 3, hosts=TARGET_HOSTS) -> DataFrame:
    """The same vote with neighbours from the nearest cells only (one
    pass, no exactness pass)."""
    return _knn_prediction(spark, data_dir, exact=False, k=k, hosts=hosts)


KNN_PREDICT_SQL = f"""
WITH m AS ({MODEL_TABLE_SQL}),
tr AS (SELECT * FROM m WHERE time < {KNN_SPLIT_TIME}), te AS (SELECT * FROM m WHERE time >= {KNN_SPLIT_TIME}),
d AS (SELECT te.time, te.host, te.is_malicious, tr.is_malicious AS l,
        row_number() OVER (PARTITION BY te.time, te.host, te.is_malicious
          ORDER BY {' + '.join(f'(te.{c} - tr.{c}) * (te.{c} - tr.{c})' for c in FEATURES)},
                   tr.time, tr.host, tr.is_malicious) AS rn
      FROM te, tr)
SELECT time, host, is_malicious, CAST(CASE WHEN 2 * sum(l) > count(*) THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM d WHERE rn <= 3 GROUP BY time, host, is_malicious
"""
