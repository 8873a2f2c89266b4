"""Helpers the operators share: lineage cuts, bounded training samples, logistic calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmerge.session import checkpoint_root


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Save df in the shared checkpoint folder, so a lost executor costs no earlier stage."""
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the key's decimal text falls into one of the folds."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds == fold


def _hash_bound(share: float) -> int:
    """The 64-bit hash up to which the given share of all hashes lies, however small it is."""
    return int(share * (1 << 64)) - (1 << 63) - 1 if share < 1 else (1 << 63) - 1


def sample_classes(rows: DataFrame, label: str, key: str, per_class: int) -> tuple[DataFrame, dict]:
    """About per_class rows of each label, chosen by a hash of key, and each label's weight.

    A label with fewer rows keeps all of them.  The weight is the number of
    rows one sampled row stands for.  Rows with a NULL label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    share = {k: min(1.0, per_class / n) for k, n in counts.items()}
    keep = F.lit(False)
    for k, s in share.items():
        keep = F.when(F.col(label) == k, F.xxhash64(F.lit("sample"), key) <= _hash_bound(s)).otherwise(keep)
    return rows.where(keep), {k: 1 / s for k, s in share.items()}


def sample_labelled(docs: DataFrame, labels: DataFrame, text: str, label: str, key: str,
                    per_class: int) -> tuple[DataFrame, dict]:
    """(text, label, key) of about per_class documents of each label, and each label's weight.

    The keys are chosen among the labels by a hash, so only the chosen
    documents' texts are gathered: the labels sent to every task number about
    per_class for each class, however many there are.  A label with fewer keys
    keeps all of them.  The weight is the number of keys one sampled key stands
    for.  Repeated label rows count once; NULL labels, keys and texts are left out.
    """
    rows = labels.select(F.col(label).cast("int").alias("label"), F.col(key).alias("key")).dropna().distinct()
    chosen, weights = sample_classes(rows, "label", "key", per_class)
    texts = docs.select(F.col(text).alias("text"), F.col(key).alias("key")).where(F.col("text").isNotNull())
    return texts.join(F.broadcast(chosen), "key").select("text", "label", "key"), weights


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> tuple:
    """Weighted ridge logistic regression by Newton's method: (mean, scale, coefficients).

    With one label only, or no rows, the result predicts that label's smoothed share.
    """
    x = np.asarray(x, float)
    mean = x.mean(0) if len(y) else np.zeros(x.shape[1])
    scale = np.maximum(x.std(0), 1e-9) if len(y) else np.ones(x.shape[1])
    z = np.hstack([np.clip((x - mean) / scale, -8, 8), np.ones((len(y), 1))])
    total = max(weight.sum(), 1.0)
    share = ((weight * y).sum() + 0.5) / (weight.sum() + 1)
    beta = np.zeros(z.shape[1])
    beta[-1] = np.log(share / (1 - share))
    if len(set(y.tolist())) == 2:
        penalty = np.diag([ridge] * x.shape[1] + [1e-9])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(z @ beta, -30, 30)))
            gradient = z.T @ (weight * (y - p)) / total - penalty @ beta
            hessian = (z * (weight * p * (1 - p))[:, None]).T @ z / total + penalty + 1e-9 * np.eye(len(beta))
            step = np.linalg.solve(hessian, gradient)
            beta = beta + step * min(1.0, 4 / max(np.abs(step).max(), 1e-12))
            if np.abs(step).max() < 1e-7:
                break
    return mean, scale, beta


def predict_logistic(model: tuple, x: np.ndarray) -> np.ndarray:
    mean, scale, beta = model
    z = np.clip((x - mean) / scale, -8, 8)
    return 1 / (1 + np.exp(-np.clip(z @ beta[:-1] + beta[-1], -30, 30)))
