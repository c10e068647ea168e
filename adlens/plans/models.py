"""Model jobs: win probability of bids."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from adlens import tables
from adlens.operators import win_model
from adlens.session import new_job_dir

log = logging.getLogger(__name__)


def train_win_model(log_df: DataFrame, model_path: str,
                    metrics_path: str | None = None) -> tuple[PipelineModel, float]:
    """Fit the win model on auction entries, save it and return it with its training AUC.

    With ``metrics_path`` the AUC is also written there as one JSON record
    (model path, training rows, AUC).
    """
    feats = win_model.features(win_model.auction_entries(log_df))
    model = win_model.fit(feats)
    model.write().overwrite().save(model_path)
    scored = win_model.score(model, feats)
    training_auc = win_model.auc(scored)
    log.info("win model saved to %s; training AUC %.4f", model_path, training_auc)
    if metrics_path is not None:
        spark = log_df.sparkSession
        rows = scored.count()
        spark.createDataFrame([(model_path, rows, training_auc)],
                              "model_path string, training_rows bigint, training_auc double") \
            .write.mode("overwrite").json(metrics_path)
    return model, training_auc


def score_bids(model: PipelineModel, log_df: DataFrame) -> DataFrame:
    """``sessionid, label, p_win`` for every auction entry, repeats included."""
    feats = win_model.features(win_model.auction_entries(log_df))
    return win_model.score(model, feats).select("sessionid", "label", "p_win")


def win_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the log's auction entries, save the model, score every entry."""
    log_df = tables.ad_log(spark, tables_dir)
    root = new_job_dir(spark, "win_model")
    train_win_model(log_df, f"{root}/model", f"{root}/metrics")
    return score_bids(PipelineModel.load(f"{root}/model"), log_df)
