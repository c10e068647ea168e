"""Win probability of a bid, learned with Spark ML logistic regression.

Training and scoring rows are the auction entries (``isbid = 1``,
``iseffective = 1``, ``isbilling = 1``); the label is ``iswin = 1``.  Only
what is known before the auction is used: the bid and floor prices and
their margin, the ad space type, device type, network type and client OS.
Outcome columns (``iswin``, ``winprice``, ``cnywinprice``, ``adpayment``)
are never features.  Scoring is a deterministic function of the features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC_FEATURES = ("bidprice", "bidfloor", "margin", "log_margin")
CATEGORY_FEATURES = ("adspacetype", "devicetype", "networkmannerid", "client")


def auction_entries(log: DataFrame) -> DataFrame:
    """Rows that took part in an auction (a NULL flag excludes the row)."""
    cond = (F.col("isbid") == 1) & (F.col("iseffective") == 1) & (F.col("isbilling") == 1)
    return log.where(F.coalesce(cond, F.lit(False)))


def _num(name: str) -> Column:
    c = F.col(name).cast("double")
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


def features(entries: DataFrame, keep: tuple[str, ...] = ("sessionid",)) -> DataFrame:
    """Feature columns (and the label) of auction entries."""
    bidp, floor = _num("bidprice"), _num("bidfloor")
    margin = bidp - floor
    log_margin = F.log1p(F.greatest(bidp, F.lit(0.0))) - F.log1p(F.greatest(floor, F.lit(0.0)))
    cats = [F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(f"{c}_cat") for c in CATEGORY_FEATURES]
    label = F.coalesce((F.col("iswin") == 1).cast("int"), F.lit(0)).alias("label")
    return entries.select(*keep, label, bidp.alias("bidprice"), floor.alias("bidfloor"),
                          margin.alias("margin"), log_margin.alias("log_margin"), *cats)


def model_pipeline() -> Pipeline:
    """Codes learned from the data, one-hot categories, logistic regression.

    Every code seen in training has a weight of its own; unseen codes share one.
    """
    cat_in = [f"{c}_cat" for c in CATEGORY_FEATURES]
    cat_out = [f"{c}_vec" for c in CATEGORY_FEATURES]
    cat_index = [f"{c}_index" for c in CATEGORY_FEATURES]
    indexer = StringIndexer(inputCols=cat_in, outputCols=cat_index, handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=cat_index, outputCols=cat_out, handleInvalid="keep",
                            dropLast=False)
    assembler = VectorAssembler(inputCols=[*NUMERIC_FEATURES, *cat_out], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                            regParam=1e-4, standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def fit(training: DataFrame) -> PipelineModel:
    """Fit the model; the feature table is cached for the optimiser's passes."""
    training = training.persist()
    try:
        return model_pipeline().fit(training)
    finally:
        training.unpersist()


def score(model: PipelineModel, feats: DataFrame) -> DataFrame:
    """Add ``p_win``, the predicted probability of a win."""
    scored = model.transform(feats)
    return scored.withColumn("p_win", vector_to_array("probability")[1])


def auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``p_win`` against ``label``."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_win", labelCol="label",
                                              metricName="areaUnderROC")
    return float(evaluator.evaluate(scored))
