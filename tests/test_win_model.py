"""Win probability model: held-out quality, range, determinism and persistence."""

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from adlens import tables
from adlens.operators import win_model
from adlens.plans.models import score_bids, train_win_model
from tests.conftest import tables_dir


def test_win_model_quality_and_persistence(spark, tmp_path):
    train = tables.ad_log(spark, tables_dir("sf0.1"))
    held_out = tables.ad_log(spark, tables_dir("sf0.01"))
    path = str(tmp_path / "model")
    model, training_auc = train_win_model(train, path, str(tmp_path / "metrics"))
    assert training_auc >= 0.75
    metrics = spark.read.json(str(tmp_path / "metrics")).first()
    assert metrics.training_auc == training_auc and metrics.training_rows > 0
    scored = score_bids(PipelineModel.load(path), held_out)
    assert win_model.auc(scored) >= 0.75
    bounds = scored.agg(F.min("p_win"), F.max("p_win")).first()
    assert 0.0 <= bounds[0] and bounds[1] <= 1.0
    expected_rows = win_model.auction_entries(held_out).count()
    assert scored.count() == expected_rows
    again = score_bids(model, held_out)
    a = sorted((r.sessionid, r.p_win) for r in scored.collect())
    b = sorted((r.sessionid, r.p_win) for r in again.collect())
    assert a == b


def test_high_category_codes_stay_distinct(spark):
    # made-up auctions in which the ad space code alone decides the result
    rows = [(f"s{i}", 1, 1, 1, i % 2, 5.0, 5.0, 70 + i % 2, None, -3, 1) for i in range(200)]
    log = spark.createDataFrame(rows, "sessionid string, isbid int, iseffective int, isbilling int, iswin int, bidprice double, "
                                      "bidfloor double, adspacetype int, devicetype int, networkmannerid int, client int")
    feats = win_model.features(win_model.auction_entries(log))
    assert win_model.auc(win_model.score(win_model.fit(feats), feats)) == 1.0
