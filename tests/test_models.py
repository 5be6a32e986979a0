"""Model jobs evaluated on held-out lines, plus forecast and cluster shapes."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from thali.operators.modeling import is_held_out, load_model
from thali.plans import models
from thali.plans.context import clean_lines


def _held_out_rated(pred, lines):
    return pred.join(lines, "line_id").where(is_held_out() & F.col("rating").isNotNull())


def test_rating_prediction_beats_cuisine_means(spark, data_root):
    source = f"{data_root}/odd"
    lines = clean_lines(spark, source)
    pred = models.rating_prediction(spark, source)
    assert pred.count() == lines.count()
    assert pred.where((F.col("predicted_rating") < 1) | (F.col("predicted_rating") > 5)
                      | F.col("predicted_rating").isNull()).count() == 0
    train = lines.where(~is_held_out() & F.col("rating").isNotNull())
    overall = train.select(F.avg("rating")).first()[0]
    per_cuisine = train.groupBy("category").agg(F.avg("rating").alias("m"))
    held = _held_out_rated(pred, lines).join(per_cuisine, "category", "left")
    err = held.select(
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("predicted_rating"), 2))).alias("model"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.coalesce("m", F.lit(overall)), 2))).alias("base"),
    ).first()
    assert err.model <= 0.9 * err.base


def test_predictions_ignore_held_out_ratings(spark, data_root):
    source = f"{data_root}/sf0.001"
    lines = clean_lines(spark, source)
    from thali.operators.modeling import rating_prediction
    scrambled = lines.withColumn(
        "rating", F.when(is_held_out(), F.lit(1.0).cast("decimal(2,1)")).otherwise(F.col("rating")))
    a = {r.line_id: r.predicted_rating for r in rating_prediction(lines).collect()}
    b = {r.line_id: r.predicted_rating for r in rating_prediction(scrambled).collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_high_rating_classifier_auc(spark, data_root, scratch):
    source = f"{data_root}/odd"
    lines = clean_lines(spark, source)
    from thali.operators.modeling import high_rating_classifier
    scores = high_rating_classifier(lines, f"{scratch}/model")
    assert scores.where((F.col("p_high") < 0) | (F.col("p_high") > 1)).count() == 0
    held = _held_out_rated(scores, lines).select(
        F.col("p_high").alias("rawPrediction"),
        (F.col("rating") >= 4).cast("double").alias("label"))
    assert BinaryClassificationEvaluator().evaluate(held) >= 0.70
    assert load_model(f"{scratch}/model") is not None


def test_demand_forecast_shape(spark, data_root):
    source = f"{data_root}/sf0.01"
    lines = clean_lines(spark, source)
    forecast = models.demand_forecast(spark, source)
    cities = lines.select("state", "city").distinct().count()
    last = lines.select(F.max(F.year("order_date") * 12 + F.month("order_date") - 1)).first()[0]
    rows = forecast.collect()
    assert len(rows) <= 3 * cities
    assert all(r.forecast_orders >= 0 for r in rows)
    assert {r.year * 12 + r.month - 1 for r in rows} == {last + 1, last + 2, last + 3}


def test_demand_forecast_beats_last_month_on_held_out_months(spark, data_root):
    from thali.operators.modeling import demand_forecast
    lines = clean_lines(spark, f"{data_root}/sf0.01")
    t = F.year("order_date") * 12 + F.month("order_date") - 1
    monthly = lines.groupBy("state", "city", t.alias("t")).agg(F.count(F.lit(1)).alias("n"))
    last = monthly.select(F.max("t")).first()[0]
    model_err = naive_err = actual_total = 0.0
    for cut in range(last - 6, last - 2):
        forecast = demand_forecast(lines.where(t <= cut)).select(
            "state", "city", (F.col("year") * 12 + F.col("month") - 1).alias("t"),
            "forecast_orders")
        base = monthly.where(F.col("t") == cut).select(
            "state", "city", F.col("n").alias("naive"))
        actual = monthly.where((F.col("t") > cut) & (F.col("t") <= cut + 3))
        joined = forecast.join(actual, ["state", "city", "t"], "left").join(
            base, ["state", "city"], "left").fillna(0, ["n", "naive"])
        errs = joined.select(F.sum(F.abs(F.col("forecast_orders") - F.col("n"))),
                             F.sum(F.abs(F.col("naive") - F.col("n"))), F.sum("n")).first()
        model_err, naive_err = model_err + errs[0], naive_err + errs[1]
        actual_total += errs[2]
    assert model_err < naive_err
    assert model_err / actual_total < 0.35


def test_city_clusters_cover_every_city(spark, data_root):
    source = f"{data_root}/odd"
    lines = clean_lines(spark, source)
    clusters = models.city_cuisine_clusters(spark, source)
    assert clusters.count() == lines.select("state", "city").distinct().count()
    assert clusters.select(F.sum("total_orders")).first()[0] == lines.count()
    assert clusters.select("cluster").distinct().count() <= 4


def test_city_clusters_reduce_spread(spark, data_root):
    import numpy as np
    source = f"{data_root}/sf0.01"
    lines = clean_lines(spark, source)
    clusters = {(r.state, r.city): r.cluster
                for r in models.city_cuisine_clusters(spark, source).collect()}
    counts = lines.groupBy("state", "city", "category").count().toPandas()
    shares = counts.pivot_table(index=["state", "city"], columns="category", values="count",
                                fill_value=0)
    shares = shares.div(shares.sum(axis=1), axis=0)
    labels = np.array([clusters[k] for k in shares.index])
    x = shares.to_numpy()
    total = ((x - x.mean(axis=0)) ** 2).sum()
    within = sum(((x[labels == c] - x[labels == c].mean(axis=0)) ** 2).sum()
                 for c in set(labels))
    assert len(set(labels)) > 1 and within < total


def test_rating_features_are_joined_once(spark, data_root):
    from thali.operators.modeling import encoded_features
    lines = clean_lines(spark, f"{data_root}/sf0.001")
    features, names = encoded_features(lines, F.col("rating").cast("double"))
    assert "Join" not in features._jdf.queryExecution().executedPlan().toString()
    assert features.count() == lines.count()
    assert features.where(" OR ".join(f"{name} IS NULL" for name in names)).isEmpty()


def test_lines_move_once_for_outlets_and_restaurants(spark):
    from thali.operators.modeling import ENCODED_KEYS, join_encodings
    lines = spark.range(1000).selectExpr(
        "id AS line_id", "'S' AS state", "'C' AS city", "'L' AS location", "'C' AS category", "'D' AS dish_name",
        "IF(id % 2 = 0, id, NULL) AS outlet_id", "concat('R', id) AS restaurant_name", "CAST(id % 4 AS INT) AS __fold",
        "IF(id % 5 < 4, 1.0D, NULL) AS __y")
    encodings = {name: lines.select(*keys).distinct().selectExpr("*", f"array(0D, 1D, 2D, 3D, 4D) AS enc_{name}")
                 for name, keys in ENCODED_KEYS}
    got = join_encodings(lines, encodings, F.lit(9.0))
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    # of the joins with lines, only the last has an outlet or restaurant on its other side
    joined = [row for row in plan.splitlines() if "Join LeftOuter" in row]
    assert sum("<=>" in row for row in joined) == 1 and len(joined) == 7, plan
    place = "IF(__y IS NULL, 4, __fold)"
    wrong = [f"enc_{name} <> {place}" for name in ("restaurant", "location", "city", "cuisine", "dish")]
    assert got.count() == 1000
    assert got.where(" OR ".join([*wrong, f"enc_outlet <> IF(outlet_id IS NULL, 9, {place})"])).isEmpty()
