"""Models over clean dish lines: ratings, high-rating odds, demand and city mixes.

Ratings are learnt with Spark MLlib from target-encoded context: the mean
training rating of the line's outlet, restaurant, location, city, cuisine
and dish, each shrunk towards the overall mean by its count.  Training rows
get out-of-fold encodings (their own fold left out), so a line's own rating
never feeds its features.  Lines whose ``line_id`` is 0 modulo 5 are held
out: their ratings are used for nothing but evaluation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thali.functions.calendar import month_index
from thali.session import new_work_path

HOLDOUT_MODULUS = 5
FOLDS = 4
SHRINK = 5.0
HIGH_RATING = 4.0

# Context each rating model encodes, as (feature name, key columns).
ENCODED_KEYS = (
    ("outlet", ("outlet_id",)),
    ("restaurant", ("restaurant_name",)),
    ("location", ("state", "city", "location")),
    ("city", ("state", "city")),
    ("cuisine", ("category",)),
    ("dish", ("dish_name",)),
)


def is_held_out(line_id: str = "line_id") -> F.Column:
    """Held-out lines: line_id modulo 5 is 0 (non-negative remainder)."""
    return F.pmod(F.col(line_id), F.lit(HOLDOUT_MODULUS)) == 0


def _encodings(train: DataFrame, keys: tuple[str, ...], prior: Column, name: str) -> DataFrame:
    """The mean of ``__y`` for each value of ``keys``, shrunk towards ``prior``.

    Column ``name`` lists it without each fold in turn and then for all folds.
    """
    stats = train.groupBy(*keys).agg(
        F.sum("__y").alias("__s"), F.count(F.lit(1)).alias("__n"),
        *[F.sum(F.when(F.col("__fold") == f, F.col("__y")).otherwise(0.0)).alias(f"__s{f}") for f in range(FOLDS)],
        *[F.count_if(F.col("__fold") == f).alias(f"__n{f}") for f in range(FOLDS)])
    without = [(F.col("__s") - F.col(f"__s{f}"), F.col("__n") - F.col(f"__n{f}")) for f in range(FOLDS)]
    return stats.select(*keys, F.array(*[
        (s + F.lit(SHRINK) * prior) / (n.cast("double") + F.lit(SHRINK))
        for s, n in [*without, (F.col("__s"), F.col("__n"))]]).alias(name))


def join_encodings(base: DataFrame, encodings: dict[str, DataFrame], prior: Column) -> DataFrame:
    """``base`` with a column for each context key of ``encodings``: the value that leaves out the line's fold.

    Outlets and restaurants can be too many to broadcast.  Their pairs meet
    both tables first, so that all lines move once for the two.  Keys with
    few values come first, as their labels then needn't move.
    """
    pair = ["outlet_id", "restaurant_name"]
    both = base.select(*pair).distinct()
    for name in ("outlet", "restaurant"):
        both = both.join(encodings[name], list(dict(ENCODED_KEYS)[name]), "left")
    both = both.withColumnsRenamed({c: f"__{c}" for c in pair})
    out = base
    for name in ("location", "city", "cuisine", "dish"):
        out = _own_value(out.join(encodings[name], list(dict(ENCODED_KEYS)[name]), "left"), name, prior)
    # outlet ids may be null
    out = out.join(both, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in pair]), "left")
    return _own_value(_own_value(out, "outlet", prior), "restaurant", prior)


def _own_value(lines: DataFrame, name: str, prior: Column) -> DataFrame:
    """Reduce the encodings of one key to the one for each line; ``prior`` where the key has none."""
    place = F.when(F.col("__y").isNotNull(), F.col("__fold") + 1).otherwise(FOLDS + 1)
    return lines.withColumn(f"enc_{name}", F.coalesce(F.element_at(f"enc_{name}", place), prior))


def encoded_features(lines: DataFrame, target: F.Column) -> tuple[DataFrame, list[str]]:
    """Lines with one shrunk target encoding per context key.

    ``target`` is a numeric column known for training lines only (null
    elsewhere).  Returns the frame and the feature column names.

    The features are stored, as training and scoring both read them.  So are
    the encodings of each key: Spark then knows their size, and doesn't
    shuffle all lines to meet a small table.
    """
    spark, root = lines.sparkSession, new_work_path(lines.sparkSession, "rating-features")
    fold = F.pmod(F.xxhash64("line_id"), F.lit(FOLDS)).cast("int")
    base = lines.withColumn("__y", F.when(~is_held_out(), target)).withColumn("__fold", fold)
    train = base.where(F.col("__y").isNotNull())
    prior = F.lit(train.select(F.avg("__y")).first()[0]).cast("double")
    encodings = {}
    for name, keys in ENCODED_KEYS:
        values = _encodings(train, keys, prior, f"enc_{name}")
        values.write.parquet(f"{root}/{name}")
        encodings[name] = spark.read.schema(values.schema).parquet(f"{root}/{name}")
    names = [*[f"enc_{name}" for name, _ in ENCODED_KEYS], "log_price"]
    out = join_encodings(base, encodings, prior).withColumn(
        "log_price", F.log1p(F.col("price_inr").cast("double")))
    out.select("line_id", "__y", *names).write.parquet(f"{root}/lines")
    return spark.read.parquet(f"{root}/lines"), names


def rating_prediction(lines: DataFrame, model_path: str | None = None) -> DataFrame:
    """Predicted rating in [1, 5] for every clean line, from a linear model."""
    features, names = encoded_features(lines, F.col("rating").cast("double"))
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="__y",
                                  regParam=0.01, elasticNetParam=0.0)
    pipeline = Pipeline(stages=[assembler, regression])
    model = pipeline.fit(features.where(F.col("__y").isNotNull()))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(features)
    clipped = F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0))
    return scored.select("line_id", clipped.alias("predicted_rating"))


def high_rating_classifier(lines: DataFrame, model_path: str | None = None) -> DataFrame:
    """Probability that each clean line is rated 4.0 or more, from a logistic model."""
    label = F.when(F.col("rating").isNotNull(),
                   (F.col("rating") >= HIGH_RATING).cast("double"))
    features, names = encoded_features(lines, label)
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    classifier = LogisticRegression(featuresCol="features", labelCol="__y", regParam=0.01)
    model = Pipeline(stages=[assembler, classifier]).fit(
        features.where(F.col("__y").isNotNull()))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(features)
    p_high = F.element_at(vector_to_array(F.col("probability")), 2)
    return scored.select("line_id", p_high.alias("p_high"))


def load_model(path: str) -> PipelineModel:
    """A stored rating or high-rating model."""
    return PipelineModel.load(path)


# Demand forecasting --------------------------------------------------------

FORECAST_MONTHS = 3
LEVEL_MONTHS = 12


def demand_forecast(lines: DataFrame, horizon: int = FORECAST_MONTHS,
                    window: int = LEVEL_MONTHS) -> DataFrame:
    """Orders per city for the next ``horizon`` months after the last month with lines.

    A seasonal level model: the city's mean monthly orders over the last
    ``window`` calendar months (months without lines count as zero), times
    the platform's seasonal factor for the target month (its orders twelve
    months earlier over its mean of the last twelve months) and the
    platform's growth over the last year.  A city without orders in that
    window gets a forecast of zero.  City series are reduced to
    per-city sums; the platform factors come from at most a few dozen
    monthly totals, so nothing large is collected or broadcast.
    """
    spark = lines.sparkSession
    t_col = month_index(F.year("order_date"), F.month("order_date"))
    monthly = lines.groupBy("state", "city", t_col.alias("t")).agg(
        F.count(F.lit(1)).alias("orders"))
    platform = lines.groupBy(t_col.alias("t")).agg(F.count(F.lit(1)).alias("orders"))
    last = platform.select(F.max("t")).first()[0]
    if last is None:
        return spark.createDataFrame(
            [], "state string, city string, year int, month int, forecast_orders double")
    totals = {r.t: r.orders for r in platform.where(F.col("t") > last - 2 * 12).collect()}
    recent = sum(totals.get(t, 0) for t in range(last - 11, last + 1))
    earlier = sum(totals.get(t, 0) for t in range(last - 23, last - 11))
    growth = recent / earlier if earlier else 1.0
    mean = recent / 12.0
    factors = [(last + h, (totals.get(last + h - 12, mean) / mean if mean else 1.0) * growth)
               for h in range(1, horizon + 1)]
    recent_orders = F.when(F.col("t") > last - window, F.col("orders")).otherwise(0)
    level = monthly.groupBy("state", "city").agg(
        (F.sum(recent_orders) / F.lit(float(window))).alias("level"))
    ahead = F.array(*[F.struct(F.lit(t).cast("int").alias("t"),
                               F.lit(float(f)).alias("factor")) for t, f in factors])
    future = level.select("state", "city", "level", F.inline(ahead))
    return future.select(
        "state", "city",
        F.floor(F.col("t") / 12).cast("int").alias("year"),
        (F.pmod(F.col("t"), F.lit(12)) + 1).cast("int").alias("month"),
        (F.col("level") * F.col("factor")).cast("double").alias("forecast_orders"))


# City clusters -------------------------------------------------------------

CLUSTERS = 4


def city_cuisine_clusters(lines: DataFrame, k: int = CLUSTERS, seed: int = 7) -> DataFrame:
    """Cities grouped by the share of each cuisine in their orders (k-means)."""
    per = lines.groupBy("state", "city", "category").agg(F.count(F.lit(1)).alias("n"))
    city_total = F.sum("n").over(Window.partitionBy("state", "city"))
    shares = per.withColumn("share", F.col("n") / city_total)
    cuisines = sorted(r.category for r in per.select("category").distinct().collect())
    wide = shares.groupBy("state", "city").pivot("category", cuisines).agg(
        F.first("share")).fillna(0.0)
    columns = [f"c{i}" for i in range(len(cuisines))]
    wide = wide.toDF("state", "city", *columns)
    assembled = VectorAssembler(inputCols=columns, outputCol="features").transform(wide)
    cities = assembled.count()
    model = KMeans(k=max(1, min(k, cities)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(assembled)
    clustered = model.transform(assembled).select("state", "city", "cluster")
    top = per.withColumn("share", F.col("n") / city_total).withColumn(
        "rn", F.row_number().over(Window.partitionBy("state", "city").orderBy(
            F.desc("n"), "category"))).where("rn = 1").select(
        "state", "city", F.col("category").alias("top_cuisine"),
        F.col("share").alias("top_cuisine_share"))
    totals = per.groupBy("state", "city").agg(F.sum("n").cast("long").alias("total_orders"))
    return clustered.join(totals, ["state", "city"]).join(top, ["state", "city"]).select(
        "state", "city", F.col("cluster").cast("int"), "total_orders", "top_cuisine",
        "top_cuisine_share")
