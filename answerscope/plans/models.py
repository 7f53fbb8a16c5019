"""Learned views of the expert map: geographic clusters of a tag's answerers, and the country
of users whose free-text location the gazetteer does not know.

Both train with Spark ML, so fitting and scoring are distributed over the rows; only the
model itself (k centres, or one weight vector per country) is small enough to sit on the
driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from answerscope.functions.geo import unit_vector
from answerscope.functions.locations import lookup_key
from answerscope.operators.broadcast import broadcast_if_bounded, lookup_join
from answerscope.plans.experts import user_location_geo_of
from answerscope.plans.locations import located_users_of
from answerscope.session import work_dir
from answerscope.sources.tables import read_table

CLUSTER_COLUMNS = ["user_id", "user_location", "latitude", "longitude", "total_count",
                   "cluster", "center_latitude", "center_longitude"]


def expert_location_clusters(spark: SparkSession, root: str, tag: str = "python", k: int = 8,
                             seed: int = 7) -> DataFrame:
    """The located answerers of ``tag`` grouped into at most ``k`` geographic clusters.

    Points are clustered as unit vectors on the sphere, so distances do not warp near the poles
    or across the date line. Each row carries its cluster and the cluster's centre.
    """
    geo = (user_location_geo_of(spark, root, [tag])
           .where((F.col("tags_distinct") == F.lit(tag)) & F.col("latitude").isNotNull()
                  & F.col("longitude").isNotNull()))
    x, y, z = unit_vector("latitude", "longitude")
    # The tag's points are read by the count, every k-means pass and the final assignment:
    # computed once from the expert-map join and pinned in the work folder.
    work_dir(spark)
    points = geo.select("user_id", "user_location", "latitude", "longitude", "total_count",
                        x.alias("x"), y.alias("y"), z.alias("z")).checkpoint()
    n = points.count()
    schema = T.StructType([T.StructField(c, t) for c, t in (
        ("user_id", T.LongType()), ("user_location", T.StringType()), ("latitude", T.DoubleType()),
        ("longitude", T.DoubleType()), ("total_count", T.LongType()), ("cluster", T.IntegerType()),
        ("center_latitude", T.DoubleType()), ("center_longitude", T.DoubleType()))])
    if n == 0:
        return spark.createDataFrame([], schema)
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(points)
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features").fit(features)
    centers = []
    for i, (cx, cy, cz) in enumerate(model.clusterCenters()):
        norm = math.sqrt(cx * cx + cy * cy + cz * cz) or 1.0
        centers.append((i, cx / norm, cy / norm, cz / norm))
    # Each point joins the reported centre nearest to it on the sphere: the largest dot product.
    nearest = F.array_max(F.array(*[
        F.struct((F.col("x") * ux + F.col("y") * uy + F.col("z") * uz).alias("dot"),
                 F.lit(i).alias("cluster"))
        for i, ux, uy, uz in centers]))
    center_df = spark.createDataFrame(
        [(i, math.degrees(math.asin(max(-1.0, min(1.0, uz)))), math.degrees(math.atan2(uy, ux)))
         for i, ux, uy, uz in centers],
        "cluster int, center_latitude double, center_longitude double")
    return (points.withColumn("cluster", nearest["cluster"])
            .join(F.broadcast(center_df), "cluster").select(*CLUSTER_COLUMNS))


def infer_location_country(spark: SparkSession, root: str, min_confidence: float = 0.5,
                           num_features: int = 1 << 14, smoothing: float = 0.1) -> DataFrame:
    """Predict the country of located users whose location matches no gazetteer key.

    Users whose lookup key equals a place key are labelled with that place's country; those
    with ``user_id % 5 = 0`` are held out and scored alongside the unlabelled users. The rest,
    together with the gazetteer's own keys (except keys a held-out user carries, so the
    held-out texts stay unseen), train a multinomial naive Bayes model on hashed word and
    word-pair counts of the location text: one counting pass, and a model of one count per
    feature and country. A prediction below ``min_confidence`` abstains, as does every one when there
    is nothing to learn from.
    """
    places = read_table(spark, root, "places", ["place_key", "country"])
    # Located users feed the label join, training and scoring: computed once and pinned.
    work_dir(spark)
    users = located_users_of(spark, root).select(
        "user_id", "user_location", lookup_key("user_location").alias("text")).checkpoint()
    labelled = lookup_join(users, places.withColumnRenamed("place_key", "text"), "text")
    holdout = F.col("user_id") % 5 == 0
    held_texts = labelled.where(holdout).select("text").distinct()
    gazetteer = (places.select(F.col("place_key").alias("text"), "country")
                 .join(held_texts, "text", "left_anti"))
    train = labelled.where(~holdout).select("text", "country").unionByName(gazetteer)
    keys = places.select(F.col("place_key").alias("text"))
    score = (labelled.where(holdout).drop("country").withColumn("holdout", F.lit(True))
             .unionByName(users.join(broadcast_if_bounded(keys), "text", "left_anti")
                          .withColumn("holdout", F.lit(False))))
    if train.isEmpty():
        return score.select("user_id", "user_location", "holdout", F.lit(None).cast("string").alias("country"),
                            F.lit(0.0).alias("confidence"))
    label_index = StringIndexer(inputCol="country", outputCol="label", handleInvalid="skip")
    stages = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="tf_words", numFeatures=num_features),
        HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=num_features),
        VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="features"),
        label_index,
        NaiveBayes(modelType="multinomial", smoothing=smoothing),
    ]
    model = Pipeline(stages=stages).fit(train.orderBy("text", "country"))
    labels = model.stages[5].labels
    scored = model.transform(score.withColumn("country", F.lit(labels[0])))
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(scored)
    confidence = F.array_max(vector_to_array("probability"))
    return named.select(
        "user_id", "user_location", "holdout",
        F.when(confidence >= min_confidence, F.col("predicted")).alias("country"),
        confidence.alias("confidence"))
