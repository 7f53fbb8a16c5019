import math

from pyspark.sql import functions as F

from answerscope.plans import models as M
from answerscope.plans.experts import user_location_geo_of


def _xyz(lat, lon):
    p, l = math.radians(lat), math.radians(lon)
    return math.cos(p) * math.cos(l), math.cos(p) * math.sin(l), math.sin(p)


def test_clusters_assign_each_point_to_nearest_centre(spark, small):
    got = M.expert_location_clusters(spark, small, k=5).toPandas()
    want = user_location_geo_of(spark, small).where(
        "tags_distinct = 'python' AND latitude IS NOT NULL AND longitude IS NOT NULL").count()
    assert len(got) == want and got.cluster.nunique() <= 5
    centres = got.groupby("cluster")[["center_latitude", "center_longitude"]].first()
    for r in got.itertuples():
        p = _xyz(r.latitude, r.longitude)
        d = {c: sum((a - b) ** 2 for a, b in zip(p, _xyz(v.center_latitude, v.center_longitude)))
             for c, v in centres.iterrows()}
        assert d[r.cluster] <= min(d.values()) + 1e-6


def test_country_inference_meets_quality_bar_on_holdout(spark, small):
    got = M.infer_location_country(spark, small).toPandas()
    places = spark.read.parquet(f"{small}/places.parquet").select("place_key", "country")
    users = spark.read.parquet(f"{small}/members.parquet").select(
        "user_id", F.lower(F.btrim("location", F.lit(" "))).alias("place_key")).dropDuplicates(["user_id"])
    truth = {r.user_id: r.country for r in users.join(places, "place_key").collect()}
    hold = got[got.holdout]
    assert len(hold) > 0 and all(uid % 5 == 0 for uid in hold.user_id)
    abstained = hold.country.isna().mean()
    answered = hold[hold.country.notna()]
    accuracy = (answered.country == answered.user_id.map(truth)).mean()
    assert abstained <= 0.2 and accuracy >= 0.9
    assert got.confidence.between(0, 1).all()
    assert got.user_id.is_unique
