from answerscope.session import INITIAL_PARTITIONS_KEY, size_shuffles_for_cluster


def test_cluster_shuffle_sizing_keeps_a_chosen_count(spark):
    before = spark.conf.get(INITIAL_PARTITIONS_KEY, None)
    try:
        spark.conf.unset(INITIAL_PARTITIONS_KEY)
        size_shuffles_for_cluster(spark, 64)
        assert spark.conf.get(INITIAL_PARTITIONS_KEY) == "64"
        spark.conf.set(INITIAL_PARTITIONS_KEY, "32")
        size_shuffles_for_cluster(spark, 64)
        assert spark.conf.get(INITIAL_PARTITIONS_KEY) == "32"
    finally:
        if before is None:
            spark.conf.unset(INITIAL_PARTITIONS_KEY)
        else:
            spark.conf.set(INITIAL_PARTITIONS_KEY, before)
