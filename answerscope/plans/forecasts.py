"""Where a tag is heading: a forecast of its monthly questions.

A tag's level is the mean of its months with weights that fall with age. A damped growth and a seasonal
factor, each drawn towards what is common where a tag has few questions, carry it forward. All
of it comes from sums over the monthly counts, so one grouped aggregate serves every tag at once, and months without
questions need no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.operators import posts as P
from answerscope.sources.tables import read_table

HORIZON = 12
# What a month's weight is to that of the month after it.
DECAY = 0.96
# The share of last year's growth that is expected to go on.
DAMPING = 0.3
# Years that the seasonal factors look at.
SEASON_YEARS = 4
# Questions that weigh as much as the tag's own: in a year's growth, and in its seasons.
COMMON_GROWTH = 20
COMMON_SEASON = 1000


def forecast_monthly(monthly: DataFrame) -> DataFrame:
    """``tags_distinct, year, month, holdout, forecast, actual`` from counts per ``tags_distinct, year, month``.

    For each tag the last 12 months are forecast from those before them (``holdout``), with the real number
    beside, and the 12 months to come from all. Undated counts are left out.
    """
    counts = monthly.where("year is not null").select(
        "tags_distinct", (F.col("year") * 12 + F.col("month") - 1).alias("at"), F.col("total_count").alias("n"))
    last = counts.agg(F.max("at")).first()[0] or 0
    cuts = F.array(*[F.struct(F.lit(cut).alias("cut"), F.lit(holdout).alias("holdout"))
                     for cut, holdout in ((last - HORIZON, True), (last, False))])
    age, n = F.col("cut") - F.col("at"), F.col("n")

    def total(condition, value=n):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    # The calendar month that lies ``step`` months after the cut, in each of the last years.
    recent = (age >= 0) & (age < 12 * SEASON_YEARS)
    steps = range(1, HORIZON + 1)
    tags = counts.select("*", F.explode(cuts).alias("c")).select("*", "c.*").groupBy("tags_distinct", "cut", "holdout").agg(
        total(age >= 0, n * F.pow(F.lit(DECAY), age)).alias("weighted"), F.greatest(F.max(age), F.lit(11)).alias("oldest"),
        total((age >= 0) & (age < 12)).alias("year"), total((age >= 12) & (age < 24)).alias("year_before"),
        F.array(*[total(recent & ((age + step) % 12 == 0)) for step in steps]).alias("seasons"),
        F.array(*[total(age == -step) for step in steps]).alias("actuals"))
    # Two rows: the seasons of all questions.
    common = tags.groupBy("cut").agg(F.array(*[F.sum(F.col("seasons")[step - 1]) for step in steps]).alias("common"))
    add_up = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    rows = tags.join(F.broadcast(common), "cut").select("*", F.posexplode("actuals").alias("step", "count"))
    level = F.col("weighted") * (1 - DECAY) / (1 - F.pow(F.lit(DECAY), F.col("oldest") + 1))
    growth = F.pow((F.col("year") + COMMON_GROWTH) / (F.col("year_before") + COMMON_GROWTH), F.lit(DAMPING))
    share = F.coalesce(F.try_divide(F.col("common")[F.col("step")], add_up("common")), F.lit(1 / 12))
    season = 12 * (F.col("seasons")[F.col("step")] + COMMON_SEASON * share) / (add_up("seasons") + COMMON_SEASON)
    at = F.col("cut") + F.col("step") + 1
    return rows.select("tags_distinct", F.floor(at / 12).cast("int").alias("year"), (at % 12 + 1).cast("int").alias("month"), "holdout",
                       (level * growth * season).alias("forecast"), F.when(F.col("holdout"), F.col("count")).alias("actual"))


def forecast_tag_questions(spark: SparkSession, root: str) -> DataFrame:
    """Questions expected under each tag in each of the coming 12 months, and the last 12 as a test."""
    posts = read_table(spark, root, "posts", ["post_id", "post_type_id", "tags", "creation_date"])
    return forecast_monthly(P.question_tags_year(posts))
