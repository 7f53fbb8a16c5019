"""The months in which a tag's questions changed level for good."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.operators import posts as P
from answerscope.sources.tables import read_table


def level_changes(series: np.ndarray, min_months: int, penalty: float) -> list[np.ndarray]:
    """The cheapest cuts of each row of ``series`` (tags by months) into periods of steady level.

    A period costs the squared distances from its mean, and a cut ``penalty`` times half the mean squared step
    from month to month. The rest of the series from each month on is solved once, from the last month to the first,
    for all rows at the same time. Of equally cheap ways the one with fewer, then with earlier cuts counts.
    """
    rows, n = series.shape
    if n < 2 * min_months:
        return [np.empty(0, int)] * rows
    sums, squares = (np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (series, series * series))
    cut_cost = penalty * np.mean(np.diff(series, axis=1) ** 2, axis=1) / 2
    rounding = 1e-12 * (1 + squares[:, -1:])
    # Cost and number of cuts from a month to the end, with the cut at that month; the end itself is free.
    rest, cuts = np.full((rows, n + 1), np.inf), np.zeros((rows, n + 1), int)
    rest[:, n] = 0
    following = np.zeros((rows, n + 1), int)
    for start in range(n - min_months, -1, -1):
        ends = np.arange(start + min_months, n + 1)
        total = sums[:, ends] - sums[:, [start]]
        cost = squares[:, ends] - squares[:, [start]] - total * total / (ends - start) + rest[:, ends]
        cheapest = cost.min(axis=1, keepdims=True)
        choice = np.where(cost <= cheapest + rounding, cuts[:, ends] * (n + 1) + ends, np.iinfo(int).max).argmin(axis=1)
        following[:, start] = ends[choice]
        rest[:, start] = cheapest[:, 0] + cut_cost
        cuts[:, start] = cuts[np.arange(rows), ends[choice]] + 1
    found = []
    for row in following:
        at, places = row[0], []
        while at < n:
            places.append(at)
            at = row[at]
        found.append(np.array(places, int))
    return found


def monthly_breaks(monthly: DataFrame, min_months: int, penalty: float) -> DataFrame:
    """``tags_distinct, year, month, mean_before, mean_after`` for each lasting change in ``monthly`` counts
    (tags_distinct, year, month, total_count). Months without a row count as zero, undated rows are left out."""
    counts = monthly.where("year is not null").select(
        "tags_distinct", (F.col("year") * 12 + F.col("month") - 1).alias("at"), "total_count")
    first, last = counts.agg(F.min("at"), F.max("at")).first()
    n_months = 0 if first is None else last - first + 1
    series = counts.groupBy("tags_distinct").agg(
        F.collect_list(F.col("at") - F.lit(first)).alias("at"), F.collect_list("total_count").alias("n"))

    def rows(batches):
        for batch in batches:
            at, n = batch.column("at"), batch.column("n")
            tag = np.repeat(np.arange(len(batch)), at.value_lengths().to_numpy())
            table = np.zeros((len(batch), n_months))
            table[tag, at.flatten().to_numpy()] = n.flatten().to_numpy()
            found = []
            for i, cuts in enumerate(level_changes(table, min_months, penalty)):
                means = [part.mean() for part in np.split(table[i], cuts)]
                found += [(i, int(first + cut), *pair) for cut, pair in zip(cuts, zip(means, means[1:]))]
            if found:
                row, month, before, after = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("tags_distinct").take(pa.array(row)), pa.array([m // 12 for m in month], pa.int32()),
                     pa.array([m % 12 + 1 for m in month], pa.int32()), pa.array(before), pa.array(after)],
                    names=["tags_distinct", "year", "month", "mean_before", "mean_after"])

    return series.mapInArrow(rows, "tags_distinct string, year int, month int, mean_before double, mean_after double")


def tag_trend_breaks(spark: SparkSession, root: str, min_months: int = 6, penalty: float = 25) -> DataFrame:
    """When each tag's monthly questions rose or fell to another lasting level, and the means before and after.

    ``min_months`` is the shortest period that counts as lasting; a higher ``penalty`` leaves only clearer changes.
    """
    posts = read_table(spark, root, "posts", ["post_id", "post_type_id", "tags", "creation_date"])
    return monthly_breaks(P.question_tags_year(posts), min_months, penalty)
