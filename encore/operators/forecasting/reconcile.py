"""Make forecasts of parts and of their total add up.

On each date the values with the least sum of squared changes, each divided by its
series' error variance, are taken among those that are not negative and add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(parts: DataFrame, totals: DataFrame, base: str, variance: str, date: str = "date", name: str = "reconciled") -> DataFrame:
    """``parts`` with the column ``name``: their values that add up to that of the total.

    ``totals`` has one row per date, and ``base`` and ``variance`` of both are set, the
    variances positive. A part's value is ``max(0, base - variance * price)``, where the
    date's price says how much too high the parts are. It is found by Newton's method: each
    round is one aggregation of all parts, and brings one row per date to the driver. Prices
    only rise, so each round leaves out parts that have come down to zero; it ends when none has.
    """
    spark = parts.sparkSession
    total = {r[0]: (r[1], r[2]) for r in totals.select(date, base, variance).collect()}
    schema = f"`{date}` date, _price double"
    prices, counts = {day: float("-inf") for day in total}, None
    while True:
        priced = parts.join(F.broadcast(spark.createDataFrame(list(prices.items()), schema)), date)
        above = priced.where((F.col("_price") == float("-inf")) | (F.col(base) > F.col(variance) * F.col("_price")))
        sums = {r[0]: r[1:] for r in above.groupBy(date).agg(F.count("*"), F.sum(base), F.sum(variance)).collect()}
        now = {day: sums.get(day, (0, 0.0, 0.0)) for day in total}
        if counts == (counts := {day: n for day, (n, _, _) in now.items()}):
            break
        prices = {day: (now[day][1] - b) / (v + now[day][2]) for day, (b, v) in total.items()}
    return priced.withColumn(name, F.greatest(F.lit(0.0), F.col(base) - F.col(variance) * F.col("_price"))).drop("_price")
