"""Topic trends within a year: shares by month and by quarter, rolling means and their velocity.

Works are counted once per month and topic. All that follows works on that table, which grows with the
months and topics, not with the works. A calendar without gaps stands behind the windows, so two years
are two years even where nothing was published for months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlake.session import stored

#: Months of each period.
GRANULARITIES = {"month": 1, "quarter": 3}

SCHEMA = (
    "granularity string, period_start date, topic_id int, label string, paper_count bigint, total_papers bigint, "
    "topic_share double, rolling_share double, velocity double"
)


def monthly_counts(works: DataFrame, work_topics: DataFrame) -> DataFrame:
    """Works with a topic and a publication date per ``month`` (its first day) and ``topic_id``."""
    dated = works.where("pub_date is not null").select("work_id", F.trunc("pub_date", "month").alias("month"))
    return work_topics.select("work_id", "topic_id").join(dated, "work_id").groupBy("month", "topic_id").agg(F.count(F.lit(1)).alias("papers"))


def _period(month: Column, months: int) -> Column:
    """Number of the period that holds the month, counted from the year 0."""
    return F.floor((F.year(month) * 12 + F.month(month) - 1) / months).cast("int")


def period_shares(counts: DataFrame, topics: DataFrame, granularity: str, rolling_years: int = 2) -> DataFrame:
    """One row for each topic of ``topics`` and each period from the first to the last with a counted work.

    ``topic_share`` is the topic's part of the period's works, ``rolling_share`` the mean of the shares of
    ``rolling_years`` ending with the period, and ``velocity`` its change within a year.
    """
    months = GRANULARITIES[granularity]
    year = 12 // months
    numbered = counts.select(_period(F.col("month"), months).alias("period"), "topic_id", "papers")
    span = numbered.agg(F.min("period").alias("first"), F.max("period").alias("last")).first()
    if span["first"] is None:
        return counts.sparkSession.createDataFrame([], SCHEMA)
    calendar = topics.select("topic_id", "label", F.explode(F.sequence(F.lit(span["first"]), F.lit(span["last"]))).alias("period"))
    own = numbered.groupBy("period", "topic_id").agg(F.sum("papers").alias("papers"))
    total = numbered.groupBy("period").agg(F.sum("papers").alias("total"))
    series = Window.partitionBy("topic_id").orderBy("period")
    rolling = F.avg("topic_share").over(series.rangeBetween(1 - rolling_years * year, 0))
    earlier = F.max("rolling_share").over(series.rangeBetween(-year, -year))
    first_month = F.col("period") * months
    return (
        calendar.join(own, ["period", "topic_id"], "left").join(total, "period", "left")
        .withColumn("topic_share", F.coalesce("papers", F.lit(0)) / F.col("total"))
        .withColumn("rolling_share", rolling)
        .select(
            F.lit(granularity).alias("granularity"),
            F.make_date(F.floor(first_month / 12).cast("int"), (first_month % 12 + 1).cast("int"), F.lit(1)).alias("period_start"),
            F.col("topic_id").cast("int"), "label", F.coalesce("papers", F.lit(0)).cast("bigint").alias("paper_count"),
            F.coalesce("total", F.lit(0)).cast("bigint").alias("total_papers"), "topic_share", "rolling_share",
            (F.col("rolling_share") - earlier).alias("velocity"),
        )
    )


def topic_period_trends(works: DataFrame, work_topics: DataFrame, topics: DataFrame) -> DataFrame:
    """Trends of all topics by month and by quarter (see ``period_shares``).

    Works without a publication date or topic don't count. Works whose topic ``topics`` lacks count in the
    totals only. Shares are null in periods without works, and so is the velocity of the first year.
    """
    counts = stored(monthly_counts(works, work_topics))
    by_month, by_quarter = (period_shares(counts, topics, granularity) for granularity in GRANULARITIES)
    return by_month.unionByName(by_quarter)
