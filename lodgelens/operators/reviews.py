"""Review activity per listing and its attachment to listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days counted as one month of review activity.
DAYS_PER_MONTH = 30.0


def months_active(first: str = "first_review", last: str = "last_review"):
    """Days between first and last review over 30, raised to 1; NULL without dates."""
    months = F.datediff(F.col(last), F.col(first)).cast("double") / F.lit(DAYS_PER_MONTH)
    return F.when(months < 1, F.lit(1.0)).otherwise(months)


def review_activity(reviews: DataFrame) -> DataFrame:
    """Per listing: review count, first and last dates, months active and reviews per month.

    Exact repeats count, as stored.  One hash aggregate with partial
    aggregation, so a listing with a large share of reviews does not skew.
    """
    return (
        reviews.groupBy("listing_id")
        .agg(
            F.count("id").alias("review_count"),
            F.min("date").alias("first_review"),
            F.max("date").alias("last_review"),
        )
        .withColumn("months_active", months_active())
        .withColumn("review_frequency", F.col("review_count") / F.col("months_active"))
    )


def add_review_metrics(listings: DataFrame, reviews: DataFrame | None) -> DataFrame:
    """Left-join review count and frequency on ``id = listing_id``.

    Listings without reviews get NULL in both columns, not 0; with no reviews
    table at all (``None``) the listings are returned unchanged.
    """
    if reviews is None:
        return listings
    key = "id" if "id" in listings.columns else listings.columns[0]
    activity = review_activity(reviews).select("listing_id", "review_count", "review_frequency")
    joined = listings.join(activity, listings[key] == activity["listing_id"], "left")
    return joined.select(*[listings[c] for c in listings.columns], "review_count", "review_frequency")


def listing_rating_trend(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """Per listing and month with scored reviews: their number and mean, the mean to date and the change.

    Copies of a review or a score count once; reviews without a date or a
    score are left out.  ``score_change`` is NULL in a listing's first month.
    """
    scored = (
        reviews.filter("date IS NOT NULL").select("id", "listing_id", "date").dropDuplicates(["id"])
        .join(scores.filter("score IS NOT NULL").dropDuplicates(["review_id"]), F.col("id") == F.col("review_id"))
    )
    months = scored.groupBy("listing_id", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("scored_reviews"), F.sum("score").alias("total"))
    by_month = Window.partitionBy("listing_id").orderBy("month")
    mean = F.col("total") / F.col("scored_reviews")
    return months.select(
        "listing_id", "month", "scored_reviews", mean.alias("avg_score"),
        (F.sum("total").over(by_month) / F.sum("scored_reviews").over(by_month)).alias("avg_score_to_date"),
        (mean - F.lag(mean).over(by_month)).alias("score_change"),
    )


# DuckDB statement over the views of ``lodgelens.plans.enrich.with_views``,
# used by the test suite to cross-check the Spark operator.

REVIEW_ACTIVITY_SQL = (
    "SELECT listing_id, review_count, first_review, last_review, months_active, review_frequency FROM review_activity"
)


def monthly_review_volume(reviews: DataFrame) -> DataFrame:
    """Per month of review date: reviews, distinct reviewers and listings reviewed.

    The demand trend seen through guest reviews.  Reviews without a date are
    left out.  Distinct counts are pre-aggregated per month and key, so a
    frequent traveller or a heavily reviewed listing does not concentrate in
    one task.
    """
    dated = reviews.filter(F.col("date").isNotNull()).withColumn("month", F.trunc("date", "month"))
    return (
        dated.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.countDistinct("reviewer_id").alias("reviewers"),
            F.countDistinct("listing_id").alias("listings"),
        )
        .orderBy("month")
    )


MONTHLY_REVIEW_VOLUME_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS reviews,
       count(DISTINCT reviewer_id) AS reviewers, count(DISTINCT listing_id) AS listings
FROM reviews WHERE date IS NOT NULL GROUP BY 1"""

LISTING_RATING_TREND_SQL = """
WITH months AS (
    SELECT r.listing_id, CAST(date_trunc('month', r.date) AS DATE) AS month, count(*) AS scored_reviews, sum(s.score) AS total
    FROM (SELECT DISTINCT id, listing_id, date FROM reviews WHERE date IS NOT NULL) r
    JOIN (SELECT DISTINCT review_id, score FROM review_scores WHERE score IS NOT NULL) s ON s.review_id = r.id
    GROUP BY 1, 2
)
SELECT listing_id, month, scored_reviews, total / scored_reviews AS avg_score,
       sum(total) OVER w / sum(scored_reviews) OVER w AS avg_score_to_date,
       total / scored_reviews - lag(total / scored_reviews) OVER w AS score_change
FROM months WINDOW w AS (PARTITION BY listing_id ORDER BY month)"""
