"""Ready-to-run jobs over a data folder holding ``listings``, ``calendar`` and ``reviews``.

Each job takes a session and the folder of the three Parquet tables
(``listings.parquet``, ``calendar.parquet``, ``reviews.parquet``) and returns
a DataFrame.  Jobs that store tables or keep stream state use folders under
the session's shared checkpoint folder (``spark.checkpoint.dir``), keyed by
the input folder's path: new data in the same folder continues the same
tables and streams, and separate folders never share state.  A folder may
hold CSV files (``listings.csv`` and so on) instead of Parquet.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens import schemas
from lodgelens.functions import parsing
from lodgelens.operators import (
    amenities,
    approx,
    booked,
    breaks,
    bundles,
    charts,
    cleaning,
    correlation,
    forecast,
    gaps,
    guests,
    local_markets,
    market,
    neighborhoods,
    nightly,
    occupancy,
    positioning,
    prediction,
    price,
    reviews as review_ops,
    scrapes,
    spatial,
    workbook,
)
from lodgelens.plans import csv_ingest, current_listings, dashboard, drilldown, enrich, export, market_run, report, vetting
from lodgelens.session import ensure_checkpoint_dir, work_dir
from lodgelens.sources import readers, store
from lodgelens.streaming import aggregates as streams


# ---------------------------------------------------------------- inputs


def table_file(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Path and format of table ``name``: Parquet, or CSV where only that is there."""
    path = table_file(data_dir, name)
    csv = path.removesuffix("parquet") + "csv"
    return (csv, "csv") if not store.path_exists(spark, path) and store.path_exists(spark, csv) else (path, "parquet")


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed raw listings of the folder."""
    return readers.read_listings(spark, *table_source(spark, data_dir, "listings"))


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed raw calendar of the folder."""
    return readers.read_calendar(spark, *table_source(spark, data_dir, "calendar"))


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reviews of the folder."""
    return readers.read_reviews(spark, *table_source(spark, data_dir, "reviews"))


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price filter, room-type mapping, text defaults and zero fill, in that order."""
    return cleaning.clean_listings(load_listings(spark, data_dir))


def load_enriched(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = None, materialize: bool = False
) -> DataFrame:
    """Enriched listings, optionally reduced to ``columns`` and materialised.

    Selecting the needed columns first lets Catalyst prune the scans (long
    free-text columns are never read for numeric analyses).  Analyses that
    read the enriched rows several times (a statistic in a subquery, then the
    rows again) ask for ``materialize``: the reduced table is checkpointed to
    the shared checkpoint folder, which cuts the lineage so the calendar and
    review aggregation behind it runs once per job, and a lost executor
    re-reads the checkpoint instead of recomputing the enrichment.
    """
    enriched = enrich.enrich_listings(
        load_listings(spark, data_dir), load_calendar(spark, data_dir), load_reviews(spark, data_dir)
    )
    if columns is not None:
        enriched = enriched.select(*columns)
    if materialize:
        ensure_checkpoint_dir(spark)
        enriched = enriched.checkpoint(eager=True)
    return enriched


#: Enriched columns read by the market overview and report.
OVERVIEW_COLUMNS = (
    "host_id", "neighbourhood", "room_type", "price", "occupancy_rate", "summer_occupancy", "winter_occupancy",
)
#: Enriched columns read by the price model.
MODEL_COLUMNS = ("id", "scrape_id", "price", *prediction.NUMERIC_PREDICTORS, *prediction.CATEGORICAL_PREDICTORS)


def _dataset(data_dir: str) -> str:
    """Short name of an input folder that stays the same as its data grows."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def store_dir(spark: SparkSession, data_dir: str) -> str:
    """Store folder for tables written from the given data folder."""
    return work_dir(spark, "store", _dataset(data_dir))


def _per_row(df: DataFrame, *columns: str) -> DataFrame:
    """The per-row result columns of a job."""
    return df.select(*columns)


# ---------------------------------------------------------------- readers and parsing


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings with the declared schema, price parsed from money text."""
    return load_listings(spark, data_dir)


def read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw calendar with parsed availability flag and price."""
    return load_calendar(spark, data_dir)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reviews with the declared schema, comments intact."""
    return load_reviews(spark, data_dir)


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence of each required listing column."""
    return readers.validate_listings(readers.as_stored(spark, *table_source(spark, data_dir, "listings")))


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and parsed listing price and cleaning fee."""
    raw = readers.read_listings_raw(spark, *table_source(spark, data_dir, "listings"))
    money = parsing.parse_money
    return raw.select(
        "id",
        "scrape_id",
        F.col("price").alias("price_text"),
        money("price").alias("price"),
        F.col("cleaning_fee").alias("cleaning_fee_text"),
        money("cleaning_fee").alias("cleaning_fee"),
    )


def parse_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and parsed calendar availability flag."""
    raw = readers.read_calendar_raw(spark, *table_source(spark, data_dir, "calendar"))
    flag = parsing.parse_flag
    return raw.select("listing_id", "date", F.col("available").alias("available_text"), flag("available").alias("available"))


# ---------------------------------------------------------------- cleaning


def filter_valid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rows whose price is a number above 0 (NULL and NaN are dropped)."""
    return cleaning.filter_valid_price(load_listings(spark, data_dir))


def standardize_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw room-type labels to display labels; matching is exact."""
    return cleaning.standardize_room_type(load_listings(spark, data_dir))


def fill_text_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL neighbourhood becomes ``Unknown`` and NULL host name ``Unknown Host``."""
    return cleaning.fill_text_defaults(load_listings(spark, data_dir))


def fill_numeric_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every NULL or NaN in a numeric column becomes 0, ids and coordinates included."""
    return cleaning.fill_numeric_zero(load_listings(spark, data_dir))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings: priced rows, display room types, text defaults, zeros for missing numbers."""
    return load_clean(spark, data_dir)


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rows within ``n_std`` sample standard deviations of the mean, bounds inclusive."""
    return cleaning.remove_outliers(load_listings(spark, data_dir))


# ---------------------------------------------------------------- price features


def price_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """``price_per_person = price / guests`` (two guests by default)."""
    return _per_row(price.price_per_person(load_clean(spark, data_dir)), "id", "scrape_id", "price", "price_per_person")


def log_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """``log_price = ln(1 + price)``."""
    return _per_row(price.log_price(load_clean(spark, data_dir)), "id", "scrape_id", "price", "log_price")


def price_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier each row by the global price quartiles q1, q2, q3."""
    return _per_row(price.price_category(load_clean(spark, data_dir)), "id", "scrape_id", "price", "price_category")


def price_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised price within the listing's neighbourhood."""
    return _per_row(
        price.price_zscore(load_clean(spark, data_dir)), "id", "scrape_id", "neighbourhood", "price", "price_zscore"
    )


def price_zscore_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised price against all rows; NULL when the deviation is 0 or undefined."""
    return _per_row(price.price_zscore_global(load_clean(spark, data_dir)), "id", "scrape_id", "price", "price_zscore")


def add_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``price_per_person``, ``price_category``, ``price_zscore`` and ``log_price``."""
    return _per_row(
        price.add_price_features(load_clean(spark, data_dir)),
        "id",
        "scrape_id",
        "neighbourhood",
        "price",
        *enrich.PRICE_FEATURE_COLUMNS,
    )


# ---------------------------------------------------------------- calendar and reviews


def listing_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: share of nights booked, mean calendar price and calendar rows."""
    return occupancy.listing_occupancy(load_calendar(spark, data_dir))


def seasonal_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: occupancy in June-August and in December-February, years pooled."""
    return occupancy.seasonal_occupancy(load_calendar(spark, data_dir))


def revenue_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing row: occupancy and monthly revenue potential from its listed price."""
    return occupancy.revenue_potential(load_clean(spark, data_dir), load_calendar(spark, data_dir))


def add_occupancy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join the calendar aggregate on ``id = listing_id`` and add revenue potential."""
    out = occupancy.add_occupancy_metrics(load_clean(spark, data_dir), load_calendar(spark, data_dir))
    return _per_row(out, "id", "scrape_id", "price", *occupancy.OCCUPANCY_COLUMNS)


def review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: review count, first and last dates, months active and reviews per month."""
    return review_ops.review_activity(load_reviews(spark, data_dir))


def add_review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join review count and frequency on ``id = listing_id``."""
    out = review_ops.add_review_metrics(load_clean(spark, data_dir), load_reviews(spark, data_dir))
    return _per_row(out, "id", "scrape_id", *enrich.REVIEW_COLUMNS)


# ---------------------------------------------------------------- neighbourhoods


def neighborhood_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per neighbourhood: mean, exact median, sample std and count of price, and listing count."""
    return neighborhoods.neighborhood_stats(load_clean(spark, data_dir))


def neighborhood_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhoods by mean price, highest first; ties share their average rank."""
    return neighborhoods.neighborhood_rank(load_clean(spark, data_dir))


def add_neighborhood_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the neighbourhood statistics, rank and relative price to every row."""
    out = neighborhoods.add_neighborhood_rankings(load_clean(spark, data_dir))
    return _per_row(out, "id", "scrape_id", "neighbourhood", "price", *neighborhoods.NEIGHBORHOOD_COLUMNS)


def price_vs_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's price against its neighbourhood's mean price, in percent."""
    return neighborhoods.price_vs_neighborhood(load_clean(spark, data_dir))


def neighborhood_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary per neighbourhood of uncleaned listings, most expensive first."""
    return neighborhoods.neighborhood_summary(load_listings(spark, data_dir))


def top_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``top_n`` neighbourhoods by mean price with statistics and overall rank."""
    return neighborhoods.top_neighborhoods(load_enriched(spark, data_dir), 10)


def top_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the neighbourhood with the highest mean price (``N/A`` when empty)."""
    return neighborhoods.top_neighborhood(load_enriched(spark, data_dir))


def neighborhood_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per neighbourhood: mean summer and winter occupancy and the summer premium."""
    return neighborhoods.neighborhood_seasonality(load_enriched(spark, data_dir))


def revenue_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per neighbourhood and room type: listings, mean occupancy, total and mean revenue potential."""
    return neighborhoods.revenue_by_neighborhood(load_enriched(spark, data_dir))


# ---------------------------------------------------------------- enrichment


def enrich_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings with price, occupancy, review and neighbourhood features."""
    return load_enriched(spark, data_dir)


# ---------------------------------------------------------------- market


def market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: listing rows, exact distinct hosts, mean, median, min and max price."""
    return market.market_totals(load_enriched(spark, data_dir))


def average_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: unweighted mean of the listings' occupancy rates."""
    return market.average_occupancy(load_enriched(spark, data_dir))


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: mean summer and winter occupancy and the summer premium in percent."""
    return market.seasonality(load_enriched(spark, data_dir))


def price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: mean, median, std, min, max, percentiles and bias-corrected shape of price."""
    return market.price_statistics(load_enriched(spark, data_dir))


def price_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room type: mean and median price and the number of prices."""
    return market.price_by_room_type(load_enriched(spark, data_dir))


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw room type: rows and share of all rows with a room type."""
    return market.market_share(load_listings(spark, data_dir))


def room_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw room type: listings, mean and median price, mean reviews and market share."""
    return market.room_type_summary(load_listings(spark, data_dir))


def dominant_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the most frequent room type; ties go to the first name; ``N/A`` when empty."""
    return market.dominant_room_type(load_enriched(spark, data_dir))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of ten headline values about the market."""
    return market.market_overview(load_enriched(spark, data_dir, OVERVIEW_COLUMNS, True))


def host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: distinct listings, listing rows and share of all rows, largest hosts first."""
    return market.host_concentration(load_enriched(spark, data_dir, ("host_id", "id"), True))


def monthly_calendar_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month: nights, booked share and mean calendar price."""
    return occupancy.monthly_calendar_trend(load_calendar(spark, data_dir))


def weekday_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the week (1 = Monday ... 7 = Sunday): nights, mean calendar price and premium."""
    return occupancy.weekday_price_premium(load_calendar(spark, data_dir))


def neighborhood_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per neighbourhood and calendar month: nights, booked share and mean calendar price."""
    return occupancy.neighborhood_price_trend(load_listings(spark, data_dir), load_calendar(spark, data_dir))


def superhost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Superhosts against other hosts: listing rows, mean and median price, occupancy and rating."""
    columns = ("host_is_superhost", "price", "occupancy_rate", "review_scores_rating")
    return market.superhost_comparison(load_enriched(spark, data_dir, columns))


def monthly_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of review date: reviews, distinct reviewers and listings reviewed."""
    return review_ops.monthly_review_volume(load_reviews(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing scraped more than once: first and latest price and the change between them."""
    return scrapes.price_changes(load_listings(spark, data_dir))


def amenity_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per amenity: listings with it, their mean price and its premium among like listings."""
    return amenities.amenity_price_premium(load_clean(spark, data_dir))


def stranded_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of open nights shorter than the listing's minimum stay, with the revenue at stake."""
    return gaps.stranded_nights(load_listings(spark, data_dir), load_calendar(spark, data_dir))


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows ``(section, metric, value)`` of the market report, all text."""
    return report.market_report(load_enriched(spark, data_dir, OVERVIEW_COLUMNS, True))


def estimate_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue estimates per row at an assumed occupancy (70 percent by default)."""
    return market.estimate_revenue(load_enriched(spark, data_dir), 0.7)


# ---------------------------------------------------------------- correlation and positioning


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form correlation matrix: one row per ordered feature pair, diagonal included."""
    return correlation.correlation_matrix(load_enriched(spark, data_dir, correlation.ENRICHED_FEATURES, True))


def price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features whose correlation with price exceeds the threshold in size, strongest first."""
    return correlation.price_factors(load_enriched(spark, data_dir, correlation.ENRICHED_FEATURES, True))


def percentile_of_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile rank of each row's price among all non-NULL prices."""
    return positioning.percentile_of_score(load_enriched(spark, data_dir, ("id", "scrape_id", "price"), True))


def position_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market position label of each row from its price percentile."""
    return positioning.position_label(load_enriched(spark, data_dir, ("id", "scrape_id", "price"), True))


def price_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pricing advice for each row against the median of all prices."""
    return positioning.price_recommendation(load_enriched(spark, data_dir, ("id", "scrape_id", "price"), True))


def comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per probe: comparables in its neighbourhood, with a matching room type, and either."""
    return positioning.comparables(load_enriched(spark, data_dir, positioning.PROBE_KEYS, True))


def competitive_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score probe prices against their comparable listings."""
    return positioning.competitive_position(load_enriched(spark, data_dir, positioning.PROBE_KEYS))


def score_price(spark: SparkSession, data_dir: str, price: float, neighbourhood: str | None, room_type: str | None) -> DataFrame:
    """Position of one candidate price among the comparable listings of the folder."""
    probe = spark.createDataFrame([(neighbourhood, room_type, price)], "neighbourhood string, room_type string, price double")
    return positioning.competitive_position(load_enriched(spark, data_dir, positioning.PROBE_KEYS), probe)


def price_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on all priced rows and predict a price for every row."""
    return prediction.price_prediction(load_enriched(spark, data_dir, MODEL_COLUMNS, True))


# ---------------------------------------------------------------- approximate statistics


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of approximate price percentiles p25, p50, p75, p90 and p95."""
    return approx.approx_price_percentiles(load_enriched(spark, data_dir))


def approx_neighborhood_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per neighbourhood: rows and approximate median price."""
    return approx.approx_neighborhood_medians(load_enriched(spark, data_dir))


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct hosts per neighbourhood, plus a whole-market row with a NULL name."""
    return approx.approx_distinct_hosts(load_enriched(spark, data_dir))


# ---------------------------------------------------------------- charts


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of prices up to ``max_price`` with the capped mean and median on every row."""
    return charts.price_histogram(load_enriched(spark, data_dir, ("price",), True))


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of capped prices, on the histogram's count scale."""
    return charts.density_curve(load_enriched(spark, data_dir, ("price",), True))


def neighborhood_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``top_n`` neighbourhoods by mean price; ``bar`` 1 is the highest."""
    return charts.neighborhood_price_bars(load_enriched(spark, data_dir), 15)


def room_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room type: rows and percentage of all rows, no price cap."""
    return market.room_type_distribution(load_enriched(spark, data_dir))


def room_type_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box plot statistics per room type over prices up to ``max_price``."""
    return charts.room_type_box_stats(load_enriched(spark, data_dir, ("room_type", "price"), True))


def price_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location and price of every row priced at most ``max_price``."""
    return charts.price_map_points(load_enriched(spark, data_dir))


def availability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of ``availability_365`` over all rows, uncapped."""
    return charts.availability_histogram(load_enriched(spark, data_dir, ("availability_365",), True))


def reviews_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count against price by room type, for capped prices and review counts."""
    return charts.reviews_vs_price(load_enriched(spark, data_dir))


def price_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per price tier present, with the tier's position in tier order."""
    return charts.price_category_counts(load_enriched(spark, data_dir))


# ---------------------------------------------------------------- workbook sheets


def listing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing row paired with each of its calendar rows; both prices kept."""
    return workbook.listing_days(load_listings(spark, data_dir), load_calendar(spark, data_dir))


def avg_price_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean listing price per zipcode over listing-nights, highest first."""
    return workbook.avg_price_by_zipcode(load_listings(spark, data_dir), load_calendar(spark, data_dir))


def zipcode_price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean listing price over listing-nights for allowed zipcodes, codes as five-digit text."""
    return workbook.zipcode_price_map(load_listings(spark, data_dir), load_calendar(spark, data_dir))


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of calendar prices per week over listing-nights, for weeks starting in range."""
    return workbook.weekly_revenue(load_listings(spark, data_dir), load_calendar(spark, data_dir))


def avg_price_by_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean listing price per bedroom count over listing-nights; missing and 0 left out."""
    return workbook.avg_price_by_bedrooms(load_listings(spark, data_dir), load_calendar(spark, data_dir))


def listings_by_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listings per bedroom count in range, among listings with calendar rows."""
    return workbook.listings_by_bedrooms(load_listings(spark, data_dir), load_calendar(spark, data_dir))


def listing_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean of guests' scores per listing, to date and against the month before."""
    return review_ops.listing_rating_trend(load_reviews(spark, data_dir), spark.read.parquet(table_file(data_dir, "review_scores")))


def nearby_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's price against the ten nearest listings of its room type."""
    return spatial.nearby_comparables(load_clean(spark, data_dir))


def price_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cells where prices are significantly high or low."""
    return spatial.price_hot_spots(load_clean(spark, data_dir))


def competitive_position_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts' candidate prices against comparable listings of the city or district they name."""
    probes = spark.read.parquet(table_file(data_dir, "price_probes"))
    return local_markets.competitive_position_by_city(load_clean(spark, data_dir), probes)


def nightly_price_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advice on the price of each open night against comparable listings open on the same night."""
    return nightly.nightly_price_advice(load_clean(spark, data_dir), load_calendar(spark, data_dir))


def booked_price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each listing likely earns on booked nights, and how good that estimate is."""
    return booked.booked_price_estimate(load_calendar(spark, data_dir))


def review_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reviews to expect per neighbourhood, with last year's forecast beside what came."""
    return forecast.review_demand_forecast(load_listings(spark, data_dir), load_reviews(spark, data_dir))


def rating_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a listing's rating moved to a new lasting level."""
    return breaks.rating_breaks(load_reviews(spark, data_dir), spark.read.parquet(table_file(data_dir, "review_scores")))


def amenity_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amenities offered together, and whether a bundle fetches more than its best single amenity."""
    ensure_checkpoint_dir(spark)
    return bundles.amenity_bundles(load_clean(spark, data_dir))


def guest_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten listings that share most guests with each listing, beyond chance."""
    return guests.guest_overlap(load_reviews(spark, data_dir))


# ---------------------------------------------------------------- stored tables and end-to-end runs


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store parsed listings as table ``listings``; report rows written."""
    return store.write_table(load_listings(spark, data_dir), store_dir(spark, data_dir), "listings")


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store parsed listings, then read the stored ``listings`` table back."""
    folder = store_dir(spark, data_dir)
    store.write_table(load_listings(spark, data_dir), folder, "listings").collect()
    return store.read_table(spark, folder, "listings", schemas.LISTINGS)


def ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the parsed raw tables, uncleaned, and report rows stored per table."""
    complete = readers.has_required_columns(readers.as_stored(spark, *table_source(spark, data_dir, "listings")))
    return store.ingest_all(
        load_listings(spark, data_dir) if complete else None,
        load_calendar(spark, data_dir),
        load_reviews(spark, data_dir),
        store_dir(spark, data_dir),
    )


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the folder's CSV files as typed tables, undeclared columns included, and profile every column."""
    return csv_ingest.ingest_csv_files(spark, data_dir, store_dir(spark, data_dir))


def market_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every subtotal by place, room type and price tier."""
    return drilldown.market_drilldown(load_enriched(spark, data_dir, drilldown.COLUMNS), store_dir(spark, data_dir))


def vet_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw tables into accepted and quarantined rows and report how many rows break which rule."""
    return vetting.vet_market_data(
        readers.read_listings_raw(spark, *table_source(spark, data_dir, "listings")),
        readers.read_calendar_raw(spark, *table_source(spark, data_dir, "calendar")),
        load_reviews(spark, data_dir),
        store_dir(spark, data_dir),
    )


def run_market_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich listings, then store the enriched table, the market overview and the top neighbourhoods."""
    return market_run.run_market_analysis(
        load_listings(spark, data_dir),
        load_calendar(spark, data_dir),
        load_reviews(spark, data_dir),
        store_dir(spark, data_dir),
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every sheet as a table named like the sheet, replacing old contents."""
    return dashboard.dashboard_refresh(
        load_listings(spark, data_dir), load_calendar(spark, data_dir), store_dir(spark, data_dir)
    )


def export_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each chart dataset as its own table and return ``(name, row_count, location)``."""
    enriched = load_enriched(spark, data_dir, export.CHART_COLUMNS)
    return export.export_chart_data(enriched, store_dir(spark, data_dir) + "/charts")


def upsert_listing_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all listing scrapes into the stored current-listings table."""
    table = store_dir(spark, data_dir) + "/current_listings"
    return current_listings.upsert_listing_scrapes(load_listings(spark, data_dir), table)


# ---------------------------------------------------------------- streaming


def _stream_work(spark: SparkSession, data_dir: str, name: str, table: str, keep_removed: bool) -> str:
    """Folder of the stream's progress; a new one when files that it has read were replaced or removed since."""
    work = work_dir(spark, "streams", name, _dataset(data_dir))
    return streams.progress_folder(spark, _stream_source(data_dir, table), work, keep_removed)


def _stream_source(data_dir: str, name: str) -> str:
    """Pattern that matches the table whether it is one file or a folder of part files."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def calendar_stream_occupancy(spark: SparkSession, data_dir: str, keep_removed: bool = False) -> DataFrame:
    """Keep per-listing occupancy and calendar price current as calendar files arrive."""
    work = _stream_work(spark, data_dir, "calendar_occupancy", "calendar", keep_removed)
    return streams.calendar_occupancy_stream(spark, _stream_source(data_dir, "calendar"), work)


def weekly_revenue_stream(spark: SparkSession, data_dir: str, keep_removed: bool = False) -> DataFrame:
    """Running sum of calendar price per week over listing-nights, late rows folded in."""
    listings = load_listings(spark, data_dir)
    work = _stream_work(spark, data_dir, "listing_weeks", "calendar", keep_removed)
    return streams.weekly_revenue_stream(spark, _stream_source(data_dir, "calendar"), listings, work)


def review_stream_activity(spark: SparkSession, data_dir: str, keep_removed: bool = False) -> DataFrame:
    """Keep per-listing review activity current as review files arrive."""
    work = _stream_work(spark, data_dir, "review_activity", "reviews", keep_removed)
    return streams.review_activity_stream(spark, _stream_source(data_dir, "reviews"), work)


def scored_review_stream(spark: SparkSession, data_dir: str, keep_removed: bool = False) -> DataFrame:
    """Reviews with their scores, joined as both arrive."""
    both = f"{data_dir.rstrip('/')}/{{reviews,review_scores}}.parquet"
    work = streams.progress_folder(spark, both, work_dir(spark, "streams", "scored_reviews", _dataset(data_dir)), keep_removed)
    return streams.scored_review_stream(spark, _stream_source(data_dir, "reviews"), _stream_source(data_dir, "review_scores"), work)
