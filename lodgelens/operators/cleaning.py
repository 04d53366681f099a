"""Cleaning of parsed listings and the outlier filter.

``clean_listings`` is a narrow chain (no shuffle): price filter, room-type
mapping, text defaults, then zeros for missing numbers.  Outliers are not
removed there; ``remove_outliers`` is a separate, explicit step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelens.sources.readers import PARSED_TABLES_SQL

#: Raw room-type labels and their display labels; other values pass unchanged.
ROOM_TYPE_LABELS = {
    "Entire home/apt": "Entire Home",
    "Private room": "Private Room",
    "Shared room": "Shared Room",
    "Hotel room": "Hotel Room",
}

#: Defaults for missing text.
TEXT_DEFAULTS = {"neighbourhood": "Unknown", "host_name": "Unknown Host"}

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the integer, decimal and floating-point columns of ``df``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


#: Columns identifying a listing row: the id and, when present, the scrape.
ROW_KEYS = ("id", "scrape_id")


def row_keys(df: DataFrame) -> list[str]:
    """The row-identifying columns present in ``df``."""
    return [c for c in ROW_KEYS if c in df.columns]


def filter_valid_price(df: DataFrame, column: str = "price") -> DataFrame:
    """Keep rows whose price is a number above 0 (NULL and NaN are dropped)."""
    price = F.col(column)
    return df.filter(price.isNotNull() & ~F.isnan(price) & (price > 0))


def standardize_room_type(df: DataFrame, column: str = "room_type") -> DataFrame:
    """Map raw room-type labels to display labels; matching is exact."""
    if column not in df.columns:
        return df
    return df.replace(ROOM_TYPE_LABELS, subset=[column])


def fill_text_defaults(df: DataFrame) -> DataFrame:
    """NULL neighbourhood becomes ``Unknown`` and NULL host name ``Unknown Host``."""
    defaults = {c: v for c, v in TEXT_DEFAULTS.items() if c in df.columns}
    return df.fillna(defaults) if defaults else df


def fill_numeric_zero(df: DataFrame) -> DataFrame:
    """Every NULL or NaN in a numeric column becomes 0, ids and coordinates included."""
    cols = numeric_columns(df)
    return df.fillna(0, subset=cols) if cols else df


def clean_listings(df: DataFrame) -> DataFrame:
    """Price filter, room-type mapping, text defaults and zero fill, in that order.

    No rows are deduplicated and no outliers are removed: repeated scrapes and
    exact repeats stay.  Neighbourhood text is compared as is.
    """
    return (
        df.transform(filter_valid_price)
        .transform(standardize_room_type)
        .transform(fill_text_defaults)
        .transform(fill_numeric_zero)
    )


def remove_outliers(df: DataFrame, column: str = "price", n_std: float = 3.0) -> DataFrame:
    """Keep rows within ``n_std`` sample standard deviations of the mean, bounds inclusive.

    Mean and deviation come from one scalar subquery over all non-NULL values.
    Rows with a NULL value are dropped, and when the deviation is undefined (a
    single value) no row is kept.  Where all values are equal every one is
    kept, although the mean may be rounded off them.
    """
    value = F.col(column)
    stats = df.select(F.struct(F.avg(value).alias("m"), F.stddev_samp(value).alias("s")).alias("st")).scalar()
    # Bound to one column so the subquery is planned and run once.
    with_stats = df.withColumn("_outlier_stats", stats)
    m, s = F.col("_outlier_stats.m"), F.col("_outlier_stats.s")
    low = m - F.lit(n_std) * s
    high = m + F.lit(n_std) * s
    return with_stats.filter(value.isNotNull() & ((s == 0) | ((value >= low) & (value <= high)))).drop("_outlier_stats")


# DuckDB statements of the same cleaning, used by the test suite as cross-checks.

_BIGINT_COLUMNS = (
    "id", "scrape_id", "host_id", "zipcode", "accommodates", "bedrooms", "beds",
    "minimum_nights", "maximum_nights", "availability_365", "number_of_reviews", "review_scores_rating",
)
_DOUBLE_COLUMNS = ("latitude", "longitude", "bathrooms", "price")

_ROOM_TYPE_SQL = "CASE room_type " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in ROOM_TYPE_LABELS.items()) + " ELSE room_type END"
_TEXT_DEFAULTS_SQL = ", ".join(f"coalesce({c}, '{v}') AS {c}" for c, v in TEXT_DEFAULTS.items())
_ZERO_FILL_SQL = ", ".join(
    [f"coalesce({c}, 0) AS {c}" for c in _BIGINT_COLUMNS]
    + [f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}" for c in _DOUBLE_COLUMNS]
)
_VALID_PRICE_SQL = "price IS NOT NULL AND NOT isnan(price) AND price > 0"

#: Common table expressions up to ``clean_listings``.
CLEAN_LISTINGS_CTE = f"""{PARSED_TABLES_SQL},
clean_listings AS (
    SELECT * REPLACE ({_ROOM_TYPE_SQL} AS room_type, {_TEXT_DEFAULTS_SQL}, {_ZERO_FILL_SQL})
    FROM parsed_listings WHERE {_VALID_PRICE_SQL}
)"""

FILTER_VALID_PRICE_SQL = f"WITH {PARSED_TABLES_SQL} SELECT * FROM parsed_listings WHERE {_VALID_PRICE_SQL}"
STANDARDIZE_ROOM_TYPE_SQL = f"WITH {PARSED_TABLES_SQL} SELECT * REPLACE ({_ROOM_TYPE_SQL} AS room_type) FROM parsed_listings"
FILL_TEXT_DEFAULTS_SQL = f"WITH {PARSED_TABLES_SQL} SELECT * REPLACE ({_TEXT_DEFAULTS_SQL}) FROM parsed_listings"
FILL_NUMERIC_ZERO_SQL = f"WITH {PARSED_TABLES_SQL} SELECT * REPLACE ({_ZERO_FILL_SQL}) FROM parsed_listings"
CLEAN_LISTINGS_SQL = f"WITH {CLEAN_LISTINGS_CTE} SELECT * FROM clean_listings"
REMOVE_OUTLIERS_SQL = f"""WITH {PARSED_TABLES_SQL},
st AS (SELECT avg(price) AS m, stddev_samp(price) AS s FROM parsed_listings)
SELECT p.* FROM parsed_listings p, st
WHERE p.price IS NOT NULL AND p.price >= st.m - 3 * st.s AND p.price <= st.m + 3 * st.s"""
