"""Readers for the raw listings, calendar and reviews tables.

Each reader applies a declared schema (never inference), parses the money and
flag text columns with built-in expressions, and returns a lazy DataFrame.  A
missing input gives an empty table with the declared columns, so downstream
plans keep a stable schema.  Parquet is the default format; CSV exports of the
same tables are read with multi-line quoted fields and common null tokens.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelens import schemas
from lodgelens.functions.parsing import parse_flag, parse_money

#: Text read as missing in CSV exports (the pandas ``read_csv`` default set).
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _is_missing(exc: AnalysisException) -> bool:
    condition = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
    return (condition() if condition else None) == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(exc)


def _read_csv(spark: SparkSession, path: str, schema: T.StructType, keep_others: bool = False) -> DataFrame:
    """CSV columns by header name; null tokens are missing in every type, absent columns are NULL.

    With ``keep_others``, columns that ``schema`` doesn't declare follow the
    declared ones, typed by ``_number_types``.  Only tables with free text can hold line breaks inside quotes; the others
    are read line by line, so that Spark can split large files.
    """
    free_text = bool({"comments", "description"} & set(schema.names))
    text = spark.read.options(header=True, multiLine=free_text, escape='"', mode="FAILFAST").csv(path)
    present = set(text.columns)

    def typed(field: T.StructField) -> Column:
        if field.name not in present:
            return F.lit(None).cast(field.dataType).alias(field.name)
        value = F.col(f"`{field.name}`")
        value = F.when(~value.isin(*CSV_NULL_TOKENS), value)
        if isinstance(field.dataType, T.LongType):
            value = value.cast("decimal(38,6)")  # exporters write whole numbers with gaps as 98101.0
        return value.cast(field.dataType).alias(field.name)

    others = [f"`{c}`" for c in text.columns if keep_others and c not in schema.names]
    filled = text.select(*(F.when(~F.col(c).isin(*CSV_NULL_TOKENS), F.col(c)).alias(c.strip("`")) for c in others))
    kinds = _number_types(filled) if others else []
    return text.select(*map(typed, schema.fields), *(typed(T.StructField(f.name, kind)) for f, kind in zip(filled.schema, kinds, strict=True)))


def _number_types(text: DataFrame) -> list[T.DataType]:
    """Type of each text column: whole number or number if all its values are, else text.  One pass for all columns."""
    def share(c: str) -> Column:
        number = F.expr(f"try_cast(`{c}` as double)")
        whole = (number == F.floor(number)) & (F.abs(number) < 2**53)
        return F.struct(F.count(f"`{c}`").alias("n"), F.count(number).alias("numbers"), F.count(F.when(whole, 1)).alias("whole"))

    counts = text.agg(*(share(c).alias(f"c{i}") for i, c in enumerate(text.columns))).first()
    return [T.StringType() if r.numbers < r.n or not r.n else T.LongType() if r.whole == r.n else T.DoubleType() for r in counts]


def read_csv_file(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV table with its declared columns typed by ``schema``, and all others it has."""
    return _read_csv(spark, path, schema, keep_others=True)


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    """Read ``path`` with ``schema``; an absent path gives an empty typed table."""
    try:
        if fmt == "csv":
            return _read_csv(spark, path, schema)
        return spark.read.format(fmt).schema(schema).load(path)
    except AnalysisException as exc:
        if _is_missing(exc):
            return spark.createDataFrame([], schema)
        raise


def as_stored(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The table with the columns that its files have; none for an absent path."""
    try:
        return spark.read.format(fmt).option("header", True).load(path)
    except AnalysisException as exc:
        if _is_missing(exc):
            return spark.createDataFrame([], T.StructType([]))
        raise


def read_listings_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Listings exactly as stored, price still money text."""
    return _read(spark, path, schemas.LISTINGS_RAW, fmt)


def read_listings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Listings with the declared schema and ``price`` parsed from money text.

    Every row is kept, repeated scrapes and exact repeats included; text is not
    trimmed or case-folded.
    """
    return parse_listings(read_listings_raw(spark, path, fmt))


def parse_listings(raw: DataFrame) -> DataFrame:
    """Parse the price of raw listings; other columns pass unchanged."""
    return raw.withColumn("price", parse_money("price"))


def read_calendar_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Calendar exactly as stored: flag and price still text."""
    return _read(spark, path, schemas.CALENDAR_RAW, fmt)


def parse_calendar(raw: DataFrame) -> DataFrame:
    """Parse the calendar's availability flag and money-text price."""
    return raw.withColumns({"available": parse_flag("available"), "price": parse_money("price")})


def read_calendar(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Calendar with ``available`` as a nullable boolean and ``price`` as a double.

    Repeated and late rows are kept: nothing is deduplicated or reordered.
    """
    return parse_calendar(read_calendar_raw(spark, path, fmt))


def read_reviews(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reviews with the declared schema; comments are kept byte for byte."""
    return _read(spark, path, schemas.REVIEWS, fmt)


def validate_listings(listings: DataFrame) -> DataFrame:
    """One row per required listing column: ``(column, present)``.

    Only names are checked, not types or values.  The check reads the schema,
    not the data, so it costs no Spark job.
    """
    present = set(listings.columns)
    rows = [(c, c in present) for c in schemas.REQUIRED_LISTING_COLUMNS]
    schema = T.StructType([T.StructField("column", T.StringType()), T.StructField("present", T.BooleanType())])
    return listings.sparkSession.createDataFrame(rows, schema)


def has_required_columns(listings: DataFrame) -> bool:
    """True when listings carries all required columns."""
    return set(schemas.REQUIRED_LISTING_COLUMNS) <= set(listings.columns)


# DuckDB statements of the same parsing, over views named like the raw tables.
# The test suite runs them to cross-check the Spark readers.


def money_sql(column: str) -> str:
    """DuckDB expression parsing money text in ``column``."""
    stripped = f"regexp_replace({column}, '[$,]', '', 'g')"
    return f"CASE WHEN {stripped} = '' THEN 0.0 ELSE CAST({stripped} AS DOUBLE) END"


def flag_sql(column: str) -> str:
    """DuckDB expression parsing a ``t``/``f`` flag in ``column``."""
    return f"CASE WHEN {column} = 't' THEN true WHEN {column} = 'f' THEN false END"


#: Common table expressions ``parsed_listings`` and ``parsed_calendar``.
PARSED_TABLES_SQL = f"""
parsed_listings AS (
    SELECT * REPLACE ({money_sql('price')} AS price) FROM listings
),
parsed_calendar AS (
    SELECT listing_id, date, {flag_sql('available')} AS available, {money_sql('price')} AS price FROM calendar
)"""

READ_LISTINGS_SQL = f"WITH {PARSED_TABLES_SQL} SELECT * FROM parsed_listings"
READ_CALENDAR_SQL = f"WITH {PARSED_TABLES_SQL} SELECT * FROM parsed_calendar"
READ_REVIEWS_SQL = "SELECT listing_id, id, date, reviewer_id, reviewer_name, comments FROM reviews"
PARSE_MONEY_SQL = f"""
SELECT id, scrape_id, price AS price_text, {money_sql('price')} AS price,
       cleaning_fee AS cleaning_fee_text, {money_sql('cleaning_fee')} AS cleaning_fee
FROM listings"""
PARSE_FLAG_SQL = f"SELECT listing_id, date, available AS available_text, {flag_sql('available')} AS available FROM calendar"
VALIDATE_LISTINGS_SQL = """
SELECT r.column_name AS "column", EXISTS (
    SELECT 1 FROM information_schema.columns c WHERE c.table_name = 'listings' AND c.column_name = r.column_name
) AS present
FROM (VALUES ('id'), ('name'), ('host_id'), ('neighbourhood'), ('latitude'), ('longitude'), ('room_type'), ('price'))
    AS r(column_name)"""
