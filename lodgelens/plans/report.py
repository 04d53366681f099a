"""The market report: ten headline values as formatted text in three sections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.formatting import money_text, plain_decimal_text, thousands_text
from lodgelens.operators.market import MARKET_OVERVIEW_SQL, market_overview


def market_report(enriched: DataFrame) -> DataFrame:
    """Rows ``(section, metric, value)`` of the market report, all text.

    Integers carry comma separators, money is ``$`` with two decimals,
    percentages one decimal; rounding is half to even.  Where a statistic
    is missing, ``nan`` stands for the number: ``$nan``, ``nan%``.
    """
    ov = market_overview(enriched)
    c = F.col
    lines = [
        ("MARKET OVERVIEW", "Total Listings", thousands_text(c("total_listings"))),
        ("MARKET OVERVIEW", "Total Hosts", thousands_text(c("total_hosts"))),
        ("MARKET OVERVIEW", "Average Price", money_text(c("avg_price"))),
        ("MARKET OVERVIEW", "Median Price", money_text(c("median_price"))),
        ("KEY INSIGHTS", "Top Neighborhood", c("top_neighborhood")),
        ("KEY INSIGHTS", "Dominant Room Type", c("dominant_room_type")),
        ("KEY INSIGHTS", "Avg Occupancy Rate", F.concat(plain_decimal_text(c("avg_occupancy") * 100, 1), F.lit("%"))),
        ("KEY INSIGHTS", "Seasonal Premium", F.concat(plain_decimal_text(c("seasonal_premium"), 1), F.lit("%"))),
        ("PRICE RANGE", "Minimum", money_text(c("min_price"))),
        ("PRICE RANGE", "Maximum", money_text(c("max_price"))),
    ]
    entries = F.array(
        *[F.struct(F.lit(s).alias("section"), F.lit(m).alias("metric"), v.alias("value")) for s, m, v in lines]
    )
    return ov.select(F.inline(entries))


# DuckDB statement over the views of ``lodgelens.plans.enrich.with_views``,
# used by the test suite to cross-check the report text.


def _money(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN '$nan' ELSE '$' || format('{{:,.2f}}', {x}) END"


def _decimal(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN 'nan' ELSE format('{{:.1f}}', {x}) END"


_REPORT_LINES = (
    ("MARKET OVERVIEW", "Total Listings", "format('{:,}', total_listings)"),
    ("MARKET OVERVIEW", "Total Hosts", "format('{:,}', total_hosts)"),
    ("MARKET OVERVIEW", "Average Price", _money("avg_price")),
    ("MARKET OVERVIEW", "Median Price", _money("median_price")),
    ("KEY INSIGHTS", "Top Neighborhood", "top_neighborhood"),
    ("KEY INSIGHTS", "Dominant Room Type", "dominant_room_type"),
    ("KEY INSIGHTS", "Avg Occupancy Rate", _decimal("avg_occupancy * 100") + " || '%'"),
    ("KEY INSIGHTS", "Seasonal Premium", _decimal("seasonal_premium") + " || '%'"),
    ("PRICE RANGE", "Minimum", _money("min_price")),
    ("PRICE RANGE", "Maximum", _money("max_price")),
)

MARKET_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s}' AS section, '{m}' AS metric, {v} AS value FROM ({MARKET_OVERVIEW_SQL})" for s, m, v in _REPORT_LINES
)
