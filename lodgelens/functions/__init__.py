"""Column expressions shared by the operators: parsing, statistics, formatting."""

from lodgelens.functions.formatting import money_text, plain_decimal_text, thousands_text, whole_number_text
from lodgelens.functions.parsing import parse_flag, parse_money
from lodgelens.functions.stats import (
    average_rank,
    histogram_bin,
    kurtosis_unbiased,
    occupancy_rate,
    skewness_unbiased,
)

__all__ = [
    "average_rank",
    "histogram_bin",
    "kurtosis_unbiased",
    "money_text",
    "occupancy_rate",
    "parse_flag",
    "parse_money",
    "plain_decimal_text",
    "skewness_unbiased",
    "thousands_text",
    "whole_number_text",
]
