"""Shared fixtures: one local Spark session, the test-data folders and small built tables."""

from __future__ import annotations

import datetime as dt
import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

from lodgelens.session import build_session  # the package path is set just above


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", 8, "lodgelens-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd data folders."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)


# An invented harbour town for the tests: two listings in each of three
# neighbourhoods, summer nights for one listing, winter nights for another.

LISTING_COLUMNS = (
    "id bigint, name string, host_id bigint, host_name string, neighbourhood string, latitude double, "
    "longitude double, room_type string, price double, minimum_nights bigint, number_of_reviews bigint, "
    "availability_365 bigint"
)
LISTING_ROWS = [
    (1, "Loft over the bakery", 11, "Ada", "Mill Lane", 10.1, 20.1, "Entire home/apt", 80.0, 2, 10, 73),
    (2, "Attic nook", 11, "Ada", "Mill Lane", 10.1, 20.2, "Private room", 40.0, 1, 30, 146),
    (3, "Boat cabin", 12, "Bo", "Old Quay", 10.2, 20.3, "Entire home/apt", 120.0, 3, 20, 219),
    (4, "Pilot's room", 13, "Cy", "Old Quay", 10.2, 20.4, "Private room", 60.0, 1, 0, 365),
    (5, "Walled garden", 14, "Di", "Harbour Row", 10.3, 20.5, "Entire home/apt", 200.0, 2, 40, 0),
    (6, "Bunk by the stairs", 15, "Eli", "Harbour Row", 10.3, 20.6, "Shared room", 100.0, 5, 5, 292),
]


def _calendar_rows():
    summer = [(1, dt.date(2023, 7, 1 + i), i == 0, 80.0) for i in range(4)]
    winter = [(3, dt.date(2023, 1, 10 + i), i != 0, 120.0) for i in range(4)]
    return summer + winter


def _review_rows():
    days = [(1, dt.date(2022, 5, 1)), (1, dt.date(2022, 5, 20)), (1, dt.date(2022, 6, 30)), (5, dt.date(2022, 8, 8))]
    return [(listing, 900 + i, day, 70 + i, f"visitor {i}", "fine") for i, (listing, day) in enumerate(days)]


@pytest.fixture
def listings(spark):
    return spark.createDataFrame(LISTING_ROWS, LISTING_COLUMNS)


@pytest.fixture
def calendar(spark):
    return spark.createDataFrame(_calendar_rows(), "listing_id bigint, date date, available boolean, price double")


@pytest.fixture
def reviews(spark):
    return spark.createDataFrame(
        _review_rows(),
        "listing_id bigint, id bigint, date date, reviewer_id bigint, reviewer_name string, comments string",
    )
