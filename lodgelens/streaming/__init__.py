"""Structured Streaming jobs that keep per-listing and per-week results current."""

from lodgelens.streaming.aggregates import (
    calendar_occupancy_stream,
    review_activity_stream,
    weekly_revenue_stream,
)

__all__ = ["calendar_occupancy_stream", "review_activity_stream", "weekly_revenue_stream"]
