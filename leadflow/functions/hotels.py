"""Column expressions that extract hotel request fields from the labelled text in the ``context`` column.

The text has the format ``Label: | value | Label: | value ...`` and ends with the reviews.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.text import fold, normalize_string_set, null_if_empty

# Review delimiter and placeholder used in requests and tool results.
REVIEW_SEPARATOR = "|||"
NO_REVIEWS = "No reviews found"

# JSON key that contains the sections of a hotel report.
REPORT_KEY = "hotel_and_guest_research_report"

_ACTIVITY_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}\z"


def extract_label_value(label: str) -> Column:
    """Return the trimmed value between a label's first occurrence and the next pipe, or null if blank."""
    return null_if_empty(
        F.trim(F.regexp_extract("context", rf"\Q{label}: |\E([^|]*)", 1))
    )


def extract_hotel_id() -> Column:
    return extract_label_value("Hotel ID")


def guest_email() -> Column:
    return fold(extract_label_value("Customer Email"))


def wishes() -> Column:
    """Return the guest's preferred amenities, normalised and deduplicated."""
    return normalize_string_set(
        F.split(extract_label_value("Preferred Amenities"), ",")
    )


def parse_activity_time() -> Column:
    """Parse the activity time as a UTC timestamp with millisecond precision. Return null if invalid."""
    timestamp_str = F.regexp_extract(
        extract_label_value("Activity Time"), _ACTIVITY_TIME_PATTERN, 0
    )
    return F.concat(timestamp_str, F.lit("Z")).try_cast("timestamp")


def extract_reviews() -> Column:
    """Extract the trimmed, non-empty reviews from the end of the request, preserving order."""
    text = F.regexp_extract("context", r"(?s)Reviews: \|(.*)", 1)
    reviews = F.transform(
        F.split(text, rf"\Q{REVIEW_SEPARATOR}\E"), lambda review: F.trim(review)
    )
    return F.array_remove(reviews, "")


def valid_rating() -> Column:
    """Return ``rating`` if it is between 1 and 5 inclusive, otherwise null."""
    rating = F.col("rating")
    return F.when(rating.between(1, 5), rating)
