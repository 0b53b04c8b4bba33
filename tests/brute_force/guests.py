"""Expected outputs of the hotel request, catalogue and review jobs."""

import re
from datetime import UTC, datetime
from functools import cache

from tests.brute_force.terms import (
    MALFORMED,
    clean,
    normalize_text,
    label,
    mean_rating,
    of,
    output_columns,
    trim_to_none,
)


def parse_activity_time(text):
    try:
        format_match = re.fullmatch(
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}", text or "", re.ASCII
        )
        return format_match and datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f").replace(
            tzinfo=UTC
        )
    except ValueError:
        return None


@output_columns(
    """message_id bigint, status string, guest_email string, hotel_id string, activity_at timestamp, hotel_name string,
    city string, similar_hotels string"""
)
def parse_hotel_requests(data):
    for m in data.messages("hotel_requests"):
        if m.context is None:
            status = "broken" if m.doc is MALFORMED else "no_context"
        else:
            status = (
                "no_hotel"
                if m.hotel_id is None
                else "ok" if m.hotel_id in data.amenities else "unknown_hotel"
            )
        guest_email = normalize_text(label(m.context, "Customer Email"))
        activity_at = parse_activity_time(label(m.context, "Activity Time"))
        yield m.message_id, status, guest_email, m.hotel_id, activity_at, *[
            label(m.context, name) for name in ("Hotel Name", "City", "Similar Hotels")
        ]


@output_columns("message_id bigint, review_no int, review_text string, copies int")
def split_request_reviews(data):
    for m in data.messages("hotel_requests"):
        review_texts = [
            trim_to_none(segment)
            for segment in (label(m.context, "Reviews") or "").split("|||")
            if trim_to_none(segment)
        ]
        yield from (
            (m.message_id, review_texts.index(text) + 1, text, review_texts.count(text))
            for text in set(review_texts)
        )


@output_columns(
    "message_id bigint, hotel_id string, matching_amenities string, unavailable_amenities string, match_score int"
)
def guest_amenity_match(data):
    for m in data.messages("hotel_requests"):
        if m.hotel_id in data.amenities:
            matching_amenities = [
                amenity for amenity in m.wishes if amenity in data.amenities[m.hotel_id]
            ]
            unavailable_amenities = [
                amenity for amenity in m.wishes if amenity not in matching_amenities
            ]
            yield m.message_id, m.hotel_id, ",".join(matching_amenities), ",".join(
                unavailable_amenities
            ), (100 * len(matching_amenities) // len(m.wishes) if m.wishes else None)


@output_columns(
    "hotel_id string, amenities string, review_count bigint, mean_rating double, recent_reviews string"
)
def hotel_reviews_lookup(data):
    for hotel_id, amenities in data.amenities.items():
        reviews = data.reviews[hotel_id]
        distinct_texts = list(dict.fromkeys(review.review_text for review in reviews))
        yield hotel_id, ",".join(amenities), len(reviews), mean_rating(
            reviews
        ), "|||".join(distinct_texts[:5]) or "No reviews found"


@output_columns(
    "message_id bigint, amenity string, mentions bigint, mean_rating double, newest_review_id bigint"
)
def reviews_for_guest_preferences(data):
    @cache
    def normalize_words(text):
        return " ".join(re.findall("[a-z]+", text.lower()))

    @cache
    def find_matching_reviews(hotel_id, amenity):
        return [
            review
            for review in data.reviews[hotel_id]
            if normalize_words(amenity)
            and f" {normalize_words(amenity)} "
            in f" {normalize_words(review.review_text)} "
        ]

    for m in data.messages("hotel_requests"):
        for amenity in m.wishes if m.hotel_id else ():
            matching_reviews = find_matching_reviews(m.hotel_id, amenity)
            yield m.message_id, amenity, len(matching_reviews), mean_rating(
                matching_reviews
            ), of(next(iter(matching_reviews), None), "review_id")


@output_columns(
    "message_id bigint, rank_no int, hotel_id string, wishes_met int, shared_amenities int, review_count bigint"
)
def alternative_hotels(data):
    location_by_hotel = {
        row.hotel_id: (row.city, row.country)
        for row in data.table("hotels")
        if None not in (row.city, row.country)
    }
    for m in data.messages("hotel_requests"):
        candidates = [
            (
                hotel_id,
                *[
                    len(set(target_amenities) & set(data.amenities[hotel_id]))
                    for target_amenities in (m.wishes, data.amenities[m.hotel_id])
                ],
                len(data.reviews[hotel_id]),
            )
            for hotel_id, location in location_by_hotel.items()
            if location == location_by_hotel.get(m.hotel_id) and hotel_id != m.hotel_id
        ]
        candidates.sort(
            key=lambda candidate: ([-metric for metric in candidate[1:]], candidate[0])
        )
        yield from (
            (m.message_id, rank, *candidate)
            for rank, candidate in enumerate(candidates[:3], 1)
        )


@output_columns("hotel_id string, included int, omitted bigint, reviews_text string")
def review_context_budget(data):
    for hotel_id in data.amenities:
        included_texts = []
        for text in (
            trim_to_none(clean(review.review_text)) for review in data.reviews[hotel_id]
        ):
            if text and len(text) <= 2000:
                if len("|||".join([*included_texts, text])) > 2000:
                    break
                included_texts.append(text)
        yield hotel_id, len(included_texts), len(data.reviews[hotel_id]) - len(
            included_texts
        ), "|||".join(included_texts) or "No reviews found"
