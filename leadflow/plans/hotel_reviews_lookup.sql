-- Every hotel with its amenities, its rating and its five newest distinct reviews.
WITH reviews AS (SELECT DISTINCT * FROM hotel_reviews WHERE trim(review_text, ' ') <> ''),
aged AS (
    SELECT *, row_number() OVER (ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) AS age FROM reviews
),
totals AS (
    SELECT hotel_id, count(*) AS review_count, avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating
    FROM reviews
    GROUP BY hotel_id
),
texts AS (
    SELECT hotel_id, list(review_text ORDER BY age) AS newest_first
    FROM (SELECT hotel_id, review_text, min(age) AS age FROM aged GROUP BY hotel_id, review_text)
    GROUP BY hotel_id
),
offers AS (
    SELECT
        hotel_id,
        list_distinct(list_transform(coalesce(amenities, []), lambda name: nullif(lower(trim(name, ' ')), '')))
            AS offered
    FROM hotels
)
SELECT
    hotel_id,
    coalesce(array_to_string(list_sort(offered), ','), '') AS amenities,
    coalesce(review_count, 0) AS review_count,
    mean_rating,
    coalesce(array_to_string(newest_first[1:5], '|||'), 'No reviews found') AS recent_reviews
FROM offers LEFT JOIN totals USING (hotel_id) LEFT JOIN texts USING (hotel_id)
