-- As many of each hotel's newest reviews as fit into 2,000 characters.
WITH reviews AS (SELECT DISTINCT * FROM hotel_reviews WHERE trim(review_text, ' ') <> ''),
cleaned AS (SELECT *, trim(regexp_replace(review_text, '[^ -~]', '', 'g'), ' ') AS text FROM reviews),
packed AS (
    SELECT
        review_id,
        text,
        sum(length(text) + 3) OVER (PARTITION BY hotel_id ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) - 3
            AS used
    FROM cleaned
    WHERE length(text) BETWEEN 1 AND 2000
    QUALIFY used <= 2000
)
SELECT
    hotel_id,
    count(text)::INT AS included,
    count(review_id) - count(text) AS omitted,
    coalesce(string_agg(text, '|||' ORDER BY used), 'No reviews found') AS reviews_text
FROM hotels LEFT JOIN reviews USING (hotel_id) LEFT JOIN packed USING (review_id)
GROUP BY hotel_id
