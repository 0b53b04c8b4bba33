-- Each hotel's reviews reduced to one text, 16 at a time, by a stand-in model that replies with a digest.
WITH RECURSIVE reviews AS (SELECT DISTINCT * FROM hotel_reviews WHERE trim(review_text, ' ') <> ''),
texts AS (
    SELECT
        hotel_id,
        0 AS level,
        row_number() OVER (PARTITION BY hotel_id ORDER BY review_id) - 1 AS place,
        count(*) OVER (PARTITION BY hotel_id) AS siblings,
        regexp_replace(review_text, '[^ -~]', '', 'g') AS text
    FROM reviews
    WHERE hotel_id IS NOT NULL
    UNION ALL
    SELECT hotel_id, level + 1, place // 16, (siblings + 15) // 16, sha256(string_agg(text, chr(10) ORDER BY place))
    FROM texts
    WHERE level = 0 OR siblings > 1
    GROUP BY 1, 2, 3, 4
)
SELECT
    hotel_id,
    count(*) FILTER (level = 0) AS review_count,
    max(level) AS levels,
    count(*) FILTER (level > 0) AS calls,
    arg_max(text, level) AS summary
FROM texts
GROUP BY hotel_id
