-- The three choices of the stand-in model for each review, joined by line feeds.
WITH prompts AS (
    SELECT DISTINCT
        review_id,
        if(trim(review_text, ' ') <> '', regexp_replace(review_text, '[^ -~]', '', 'g'), NULL) AS prompt
    FROM hotel_reviews
)
SELECT
    review_id,
    if(prompt IS NULL, 'skipped', 'ok') AS status,
    'Summarize:' || left(prompt, 40) || chr(10) || chr(10) || length(prompt) AS response
FROM prompts
