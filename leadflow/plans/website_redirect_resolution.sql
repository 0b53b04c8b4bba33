-- Where each host's redirects lead, followed one step at a time.
WITH RECURSIVE fetches AS (
    SELECT
        *,
        nullif(regexp_extract(lower(trim(url, ' ')), '^(?:https?://)?(?:www\.)?([^/?#:]*)', 1), '') AS host,
        nullif(regexp_extract(lower(trim(redirect_url, ' ')), '^(?:https?://)?(?:www\.)?([^/?#:]*)', 1), '') AS target
    FROM company_pages
    WHERE host IS NOT NULL
),
states AS (
    SELECT host AS reached, http_status, page_id, target FROM fetches
    WHERE http_status IN (200, 301, 302)
    QUALIFY row_number() OVER (PARTITION BY host ORDER BY fetched_at DESC, page_id DESC) = 1
),
walks AS (
    SELECT DISTINCT host, host AS reached, []::VARCHAR[] AS passed FROM fetches
    UNION ALL
    SELECT host, target, list_append(passed, reached)
    FROM walks JOIN states USING (reached)
    WHERE http_status <> 200 AND NOT list_contains(passed, reached)
)
SELECT
    host,
    CASE WHEN http_status = 200 THEN 'resolved' WHEN http_status IS NULL THEN 'dead_end' ELSE 'loop' END AS outcome,
    if(http_status = 200, reached, NULL) AS final_host,
    if(http_status = 200, page_id, NULL) AS page_id,
    if(http_status = 200, len(passed), NULL)::INT AS hops
FROM walks LEFT JOIN states USING (reached)
QUALIFY row_number() OVER (PARTITION BY host ORDER BY len(passed) DESC) = 1
