-- The sliding quarters of an hour in which a quarter or more of an agent's calls failed.
WITH calls AS (SELECT DISTINCT * FROM model_calls),
placed AS (
    SELECT
        agent,
        http_status,
        time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(started_at))) - to_minutes(unnest([0, 5, 10]))
            AS window_start
    FROM calls
)
SELECT
    agent,
    window_start,
    count(*) AS calls,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_calls,
    count(*) FILTER (http_status = 429) AS rate_limited
FROM placed
GROUP BY agent, window_start
HAVING calls >= 5 AND 4 * failed_calls >= calls
