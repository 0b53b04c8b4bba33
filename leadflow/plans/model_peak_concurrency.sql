-- The most calls in flight per agent and day. The load can peak only when a call or a day starts.
WITH spans AS (
    SELECT DISTINCT
        call_id,
        agent,
        make_timestamp(epoch_us(started_at)) AS starts,
        starts + to_milliseconds(latency_ms) AS ends
    FROM model_calls
    WHERE latency_ms > 0
),
instants AS (
    SELECT agent, starts AS instant FROM spans
    UNION SELECT agent, unnest(generate_series(starts::DATE::TIMESTAMP, ends, INTERVAL 1 DAY)) FROM spans
),
loads AS (
    SELECT agent, instant, count(*) AS in_flight
    FROM instants JOIN spans USING (agent)
    WHERE starts <= instant AND instant < ends
    GROUP BY agent, instant
)
SELECT agent, instant::DATE AS call_day, in_flight AS peak_calls, instant AS peak_at
FROM loads
QUALIFY row_number() OVER (PARTITION BY agent, instant::DATE ORDER BY in_flight DESC, instant) = 1
