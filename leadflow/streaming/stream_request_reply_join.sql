-- Hotel requests with the answers that were started within ten minutes of them.
WITH answers AS (SELECT DISTINCT * FROM model_calls WHERE agent = 'hotel' AND call_round = 2 AND http_status = 200)
SELECT
    requests.message_id,
    call_id,
    call_id IS NOT NULL AS answered,
    (epoch_us(started_at) - epoch_us(produced_at)) // 1000 + coalesce(latency_ms, 0) AS wait_ms
FROM hotel_requests AS requests
LEFT JOIN answers
    ON answers.message_id = requests.message_id
    AND epoch_us(started_at) - epoch_us(produced_at) BETWEEN 0 AND 10 * 60 * 1000000
