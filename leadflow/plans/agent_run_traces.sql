-- What became of each message at each agent.
WITH logged AS (
    SELECT DISTINCT
        *,
        http_status = 200 AND call_round = CASE
            WHEN agent = 'scoring' THEN 1
            WHEN agent IN ('research', 'outreach', 'nurture', 'hotel') THEN 2
        END AS is_answer,
        epoch_us(started_at) + 1000 * coalesce(latency_ms, 0)::BIGINT AS end_us
    FROM model_calls
)
SELECT
    agent,
    message_id,
    count(*) AS calls,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_calls,
    count(*) FILTER (is_answer) AS answers,
    CASE
        WHEN answers > 1 THEN 'repeated'
        WHEN answers = 1 THEN 'complete'
        WHEN failed_calls < calls THEN 'abandoned'
        ELSE 'failed'
    END AS outcome,
    make_timestamp(epoch_us(min(started_at))) AS first_started_at,
    floor((min(end_us) FILTER (is_answer) - epoch_us(min(started_at))) / 1000)::BIGINT AS elapsed_ms,
    (coalesce(sum(prompt_tokens), 0) + coalesce(sum(completion_tokens), 0))::BIGINT AS tokens
FROM logged
GROUP BY agent, message_id
