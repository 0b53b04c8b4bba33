-- Calls, failures, slow calls and tokens per day, agent and model.
WITH calls AS (SELECT DISTINCT * FROM model_calls)
SELECT
    make_timestamp(epoch_us(started_at))::DATE AS started_on,
    agent,
    coalesce(model_name, 'UNKNOWN') AS model_name,
    count(*) AS calls,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_calls,
    count(*) FILTER (latency_ms > if(agent = 'scoring', 30000, 90000)) AS slow_calls,
    count(*) FILTER (completion_tokens >= 2048) AS capped_calls,
    coalesce(sum(prompt_tokens), 0)::BIGINT AS prompt_tokens,
    coalesce(sum(completion_tokens), 0)::BIGINT AS completion_tokens,
    count(DISTINCT message_id) AS messages
FROM calls
GROUP BY 1, 2, 3
