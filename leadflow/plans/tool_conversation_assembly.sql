-- The turns of the follow-up request after each successful first call.
WITH calls AS (SELECT DISTINCT * FROM model_calls),
messages AS (
    SELECT 'research' AS agent, * FROM incoming_leads
    UNION ALL SELECT unnest(['outreach', 'nurture']), * FROM scored_leads
    UNION ALL SELECT 'hotel', * FROM hotel_requests
),
opened AS (
    SELECT call_id, agent, choices, regexp_replace(raw_data, '[^ -~]', '', 'g') AS prompt
    FROM calls LEFT JOIN messages USING (agent, message_id)
    WHERE http_status = 200 AND call_round = 1 AND agent IN ('research', 'outreach', 'nurture', 'hotel')
),
said AS (SELECT call_id, unnest(choices) AS choice, generate_subscripts(choices, 1) AS choice_no FROM opened),
requested AS (
    SELECT *, unnest(choice.tool_calls) AS request, generate_subscripts(choice.tool_calls, 1) AS request_no FROM said
),
turns (call_id, place, speaker, tool_call_id, content) AS (
    SELECT call_id, [1], 'developer', NULL::VARCHAR, agent FROM opened
    UNION ALL SELECT call_id, [2], 'user', NULL, prompt FROM opened
    UNION ALL SELECT call_id, [3, choice_no, 0], 'assistant', NULL, choice.content FROM said
    UNION ALL
    SELECT call_id, [3, choice_no, request_no], 'tool', request.id, 'result:' || coalesce(request.name, 'null')
    FROM requested
    UNION ALL SELECT call_id, [4], 'user', NULL, prompt FROM opened WHERE agent <> 'hotel'
)
SELECT call_id, row_number() OVER (PARTITION BY call_id ORDER BY place)::INT AS turn_no, speaker, tool_call_id, content
FROM turns
