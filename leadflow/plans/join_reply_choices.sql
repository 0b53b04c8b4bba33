-- The reply text of each successful call.
WITH calls AS (SELECT DISTINCT * FROM model_calls)
SELECT
    call_id,
    coalesce(array_to_string([coalesce(choice.content, '') FOR choice IN choices], chr(10)), '') AS reply,
    coalesce(len(choices), 0)::INT AS choice_count,
    coalesce(list_contains([choice.finish_reason FOR choice IN choices], 'length'), false) AS truncated,
    if(call_round = 2, coalesce(list_sum([len(choice.tool_calls) FOR choice IN choices]), 0), 0)::INT
        AS ignored_tool_calls
FROM calls
WHERE http_status = 200
