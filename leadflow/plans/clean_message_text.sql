-- Every message with all but printable ASCII deleted, and how many characters that took.
WITH messages AS (
    SELECT 'incoming_leads' AS topic, * FROM incoming_leads
    UNION ALL SELECT 'researched_leads', * FROM researched_leads
    UNION ALL SELECT 'scored_leads', * FROM scored_leads
    UNION ALL SELECT 'hotel_requests', * FROM hotel_requests
)
SELECT
    topic,
    message_id,
    regexp_replace(raw_data, '[^ -~]', '', 'g') AS cleaned,
    (length(raw_data) - length(cleaned))::INT AS removed
FROM messages
