-- What the three example agents publish on each of their handoff topics.
WITH viewed AS (
    SELECT
        message_id,
        regexp_replace(raw_data, '[^ -~]', '', 'g') AS prompt,
        nullif(trim(regexp_extract(prompt, 'Hotel ID: \|([^|]*)', 1), ' '), '') AS hotel_id
    FROM hotel_requests
    WHERE raw_data IS NOT NULL
),
offers AS (
    SELECT
        hotel_id,
        list_distinct(list_transform(coalesce(amenities, []), lambda name: nullif(lower(trim(name, ' ')), '')))
            AS offered
    FROM hotels
),
reports AS (
    SELECT message_id, coalesce(hotel_id, 'null') || ':' || coalesce(len(offered)::VARCHAR, 'null') AS payload
    FROM viewed LEFT JOIN offers USING (hotel_id)
)
SELECT unnest(['reports', 'audit']) AS topic, 'insights' AS agent, message_id, payload, 2 AS rounds FROM reports
UNION ALL SELECT unnest(['drafts', 'audit']), 'writer', message_id, 'draft ' || payload, 1 FROM reports
UNION ALL
SELECT 'triaged', 'triage', message_id, length(regexp_replace(raw_data, '[^ -~]', '', 'g'))::VARCHAR, 1
FROM incoming_leads
WHERE raw_data IS NOT NULL
