-- Responses per campaign type and month, each credited to the newest email of the week before it.
WITH latest AS (
    SELECT * FROM crm_activities
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY revision DESC) = 1
),
events AS (
    SELECT * REPLACE (
        nullif(lower(trim(email, ' ')), '') AS email,
        make_timestamp(epoch_us(occurred_at)) AS occurred_at
    )
    FROM latest
    WHERE NOT is_deleted
),
sent AS (SELECT * FROM events WHERE activity_type = 'email_sent' AND email IS NOT NULL AND occurred_at IS NOT NULL),
credits AS (
    SELECT sent.activity_id, (epoch_us(response.occurred_at) - epoch_us(sent.occurred_at)) / 3.6e9 AS waited
    FROM events AS response JOIN sent USING (email)
    WHERE response.activity_type = 'email_replied'
        AND sent.occurred_at BETWEEN response.occurred_at - INTERVAL 168 HOUR AND response.occurred_at
    QUALIFY row_number() OVER (
        PARTITION BY response.activity_id ORDER BY sent.occurred_at DESC, sent.activity_id DESC
    ) = 1
)
SELECT
    coalesce(campaign_type, 'UNKNOWN') AS campaign_type,
    date_trunc('month', occurred_at)::DATE AS month_start,
    count(*) AS sent,
    count(waited) AS replied,
    count(waited) / count(*) AS reply_rate,
    avg(waited) AS mean_hours
FROM sent LEFT JOIN (SELECT activity_id, min(waited) AS waited FROM credits GROUP BY activity_id) USING (activity_id)
GROUP BY 1, 2
