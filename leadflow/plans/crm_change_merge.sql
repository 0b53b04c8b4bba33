-- The highest revision of each CRM activity, unless that deletes it.
WITH latest AS (
    SELECT * FROM crm_activities
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY revision DESC) = 1
)
SELECT activity_id, revision, contact_id, email, company_domain, activity_type, campaign_type,
    make_timestamp(epoch_us(occurred_at)) AS occurred_at, amount, note
FROM latest
WHERE NOT is_deleted
