-- Company snapshots as periods in which industry, size and technology stay the same.
WITH snapshots AS (
    SELECT
        nullif(regexp_extract(lower(trim(company_domain, ' ')), '^(?:https?://)?(?:www\.)?([^/?#:]*)', 1), '') AS host,
        profile_id,
        make_timestamp(epoch_us(fetched_at)) AS valid_from,
        industry,
        employee_count,
        list_sort(list_distinct(
            list_transform(coalesce(technologies_used, []), lambda name: nullif(lower(trim(name, ' ')), ''))
        )) AS stack
    FROM company_profiles
    WHERE host IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY host, fetched_at ORDER BY profile_id DESC) = 1
),
changes AS (
    SELECT * FROM snapshots
    WINDOW in_time AS (PARTITION BY host ORDER BY valid_from)
    QUALIFY lag(stack) OVER in_time IS DISTINCT FROM stack
        OR lag(industry) OVER in_time IS DISTINCT FROM industry
        OR lag(employee_count) OVER in_time IS DISTINCT FROM employee_count
)
SELECT
    host,
    row_number() OVER (PARTITION BY host ORDER BY valid_from)::INT AS version_no,
    profile_id,
    valid_from,
    lead(valid_from) OVER (PARTITION BY host ORDER BY valid_from) AS valid_to,
    industry,
    employee_count,
    coalesce(array_to_string(stack, ','), '') AS technologies
FROM changes
