-- The addresses that are one person, linked through shared CRM contacts.
WITH RECURSIVE latest AS (
    SELECT * FROM crm_activities
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY revision DESC) = 1
),
live AS (
    SELECT contact_id, lower(trim(email, ' ')) AS email FROM latest WHERE NOT is_deleted AND trim(email, ' ') <> ''
),
links AS (SELECT DISTINCT * FROM live),
reached AS (
    SELECT DISTINCT email, email AS other FROM links
    UNION
    SELECT reached.email, onward.email
    FROM reached JOIN links ON links.email = reached.other JOIN links AS onward USING (contact_id)
),
owners AS (SELECT email, min(other) AS person_email FROM reached GROUP BY email),
people AS (
    SELECT person_email, count(DISTINCT email) AS emails, count(DISTINCT contact_id) AS contacts, count(*) AS activities
    FROM live JOIN owners USING (email)
    GROUP BY person_email
)
SELECT email, person_email, emails, contacts, activities FROM owners JOIN people USING (person_email)
