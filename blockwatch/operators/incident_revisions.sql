-- Per month of each incident's latest date: revised incidents, arrests added later and reclassifications.
WITH rows_once AS (
    SELECT DISTINCT * FROM incidents WHERE incident_id IS NOT NULL
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY incident_id ORDER BY updated_on ASC) AS first_rank,
        row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) AS last_rank,
        count(*) OVER (PARTITION BY incident_id) AS versions,
        max(datediff('day', date, updated_on) - CASE WHEN date_add(date, INTERVAL (datediff('day', date, updated_on)) DAY) > updated_on THEN 1 ELSE 0 END)
            OVER (PARTITION BY incident_id) AS delay
    FROM rows_once
),
per_incident AS (
    SELECT l.incident_id, strftime(l.date, '%Y-%m') AS year_month, l.versions, l.delay,
        NOT coalesce(f.arrest, false) AND coalesce(l.arrest, false) AS arrest_added,
        (f.primary_type IS DISTINCT FROM l.primary_type) OR (f.description IS DISTINCT FROM l.description) AS reclassified
    FROM ranked l JOIN ranked f ON l.incident_id = f.incident_id AND f.first_rank = 1
    WHERE l.last_rank = 1
)
SELECT year_month, count(*) AS incidents,
    count(*) FILTER (WHERE versions >= 2) AS revised,
    count(*) FILTER (WHERE arrest_added) AS arrest_added,
    count(*) FILTER (WHERE reclassified) AS reclassified,
    max(delay)::BIGINT AS max_delay_days
FROM per_incident
GROUP BY 1
