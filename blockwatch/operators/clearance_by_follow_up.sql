-- Violent and gun-possession incidents followed by an arrest in their case within fixed times, per year.
WITH current_incidents AS (
    SELECT * FROM incidents
    WHERE incident_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
grouped AS (
    SELECT incident_id, case_number, CAST(date AS DATE) AS day, 'violent' AS offence_group
    FROM current_incidents
    WHERE primary_type IN ('ROBBERY', 'HOMICIDE', 'CRIM SEXUAL ASSAULT', 'CRIMINAL SEXUAL ABUSE', 'AGG CRIMINAL SEXUAL ABUSE')
        OR (primary_type = 'ASSAULT' AND contains(lower(description), 'agg'))
    UNION ALL
    SELECT incident_id, case_number, CAST(date AS DATE), 'gun_possession'
    FROM current_incidents
    WHERE (contains(lower(description), 'gun') OR contains(lower(description), 'firearm'))
        AND regexp_matches(lower(description), 'unlawful poss|possession|register|report')
),
lags AS (
    SELECT g.incident_id, g.offence_group, g.day, min(CAST(a.arrest_date AS DATE) - g.day) AS lag
    FROM grouped g LEFT JOIN arrests a ON a.case_number = g.case_number AND CAST(a.arrest_date AS DATE) >= g.day
    WHERE g.case_number IS NOT NULL
    GROUP BY ALL
)
SELECT CAST(year(day) AS INTEGER) AS year, offence_group, follow_up_days, count(*) AS incidents,
    count(*) FILTER (WHERE lag <= follow_up_days) AS cleared,
    100.0::DOUBLE * count(*) FILTER (WHERE lag <= follow_up_days) / count(*) AS cleared_pct
FROM lags, (SELECT unnest([0, 7, 30, 90, 365]) AS follow_up_days)
WHERE day + CAST(follow_up_days AS INTEGER) < (SELECT max(CAST(arrest_date AS DATE)) FROM arrests)
GROUP BY 1, 2, 3
