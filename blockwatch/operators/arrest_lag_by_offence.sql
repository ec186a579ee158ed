-- Days from incident to arrest per offence type, over all arrests linked by case number.
WITH current_incidents AS (
    SELECT * FROM incidents
    WHERE incident_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
pairs AS (
    SELECT CASE WHEN i.primary_type = 'NARCOTICS' AND i.description IN ('POSS: CANNABIS 30GMS OR LESS', 'MANU/DEL:CANNABIS 10GM OR LESS')
        THEN 'NARCOTICS-CANNABIS' ELSE i.primary_type END AS primary_type,
        date_diff('day', CAST(i.date AS DATE), CAST(a.arrest_date AS DATE)) AS days
    FROM (SELECT DISTINCT cb_no, case_number, arrest_date FROM arrests) a
    JOIN current_incidents i ON a.case_number = i.case_number
)
SELECT primary_type, count(*) AS pairs, count(*) FILTER (WHERE days < 0) AS before_incident, count(*) FILTER (WHERE days = 0) AS same_day,
    quantile_disc(days, 0.25) FILTER (WHERE days >= 0) AS p25_days,
    quantile_disc(days, 0.5) FILTER (WHERE days >= 0) AS median_days,
    quantile_disc(days, 0.75) FILTER (WHERE days >= 0) AS p75_days,
    quantile_disc(days, 0.9) FILTER (WHERE days >= 0) AS p90_days,
    max(days) FILTER (WHERE days >= 0) AS max_days
FROM pairs
GROUP BY primary_type
