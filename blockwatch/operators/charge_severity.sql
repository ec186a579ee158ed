-- Gravest charge type of violent and gun-possession arrests per year of arrest.
WITH current_incidents AS (
    SELECT * FROM incidents
    WHERE incident_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
flagged AS (
    SELECT *,
        CAST(coalesce(contains(lower(description), 'gun') OR contains(lower(description), 'firearm'), false) AS INTEGER) AS is_gun,
        CAST(coalesce((contains(lower(description), 'gun') OR contains(lower(description), 'firearm'))
            AND regexp_matches(lower(description), 'unlawful poss|possession|register|report'), false) AS INTEGER) AS gun_possession,
        CAST(primary_type IN ('ROBBERY', 'HOMICIDE', 'CRIM SEXUAL ASSAULT', 'CRIMINAL SEXUAL ABUSE', 'AGG CRIMINAL SEXUAL ABUSE')
            OR coalesce(primary_type = 'ASSAULT' AND contains(lower(description), 'agg'), false) AS INTEGER) AS is_violent
    FROM current_incidents
),
groups AS (
    SELECT case_number, 'violent' AS offence_group FROM flagged WHERE is_violent = 1
    UNION
    SELECT case_number, 'gun_possession' FROM flagged WHERE gun_possession = 1
),
grouped AS (
    SELECT year(a.arrest_date) AS year, g.offence_group,
        coalesce(list_contains(string_split(a.charges_type, ' | '), 'F'), false) AS f,
        coalesce(list_contains(string_split(a.charges_type, ' | '), 'M'), false) AS m
    FROM (SELECT DISTINCT cb_no, case_number, arrest_date, charges_type FROM arrests) a
    JOIN groups g ON a.case_number = g.case_number
)
SELECT year, offence_group, count(*) AS arrests, count(*) FILTER (WHERE f) AS felony, count(*) FILTER (WHERE m AND NOT f) AS misdemeanour,
    count(*) FILTER (WHERE NOT f AND NOT m) AS untyped,
    round_even(count(*) FILTER (WHERE f) / count(*) * 100.0 * 100.0, 0) / 100.0 AS felony_pct
FROM grouped
GROUP BY year, offence_group
