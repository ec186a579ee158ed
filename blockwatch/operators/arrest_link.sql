-- Arrest records with the incidents of their cases; arrests without a match keep one row.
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
)
SELECT a.cb_no, i.incident_id, a.case_number, a.arrest_date, a.charge_1_type, a.charge_1_class, i.date AS incident_date,
    CASE WHEN i.primary_type = 'NARCOTICS' AND i.description IN ('POSS: CANNABIS 30GMS OR LESS', 'MANU/DEL:CANNABIS 10GM OR LESS')
        THEN 'NARCOTICS-CANNABIS' ELSE i.primary_type END AS primary_type,
    i.is_violent, i.is_gun, i.gun_possession, c.community,
    date_diff('day', CAST(i.date AS DATE), CAST(a.arrest_date AS DATE)) AS lag_days
FROM (SELECT DISTINCT * FROM arrests) a
LEFT JOIN flagged i ON a.case_number = i.case_number
LEFT JOIN communities c ON CAST(c.area_num_1 AS INTEGER) = i.community_area
