-- Arrest records per year of arrest, split by whether their case matches a current incident.
WITH current_incidents AS (
    SELECT * FROM incidents
    WHERE incident_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
records AS (SELECT DISTINCT cb_no, case_number, arrest_date FROM arrests),
cases AS (SELECT DISTINCT case_number FROM current_incidents WHERE case_number IS NOT NULL)
SELECT year(r.arrest_date) AS year, count(*) AS arrest_records,
    count(*) FILTER (WHERE r.case_number IS NULL) AS without_case,
    count(*) FILTER (WHERE r.case_number IS NOT NULL AND c.case_number IS NOT NULL) AS matched,
    count(*) FILTER (WHERE r.case_number IS NOT NULL AND c.case_number IS NULL) AS unmatched
FROM records r LEFT JOIN cases c ON r.case_number = c.case_number
GROUP BY 1
