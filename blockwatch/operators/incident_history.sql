-- Every state of each incident with the period for which it held.
WITH versions AS (
    SELECT * FROM incidents
    WHERE incident_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY incident_id, updated_on) = 1
),
compared AS (
    SELECT v.*, to_json({v: struct_pack(case_number, date, block, iucr, primary_type, description, location_description, arrest, domestic,
        beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, latitude, longitude, location)}) AS details
    FROM versions v
),
opened AS (
    SELECT * FROM compared
    QUALIFY lag(details) OVER (PARTITION BY incident_id ORDER BY updated_on) IS DISTINCT FROM details
)
SELECT updated_on AS valid_from, lead(updated_on) OVER (PARTITION BY incident_id ORDER BY updated_on) AS valid_to,
    * EXCLUDE (updated_on, details)
FROM opened
