-- Arrest flag as 0/1 and its products with seven offence flags, per current incident.
WITH current_incidents AS (
    SELECT * FROM incidents
    WHERE incident_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
predicates AS (
    SELECT *,
        contains(lower(description), 'dom') AS p_dom_battery,
        contains(lower(description), 'gun') OR contains(lower(description), 'firearm') AS p_gun,
        primary_type IN ('CRIM SEXUAL ASSAULT', 'CRIMINAL SEXUAL ABUSE', 'AGG CRIMINAL SEXUAL ABUSE') AS p_sex,
        primary_type = 'ASSAULT' AND contains(lower(description), 'agg') AS p_agg,
        primary_type = 'NARCOTICS' AND description IN ('POSS: CANNABIS 30GMS OR LESS', 'MANU/DEL:CANNABIS 10GM OR LESS') AS p_cannabis
    FROM current_incidents
),
flagged AS (
    SELECT *,
        CASE WHEN p_cannabis THEN 'NARCOTICS-CANNABIS' ELSE primary_type END AS relabelled_type,
        CASE WHEN primary_type IN ('GAMBLING', 'CONCEALED CARRY LICENSE VIOLATION', 'NARCOTICS', 'WEAPONS VIOLATION', 'OBSCENITY', 'PROSTITUTION', 'INTERFERENCE WITH PUBLIC OFFICER', 'LIQUOR LAW VIOLATION', 'OTHER NARCOTIC VIOLATION') THEN 1 ELSE 0 END AS enforcement_driven,
        CASE WHEN p_dom_battery THEN 1 ELSE 0 END AS domestic_battery,
        CASE WHEN p_dom_battery OR (domestic AND primary_type IN ('BATTERY', 'ASSAULT', 'CRIM SEXUAL ASSAULT')) THEN 1 ELSE 0 END AS domestic_violence,
        CASE WHEN p_cannabis THEN 1 ELSE 0 END AS simple_cannabis,
        CASE WHEN p_gun THEN 1 ELSE 0 END AS is_gun,
        CASE WHEN p_gun AND (contains(lower(description), 'unlawful poss') OR contains(lower(description), 'possession')
                             OR contains(lower(description), 'register') OR contains(lower(description), 'report')) THEN 1 ELSE 0 END AS gun_possession,
        CASE WHEN p_sex THEN 1 ELSE 0 END AS crim_sex_offense,
        CASE WHEN p_agg THEN 1 ELSE 0 END AS is_agg_assault,
        CASE WHEN primary_type IN ('ROBBERY', 'HOMICIDE') OR p_sex OR p_agg THEN 1 ELSE 0 END AS is_violent,
        CASE WHEN primary_type = 'BURGLARY' THEN 1 ELSE 0 END AS is_burglary,
        CASE WHEN primary_type = 'HOMICIDE' THEN 1 ELSE 0 END AS is_homicide,
        CASE WHEN primary_type = 'THEFT' THEN 1 ELSE 0 END AS is_theft,
        CASE WHEN domestic THEN 1 ELSE 0 END AS is_domestic,
        CASE WHEN primary_type = 'ROBBERY' THEN 1 ELSE 0 END AS is_robbery,
        CASE WHEN (primary_type IN ('ROBBERY', 'HOMICIDE') OR p_sex OR p_agg) AND p_gun THEN 1 ELSE 0 END AS violent_gun,
        CASE WHEN arrest THEN 1 ELSE 0 END AS is_arrest
    FROM predicates
)
SELECT incident_id, is_arrest,
    is_arrest * is_gun AS gun_arrests,
    is_arrest * gun_possession AS gun_poss_arrests,
    is_arrest * is_robbery AS robbery_arrests,
    is_arrest * is_violent AS violent_arrests,
    is_arrest * is_homicide AS homicide_arrests,
    is_arrest * is_agg_assault AS agg_assault_arrests,
    is_arrest * is_theft AS theft_arrests
FROM flagged
