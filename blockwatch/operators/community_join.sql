-- Current incidents joined to the community named by their recorded code.
WITH current_incidents AS (
    SELECT * FROM incidents
    WHERE incident_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
communities_dim AS (
    SELECT CAST(CAST(area_num_1 AS DOUBLE) AS INTEGER) AS community_area, community, geometry AS comm_geom FROM communities
)
SELECT c.incident_id, c.community_area, d.community, d.comm_geom
FROM current_incidents c JOIN communities_dim d ON c.community_area = d.community_area
