-- Violent incidents reported so far per month, and the number expected once late reports are in.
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
last_month AS (SELECT year(max(updated_on)) * 12 + month(max(updated_on)) - 2 AS last FROM incidents),
reports AS (
    SELECT year(f.date) * 12 + month(f.date) - 1 AS m, year(r.first_on) * 12 + month(r.first_on) - 1 AS reported_in
    FROM flagged f JOIN (SELECT incident_id, min(updated_on) AS first_on FROM incidents GROUP BY 1) r USING (incident_id)
    WHERE f.is_violent = 1
),
counts AS (
    SELECT a.m, k.k, count(*) FILTER (WHERE r.reported_in <= a.m + k.k) AS c
    FROM (SELECT DISTINCT m FROM reports) a
    CROSS JOIN last_month
    CROSS JOIN (SELECT unnest(range(0, 400)) AS k) k
    JOIN reports r ON r.m = a.m
    WHERE a.m + k.k <= last
    GROUP BY a.m, k.k
),
growth AS (
    SELECT a.k, CASE WHEN sum(a.c) > 0 THEN sum(b.c) / sum(a.c) ELSE 1 END AS f
    FROM counts a JOIN counts b ON b.m = a.m AND b.k = a.k + 1
    GROUP BY a.k
),
latest AS (SELECT c.* FROM counts c CROSS JOIN last_month WHERE c.m + c.k = last AND c.c > 0)
SELECT format('{:04d}-{:02d}', l.m // 12, l.m % 12 + 1) AS year_month, l.c AS reported,
    l.c * coalesce(product(g.f), 1) AS projected, 100 / coalesce(product(g.f), 1) AS complete_pct
FROM latest l LEFT JOIN growth g ON g.k >= l.k
GROUP BY l.m, l.c
