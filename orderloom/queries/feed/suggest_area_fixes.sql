-- uses: normalize_areas
WITH unserved AS (
    SELECT area, sum(loads)::BIGINT AS loads FROM normalize_areas WHERE area IS NOT NULL AND NOT is_served GROUP BY area
), near AS (
    SELECT DISTINCT area, served
    FROM (
        SELECT u.area, s.area AS served, unnest(generate_series(0, length(u.area))) AS same
        FROM unserved u, delivery_areas s
    )
    WHERE left(area, same) = left(served, same) AND (
        substr(area, same + 2) IN (substr(served, same + 2), substr(served, same + 1))
        OR substr(area, same + 1) = substr(served, same + 2)
    )
)
SELECT area, loads, CASE WHEN count(served) = 1 THEN min(served) END AS suggested_area
FROM unserved LEFT JOIN near USING (area) GROUP BY area, loads
