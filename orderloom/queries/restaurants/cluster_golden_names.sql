-- uses: similar_name_pairs, revenue_by_golden_name
WITH RECURSIVE links AS (
    SELECT name_a AS one, name_b AS other FROM similar_name_pairs
    UNION ALL
    SELECT name_b, name_a FROM similar_name_pairs
), reach AS (
    SELECT restaurant AS golden_name, orders AS loads, restaurant AS member FROM revenue_by_golden_name
    UNION
    SELECT golden_name, loads, other FROM reach JOIN links ON one = member
)
SELECT golden_name, loads, first(member ORDER BY orders DESC, member) AS proposed_name,
    count(*) AS cluster_names, sum(orders)::BIGINT AS cluster_loads
FROM reach JOIN revenue_by_golden_name ON restaurant = member GROUP BY golden_name, loads
