-- uses: winning_rules
WITH RECURSIVE walk AS (
    SELECT match_key, [golden_name] AS names, false AS looped FROM winning_rules
    UNION ALL
    SELECT walk.match_key, list_append(names, golden_name), list_contains(names, golden_name)
    FROM walk JOIN winning_rules r ON r.match_key = lower(trim(names[-1], ' '))
    WHERE NOT looped AND golden_name <> names[-1]
)
SELECT match_key, names[1] AS first_name,
    CASE WHEN NOT looped THEN names[-1] END AS final_name,
    CASE WHEN NOT looped THEN len(names) - 1 END::INTEGER AS hops,
    looped AS loops
FROM walk QUALIFY len(names) = max(len(names)) OVER (PARTITION BY match_key)
