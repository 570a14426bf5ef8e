-- uses: winning_rules
WITH votes AS (
    SELECT least(name_a, name_b) AS name_a, greatest(name_a, name_b) AS name_b,
        count(*) FILTER (same_restaurant = 1) AS yes_votes, count(*) FILTER (same_restaurant = 0) AS no_votes
    FROM name_reviews WHERE same_restaurant IN (0, 1) GROUP BY 1, 2
)
SELECT votes.*, coalesce(a.golden_name, trim(name_a, ' ')) AS golden_a,
    coalesce(b.golden_name, trim(name_b, ' ')) AS golden_b,
    CASE
        WHEN yes_votes = no_votes THEN 'disputed'
        WHEN yes_votes > no_votes THEN if(golden_a = golden_b, 'right_merge', 'missed_merge')
        ELSE if(golden_a = golden_b, 'wrong_merge', 'right_split')
    END AS outcome,
    (SELECT count(*) FROM orders_raw WHERE restaurant_name IN (name_a, name_b)) AS loads
FROM votes
LEFT JOIN winning_rules a ON a.match_key = lower(trim(name_a, ' '))
LEFT JOIN winning_rules b ON b.match_key = lower(trim(name_b, ' '))
