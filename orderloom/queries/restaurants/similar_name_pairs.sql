-- uses: build_restaurant_master
WITH cores AS (
    SELECT DISTINCT golden_name AS name,
        regexp_replace(split_part(lower(golden_name), ' - ', 1), '[^\p{L}\p{M}\p{N}]', '', 'g') AS core
    FROM build_restaurant_master WHERE core <> ''
), shortened AS (
    SELECT name, core, place, left(core, place - 1) || substr(core, place + 1) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(core))) AS place FROM cores)
), pairs AS (
    SELECT a.name AS one, b.name AS other, 0 AS distance FROM cores a JOIN cores b USING (core) WHERE a.name <> b.name
    UNION ALL
    SELECT a.name, b.name, 1 FROM cores a JOIN shortened b ON a.core = b.rest
    UNION ALL
    SELECT a.name, b.name, 1 FROM shortened a JOIN shortened b USING (place, rest) WHERE a.core <> b.core
)
SELECT DISTINCT least(one, other) AS name_a, greatest(one, other) AS name_b, distance FROM pairs
