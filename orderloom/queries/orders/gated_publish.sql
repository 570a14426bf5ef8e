-- uses: data_tests, typed_loads
SELECT
    (test_missing_ids <> 0)::INTEGER + (test_duplicate_ids <> 0)::INTEGER
        + (test_unparsed_dates <> 0)::INTEGER + (test_unexpected_areas <> 0)::INTEGER AS failed_tests,
    failed_tests = 0 AS published,
    rows_before, rows_candidate, if(published, rows_candidate, rows_before) AS rows_after
FROM (
    SELECT *,
        (SELECT count(DISTINCT source_id) FROM typed_loads WHERE loaded_at < '2026-06-01') AS rows_before,
        (SELECT count(DISTINCT source_id) FROM typed_loads) AS rows_candidate
    FROM data_tests
)
