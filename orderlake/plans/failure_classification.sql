-- Failure class of every FAILURE run from its step results, first matching rule; failed_tests lists the sorted
-- distinct ids of failing test steps.
SELECT run_id, asset_key, partition_key,
       CASE WHEN len(list_filter(coalesce(step_results, []),
                                 lambda s: lower(s.status) = 'fail' AND s.unique_id LIKE 'test.%')) > 0
              THEN 'DATA_CONTRACT'
            WHEN len(list_filter(coalesce(step_results, []),
                                 lambda s: coalesce(lower(s.message) LIKE '%parse%' OR lower(s.message) LIKE '%syntax%'
                                                    OR lower(s.message) LIKE '%compil%', false))) > 0
              THEN 'DETERMINISTIC_CODE'
            WHEN len(list_filter(coalesce(step_results, []),
                                 lambda s: coalesce(lower(s.message) LIKE '%timeout%'
                                                    OR lower(s.message) LIKE '%timed out%', false))) > 0
              THEN 'TRANSIENT_RUNTIME'
            WHEN len(list_filter(coalesce(step_results, []),
                                 lambda s: coalesce(lower(s.message) LIKE '%connection refused%'
                                                    OR lower(s.message) LIKE '%unavailable%', false))) > 0
              THEN 'INFRASTRUCTURE_UNAVAILABLE'
            ELSE 'UNKNOWN' END AS failure_class,
       list_sort(list_distinct(list_transform(
           list_filter(coalesce(step_results, []), lambda s: lower(s.status) = 'fail' AND s.unique_id LIKE 'test.%'),
           lambda s: s.unique_id))) AS failed_tests
FROM asset_runs
WHERE status = 'FAILURE'
