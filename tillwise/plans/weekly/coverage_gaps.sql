-- uses: source_coverage, aligned_period, row_dates
WITH blocked AS (
    SELECT store_id, feed, usable, bool_and(usable) OVER store AS all_usable,
           least(DATE '2025-09-30', min(last_date) OVER store) AS latest
    FROM source_coverage ANTI JOIN aligned_period USING (store_id)
    WINDOW store AS (PARTITION BY store_id)
)
SELECT store_id, feed, 1 AS ord, 'no_dates' AS reason, NULL::DATE AS missing_date
FROM blocked WHERE NOT usable
UNION ALL
SELECT store_id, feed, row_number() OVER (PARTITION BY store_id, feed ORDER BY report_date)::INT AS ord,
       'gap', report_date
FROM (SELECT store_id, feed, latest - unnest(range(14))::INT AS report_date FROM blocked WHERE all_usable)
ANTI JOIN row_dates USING (store_id, feed, report_date)
QUALIFY ord <= 10
