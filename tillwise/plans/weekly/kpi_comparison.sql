-- uses: metric_deltas
SELECT store_id, ord, metric,
       if(undefined, NULL, current_value) AS current_value,
       if(metric = 'cpa' AND previous_unconverted, NULL, previous_value) AS previous_value,
       if(undefined, NULL, delta) AS delta,
       if(undefined, 'no_conversions', kind) AS kind,
       CASE WHEN undefined THEN 'flat'
            WHEN kind = 'from_zero' THEN 'up'
            WHEN abs(delta) < 0.005 THEN 'flat'
            WHEN delta > 0 THEN 'up'
            ELSE 'down' END AS tone
FROM (SELECT *, metric = 'cpa' AND current_unconverted AS undefined FROM metric_deltas)
WHERE ord <= 11
