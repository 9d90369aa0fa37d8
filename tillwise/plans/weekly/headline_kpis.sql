-- uses: metric_deltas
FROM (SELECT store_id,
             list_position(['revenue', 'orders', 'conversion_rate', 'site_roi', 'roas'], metric) AS ord,
             metric, current_value, previous_value, delta, kind
      FROM metric_deltas)
WHERE ord IS NOT NULL
