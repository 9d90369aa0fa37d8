-- uses: period_summary
SELECT *, median(store_value) OVER (PARTITION BY metric) AS median_value,
       count(*) OVER (PARTITION BY metric) AS store_count,
       rank() OVER (PARTITION BY metric ORDER BY round(store_value, 10) DESC) AS store_rank,
       percent_rank() OVER (PARTITION BY metric ORDER BY round(store_value, 10)) AS percentile
FROM (SELECT store_id, unnest(['conversion_rate', 'site_roi', 'roas', 'seo_ctr']) AS metric,
             unnest([conversion_rate, site_roi, roas, seo_ctr]) AS store_value
      FROM period_summary
      WHERE period = 'current')
