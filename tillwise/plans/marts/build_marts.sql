-- uses: mart_findings
SELECT store_id, mart, count(finding) AS row_count, count(nullif(finding, '')) AS flagged_rows,
       coalesce(sum(cost), 0)::DECIMAL(28, 6) AS cost,
       if(count(finding) = 0, 'empty', 'ready') AS status
FROM (SELECT store_id, unnest(['channel_performance', 'landing_page_performance', 'ads_diagnosis',
                               'search_opportunities']) AS mart
      FROM stores)
LEFT JOIN mart_findings USING (store_id, mart)
GROUP BY store_id, mart
