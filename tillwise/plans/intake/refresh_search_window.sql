-- uses: fetched_days, ingest_organic_search
WITH replaced AS (FROM fetched_days WHERE feed = 'organic_search')
SELECT store_id, report_date, count(*) AS row_count, coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(impressions), 0)::BIGINT AS impressions, refreshed
FROM (SELECT *, false AS refreshed FROM organic_search ANTI JOIN replaced USING (store_id, report_date)
      UNION ALL
      SELECT *, true FROM ingest_organic_search SEMI JOIN replaced USING (store_id, report_date))
GROUP BY ALL
