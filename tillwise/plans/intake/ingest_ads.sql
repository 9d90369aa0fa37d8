-- uses: ok_responses
WITH records AS (
    SELECT store_id, feed, start_date, end_date, unnest(json_extract(document, '$.results[*]')) AS entry
    FROM ok_responses
    WHERE feed IN ('ad_group_days', 'ad_terms', 'ad_pages')
      AND store_id IN (SELECT store_id FROM ok_responses WHERE feed = 'ad_group_days')
)
SELECT store_id, feed, try_cast(entry ->> '$.segments.date' AS DATE) AS report_date,
       coalesce(try_cast(entry ->> '$.campaign.id' AS BIGINT), 0) AS campaign_id,
       coalesce(entry ->> '$.campaign.name', '') AS campaign_name,
       coalesce(try_cast(entry ->> '$.ad_group.id' AS BIGINT), 0) AS ad_group_id,
       coalesce(entry ->> '$.ad_group.name', '') AS ad_group_name,
       if(feed = 'ad_terms', coalesce(entry ->> '$.search_term_view.search_term', ''), NULL) AS search_term,
       if(feed = 'ad_pages', coalesce(entry ->> '$.expanded_landing_page_view.expanded_final_url', ''), NULL)
           AS landing_page_url,
       coalesce(try_cast(entry ->> '$.metrics.impressions' AS BIGINT), 0) AS impressions,
       coalesce(try_cast(entry ->> '$.metrics.clicks' AS BIGINT), 0) AS clicks,
       (coalesce(try_cast(entry ->> '$.metrics.cost_micros' AS BIGINT), 0) * 0.000001)::DECIMAL(18, 6) AS cost,
       coalesce(try_cast(entry ->> '$.metrics.conversions' AS DECIMAL(18, 6)), 0) AS conversions,
       coalesce(try_cast(entry ->> '$.metrics.conversions_value' AS DECIMAL(18, 6)), 0) AS conversion_value
FROM records
WHERE regexp_full_match(entry ->> '$.segments.date', '\d{4}-\d\d-\d\d')
  AND report_date BETWEEN start_date AND end_date
