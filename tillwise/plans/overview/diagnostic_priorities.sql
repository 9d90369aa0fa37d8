-- uses: mart_findings
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY urgency)::INT AS ord,
       coalesce(finding, 'collect_data') AS priority
FROM stores
LEFT JOIN (SELECT DISTINCT store_id, finding,
                  list_position(['high_spend_low_conversion', 'high_click_low_add_to_cart',
                                 'high_impression_low_ctr', 'rank_4_20', 'seo_keyword_for_ads',
                                 'ads_keyword_for_seo'], finding) AS urgency
           FROM mart_findings
           WHERE urgency IS NOT NULL) USING (store_id)
