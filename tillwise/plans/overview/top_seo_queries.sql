-- uses: search_opportunities
SELECT store_id, opportunity_type,
       row_number() OVER (PARTITION BY store_id ORDER BY impressions DESC, query, page)::INT AS ord,
       query, page, impressions, clicks, 100 * ctr AS ctr_pct, position
FROM search_opportunities
WHERE opportunity_type = 'high_impression_low_ctr'
QUALIFY ord <= 10
UNION ALL
SELECT store_id, opportunity_type,
       row_number() OVER (PARTITION BY store_id ORDER BY impressions DESC, position, query, page)::INT AS ord,
       query, page, impressions, clicks, 100 * ctr, position
FROM search_opportunities
WHERE opportunity_type = 'rank_4_20'
QUALIFY ord <= 12
