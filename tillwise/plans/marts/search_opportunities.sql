-- uses: paid_coverage, paid_terms_for_seo
SELECT store_id, 'GSC' AS source, opportunity_type, keyword, query, page, clicks, impressions, ctr,
       position, o.paid_coverage, 0 AS cost, 0 AS conversions, 0 AS conversion_value
FROM (SELECT 'high_impression_low_ctr' AS opportunity_type, *
      FROM paid_coverage WHERE impressions >= 500 AND ctr < 0.02
      UNION ALL
      SELECT 'rank_4_20', * FROM paid_coverage WHERE position BETWEEN 4 AND 20
      UNION ALL
      SELECT 'seo_keyword_for_ads', *
      FROM paid_coverage c WHERE position BETWEEN 4 AND 20 AND NOT c.paid_coverage) o
UNION ALL
SELECT store_id, 'Google Ads', 'ads_keyword_for_seo', keyword, search_term, '', clicks, impressions, ctr,
       0, true, cost, conversions, conversion_value
FROM paid_terms_for_seo
