-- uses: kpi_comparison
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY k.ord)::INT AS ord, metric,
       if((tone = 'up') <> (metric = 'ad_spend'), 'improved', 'pressured') AS status,
       current_value, previous_value, delta
FROM kpi_comparison k
WHERE metric IN ('revenue', 'aov', 'ad_spend', 'seo_ctr') AND tone <> 'flat'
