-- uses: ad_group_totals, high_spend_threshold
SELECT g.*,
       coalesce(clicks / nullif(impressions, 0), 0) AS ctr,
       coalesce(conversions / nullif(clicks, 0), 0) AS cvr,
       coalesce(conversion_value / nullif(cost, 0), 0) AS roas,
       coalesce(cost / nullif(conversions, 0), 0) AS cpa,
       CASE WHEN cost < threshold THEN ''
            WHEN conversions < 1 THEN 'high_spend_low_conversion'
            WHEN roas < 1 THEN 'high_spend_low_roas'
            ELSE '' END AS diagnosis
FROM ad_group_totals g JOIN high_spend_threshold USING (store_id)
