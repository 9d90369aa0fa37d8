-- uses: advised_ad_groups
SELECT store_id,
       row_number() OVER (PARTITION BY store_id
                          ORDER BY cost DESC, roas, campaign_name, ad_group_name)::INT AS ord,
       campaign_name, ad_group_name, cost, clicks, conversions, conversion_value, roas,
       cost / nullif(conversions, 0) AS cpa
FROM advised_ad_groups
QUALIFY ord <= 8
