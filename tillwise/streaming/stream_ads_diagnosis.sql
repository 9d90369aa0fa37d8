-- uses: ads_diagnosis, high_spend_threshold
SELECT store_id, campaign_id, campaign_name, ad_group_id, ad_group_name, clicks, cost, conversions,
       conversion_value, roas, threshold, diagnosis
FROM ads_diagnosis JOIN high_spend_threshold USING (store_id)
