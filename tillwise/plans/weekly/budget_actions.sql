-- uses: advised_ad_groups
SELECT store_id,
       row_number() OVER (PARTITION BY store_id ORDER BY cost DESC, campaign_name, ad_group_name)::INT AS ord,
       action, campaign_name, ad_group_name,
       if(length(campaign_name) > 36, left(campaign_name, 33) || '...', campaign_name) AS campaign_label,
       if(length(ad_group_name) > 30, left(ad_group_name, 27) || '...', ad_group_name) AS ad_group_label,
       cost, conversions, roas
FROM advised_ad_groups
QUALIFY ord <= 10
