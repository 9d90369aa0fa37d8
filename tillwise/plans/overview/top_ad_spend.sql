-- uses: ads_diagnosis
SELECT *, 100 * cost / greatest(1, max(cost) OVER (PARTITION BY store_id)) AS share_of_leader
FROM (SELECT store_id,
             row_number() OVER (PARTITION BY store_id
                                ORDER BY cost DESC, campaign_id, ad_group_id,
                                         campaign_name, ad_group_name)::INT AS ord,
             campaign_id, campaign_name, ad_group_id, ad_group_name, cost, clicks, conversion_value, roas,
             coalesce(nullif(diagnosis, ''), 'ok') AS diagnosis
      FROM ads_diagnosis
      QUALIFY ord <= 8)
