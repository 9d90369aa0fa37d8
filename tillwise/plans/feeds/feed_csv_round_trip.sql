SELECT * REPLACE (nullif(campaign_name, '') AS campaign_name,
                  nullif(ad_group_name, '') AS ad_group_name,
                  nullif(search_term, '') AS search_term)
FROM ad_terms
