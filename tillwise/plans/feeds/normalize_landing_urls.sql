-- uses: cleaned_urls
SELECT s.*, if(feed = 'ad_pages', unbased_url, url) AS url
FROM (SELECT store_id, 'landing_traffic' AS feed, landing_page AS raw_url FROM landing_traffic
      UNION SELECT store_id, 'funnel_events', landing_page FROM funnel_events
      UNION SELECT store_id, 'ad_pages', landing_page_url FROM ad_pages) s
JOIN cleaned_urls u ON u.store_id = s.store_id AND u.raw_url IS NOT DISTINCT FROM s.raw_url
