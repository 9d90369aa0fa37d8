SELECT *, revenue / orders AS aov,
       coalesce(revenue / nullif(sum(revenue) OVER (PARTITION BY store_id), 0), 0) AS revenue_share
FROM (SELECT store_id,
             nullif(lower(regexp_extract(landing_site, '^[^?#]*\?(?:[^&#]*&)*?utm_source=([^&#]*)', 1)), '')
                 AS utm_source,
             nullif(lower(regexp_extract(referring_site, '://([^/?#:]*)', 1)), '') AS referrer_host,
             count(*) AS orders, coalesce(sum(total_price), 0)::DECIMAL(28, 6) AS revenue
      FROM store_orders
      GROUP BY ALL)
