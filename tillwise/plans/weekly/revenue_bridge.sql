-- uses: week_pairs
WITH effects AS (
    SELECT store_id, p.revenue::DOUBLE AS opening, c.revenue::DOUBLE AS closing,
           (c.sessions - p.sessions) * p.conversion_rate * p.aov AS traffic,
           c.sessions * (c.conversion_rate - p.conversion_rate) * p.aov AS conversion,
           c.sessions * c.conversion_rate * (c.aov - p.aov) AS basket
    FROM week_pairs
)
SELECT store_id, ord, driver, if(abs(amount) < 0.000001, 0, amount) AS amount
FROM (SELECT store_id, unnest(range(1, 7))::INT AS ord,
             unnest(['previous_revenue', 'traffic_effect', 'conversion_effect', 'aov_effect', 'residual',
                     'current_revenue']) AS driver,
             unnest([opening, traffic, conversion, basket,
                     closing - opening - (traffic + conversion + basket), closing]) AS amount
      FROM effects)
