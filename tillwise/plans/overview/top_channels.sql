-- uses: channel_performance
SELECT *, 100 * sessions / greatest(1, max(sessions) OVER (PARTITION BY store_id)) AS share_of_leader
FROM (SELECT store_id,
             row_number() OVER (PARTITION BY store_id
                                ORDER BY revenue DESC, sessions DESC, channel, orders DESC)::INT AS ord,
             channel, sessions, orders::BIGINT AS orders, revenue, conversion_rate * 100 AS conversion_rate_pct
      FROM channel_performance
      WHERE source = 'GA4'
      QUALIFY ord <= 8)
