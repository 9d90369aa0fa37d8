-- uses: conform_channel_traffic, week_days
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY c DESC, channel)::INT AS ord, channel,
       c AS current_sessions, p AS previous_sessions,
       if(c = 0 AND p = 0, 0, (c - p) / nullif(abs(p), 0)) AS delta,
       CASE WHEN delta IS NULL THEN 'up' WHEN abs(delta) < 0.005 THEN 'flat'
            WHEN delta > 0 THEN 'up' ELSE 'down' END AS tone
FROM (SELECT store_id, channel, sum(if(period = 'current', sessions, 0))::BIGINT AS c,
             sum(if(period = 'previous', sessions, 0))::BIGINT AS p
      FROM conform_channel_traffic JOIN week_days USING (store_id, report_date)
      GROUP BY ALL)
QUALIFY ord <= 8
