-- uses: owner_dashboard, top_channels, top_ad_spend, weak_landing_pages, top_seo_queries
WITH cards(widget, ord, label) AS (
    VALUES ('revenue', 1, 'revenue'), ('revenue', 2, 'orders'), ('orders', 1, 'orders'), ('orders', 2, 'aov'),
           ('store_cvr', 1, 'store_cvr'), ('store_cvr', 2, 'sessions'),
           ('ads_roas', 1, 'ads_roas'), ('ads_roas', 2, 'ads_spend')
), entries AS (
    SELECT store_id, widget, 'card' AS kind, ord, label,
           CASE label WHEN 'revenue' THEN revenue::DOUBLE WHEN 'orders' THEN orders WHEN 'aov' THEN aov
                      WHEN 'store_cvr' THEN store_cvr WHEN 'sessions' THEN sessions
                      WHEN 'ads_roas' THEN ads_roas ELSE ads_spend END AS figure
    FROM owner_dashboard, cards
    UNION ALL SELECT store_id, 'channel_sessions', 'chart', ord, channel, sessions FROM top_channels
    UNION ALL SELECT store_id, 'ads_cost_roas', 'chart', ord, ad_group_name, cost FROM top_ad_spend
    UNION ALL SELECT store_id, 'weak_pages', 'chart', ord, dashboard_label, traffic FROM weak_landing_pages
    UNION ALL
    SELECT store_id, 'seo_rank', 'table', ord, query, impressions
    FROM top_seo_queries WHERE opportunity_type = 'rank_4_20'
    UNION ALL
    SELECT store_id, 'actions', 'table', unnest([1, 2, 3]), unnest(['judgement', 'main_risk', 'next_step']), NULL
    FROM stores
)
SELECT *, if(kind = 'chart', 100 * figure / greatest(max(figure) OVER (PARTITION BY store_id, widget), 1), NULL)
          AS bar_pct
FROM entries SEMI JOIN stores USING (store_id)
