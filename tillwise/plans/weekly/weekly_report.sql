-- uses: aligned_period, operator_conclusions, kpi_comparison, headline_kpis, revenue_bridge
-- uses: funnel_health, daily_ad_spend, channel_change, weekly_top_ad_groups, budget_actions
-- uses: weak_landing_pages, page_actions, seo_intent_clusters, weekly_low_ctr_queries
-- uses: weekly_rank_opportunities, anomaly_alerts, next_actions, data_health
WITH sections AS (
    SELECT store_id, 'operator_conclusions' AS section, ord, status AS item, NULL::DOUBLE AS figure
    FROM operator_conclusions
    UNION ALL SELECT store_id, 'kpi_comparison', ord, metric, current_value FROM kpi_comparison
    UNION ALL SELECT store_id, 'headline_kpis', ord, metric, current_value FROM headline_kpis
    UNION ALL SELECT store_id, 'revenue_bridge', ord, driver, amount FROM revenue_bridge
    UNION ALL SELECT store_id, 'funnel_health', ord, stage, current_value FROM funnel_health
    UNION ALL SELECT store_id, 'daily_ad_spend', ord, report_date::TEXT, cost FROM daily_ad_spend
    UNION ALL SELECT store_id, 'channel_change', ord, channel, current_sessions FROM channel_change
    UNION ALL SELECT store_id, 'weekly_top_ad_groups', ord, ad_group_name, cost FROM weekly_top_ad_groups
    UNION ALL SELECT store_id, 'budget_actions', ord, action, cost FROM budget_actions
    UNION ALL SELECT store_id, 'weak_landing_pages', ord, landing_page_url, traffic FROM weak_landing_pages
    UNION ALL SELECT store_id, 'page_actions', ord, action, traffic FROM page_actions
    UNION ALL SELECT store_id, 'seo_intent_clusters', ord, intent, impressions FROM seo_intent_clusters
    UNION ALL SELECT store_id, 'weekly_low_ctr_queries', ord, query, impressions FROM weekly_low_ctr_queries
    UNION ALL
    SELECT store_id, 'weekly_rank_opportunities', ord, query, impressions FROM weekly_rank_opportunities
    UNION ALL SELECT store_id, 'anomaly_alerts', ord, metric, delta FROM anomaly_alerts
    UNION ALL SELECT store_id, 'next_actions', ord, task, NULL FROM next_actions
    UNION ALL SELECT store_id, 'data_health', ord, status, NULL FROM data_health
)
SELECT store_id, current_end, section, ord, item, figure
FROM sections JOIN aligned_period USING (store_id)
