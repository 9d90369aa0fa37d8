-- uses: aligned_period, budget_actions, page_actions, seo_intent_clusters, funnel_event_totals
WITH tasks AS (
    SELECT store_id, 1 AS step, 'P0' AS priority, 'ads' AS owner, action AS task, campaign_name AS target,
           ad_group_name AS detail
    FROM budget_actions
    QUALIFY ord = coalesce(min(ord) FILTER (action = 'reduce') OVER (PARTITION BY store_id), 1)
    UNION ALL
    SELECT store_id, 2, 'P1', 'site', action, landing_page_url, NULL FROM page_actions WHERE ord = 1
    UNION ALL
    SELECT store_id, 3, 'P2', 'seo', action, intent, NULL FROM seo_intent_clusters WHERE ord = 1
    UNION ALL
    SELECT store_id, 4, 'P2', 'data', 'add_funnel_dates', NULL, NULL
    FROM aligned_period ANTI JOIN funnel_event_totals USING (store_id)
)
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY step)::INT AS ord,
       priority, owner, task, target, detail
FROM tasks SEMI JOIN aligned_period USING (store_id)
