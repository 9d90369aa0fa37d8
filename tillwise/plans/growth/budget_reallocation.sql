-- A receiver is capped if the pool suffices for the level at which it reaches its cap.
-- uses: advised_ad_groups
WITH parties AS (
    SELECT *, action = 'increase' AND cost > 0 AS receives, 0.25 * cost::DOUBLE AS cap,
           sum(if(action = 'reduce', 0.2 * cost::DOUBLE, 0)) OVER (PARTITION BY store_id) AS pool
    FROM advised_ad_groups
), judged AS (
    SELECT *, receives AND pool >= (
               SELECT sum(least(o.cap, g.cap / nullif(g.conversion_value, 0) * o.conversion_value))
               FROM parties o WHERE o.store_id = g.store_id AND o.receives) AS capped
    FROM parties g
)
SELECT store_id, campaign_name, ad_group_name, action, cost, conversion_value,
       CASE WHEN action = 'reduce' THEN 0.8 * cost::DOUBLE
            WHEN NOT receives THEN cost
            WHEN capped THEN cost + cap
            ELSE cost + (pool - sum(if(capped, cap, 0)) OVER store) * conversion_value
                        / nullif(sum(if(receives AND NOT capped, conversion_value, 0)) OVER store, 0)
       END AS new_budget
FROM judged
WINDOW store AS (PARTITION BY store_id)
