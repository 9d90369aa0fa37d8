-- uses: ad_group_totals
SELECT store_id, greatest(50, median(cost::DOUBLE)) AS threshold
FROM ad_group_totals
GROUP BY store_id
