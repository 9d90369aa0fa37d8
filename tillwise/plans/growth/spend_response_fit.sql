-- uses: stream_daily_site_roi
SELECT store_id, day_count, if(abs(slope) < 1e-9, 0, slope) AS slope,
       if(abs(intercept) < 1e-9, 0, intercept) AS intercept,
       if(abs(r_squared) < 1e-9, 0, r_squared) AS r_squared,
       if(abs(site_roi) < 1e-9, 0, site_roi) AS site_roi
FROM (SELECT store_id, count(*) AS day_count,
             if(count(DISTINCT ad_spend) > 1, regr_slope(revenue, ad_spend), NULL) AS slope,
             if(count(DISTINCT ad_spend) > 1, regr_intercept(revenue, ad_spend), NULL) AS intercept,
             if(count(DISTINCT ad_spend) > 1 AND count(DISTINCT revenue) > 1,
                corr(revenue, ad_spend) ** 2, NULL) AS r_squared,
             coalesce(sum(revenue) / nullif(sum(ad_spend), 0), 0) AS site_roi
      FROM stream_daily_site_roi
      WHERE revenue IS NOT NULL AND ad_spend IS NOT NULL
      GROUP BY store_id)
WHERE day_count >= 14
