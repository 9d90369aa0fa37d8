-- uses: kpi_comparison
SELECT store_id, ord, metric,
       coalesce(format(pattern, current_value * factor + 0), 'n/a') AS current_text,
       coalesce(format(pattern, previous_value * factor + 0), 'n/a') AS previous_text,
       CASE kind WHEN 'points' THEN if(delta > 0, '+', '') || format('{:.2f} pp', delta)
                 WHEN 'relative' THEN if(delta > 0, '+', '') || format('{:.1f}%', delta * 100)
                 WHEN 'from_zero' THEN format('from 0 to {:,.0f}', current_value)
                 ELSE 'no conversions' END AS delta_text
FROM (SELECT *, if(kind = 'points', 100, 1) AS factor,
             CASE WHEN metric IN ('revenue', 'aov', 'ad_spend', 'cpa') THEN '${:,.2f}'
                  WHEN kind = 'points' THEN '{:.2f}%'
                  WHEN metric = 'roas' THEN '{:.2f}'
                  ELSE '{:,.0f}' END AS pattern
      FROM kpi_comparison)
