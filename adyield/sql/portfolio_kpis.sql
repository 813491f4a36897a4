-- Headline totals and unrounded blended ROAS.
SELECT CAST(COALESCE(SUM(ad_spend), 0) AS DECIMAL(22,2)) AS total_spend, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(24,2)) AS total_revenue,
       CASE WHEN COALESCE(SUM(ad_spend), 0) = 0 THEN 0.0 ELSE CAST(SUM(revenue) AS DOUBLE) / CAST(SUM(ad_spend) AS DOUBLE) END AS blended_roas
FROM ad_facts WHERE event_date BETWEEN DATE '1970-01-01' AND DATE '2100-01-01'
