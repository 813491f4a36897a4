-- Spend and revenue per channel and day with rows.
SELECT platform, event_date, CAST(SUM(ad_spend) AS DECIMAL(22,2)) AS daily_spend, CAST(SUM(revenue) AS DECIMAL(24,2)) AS daily_revenue
FROM ad_facts WHERE event_date BETWEEN DATE '1970-01-01' AND DATE '2100-01-01' GROUP BY platform, event_date
