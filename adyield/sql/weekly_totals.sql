-- Weekly spend and revenue over every channel.
SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start, CAST(SUM(ad_spend) AS DECIMAL(22,2)) AS spend, CAST(SUM(revenue) AS DECIMAL(24,2)) AS revenue
FROM ad_facts WHERE event_date BETWEEN DATE '1970-01-01' AND DATE '2100-01-01' GROUP BY 1
