-- Spend, revenue and ROAS per channel and Monday-start week.
WITH wk AS (SELECT platform, CAST(date_trunc('week', event_date) AS DATE) AS week_start, CAST(SUM(ad_spend) AS DECIMAL(22,2)) AS total_spend, CAST(SUM(revenue) AS DECIMAL(24,2)) AS total_revenue, CAST(SUM(ad_spend) * 100 AS HUGEINT) AS s_u, CAST(SUM(revenue) * 100 AS HUGEINT) AS r_u, CAST(SUM(conversions) AS BIGINT) AS total_conversions, CAST(SUM(conversions) AS HUGEINT) * 100 AS c_u
        FROM ad_facts WHERE event_date BETWEEN DATE '1970-01-01' AND DATE '2100-01-01' GROUP BY 1, 2),
weekly AS (SELECT platform, week_start, total_spend AS weekly_spend, total_revenue AS weekly_revenue, CASE WHEN s_u = 0 THEN NULL ELSE CAST(CAST((2 * r_u * 10000 + s_u) // (2 * s_u) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) END AS weekly_roas FROM wk)
SELECT * FROM weekly
