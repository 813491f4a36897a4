-- Display labels for the week-over-week report.
WITH w AS (WITH wk AS (SELECT platform, CAST(date_trunc('week', event_date) AS DATE) AS week_start, CAST(SUM(ad_spend) AS DECIMAL(22,2)) AS total_spend, CAST(SUM(revenue) AS DECIMAL(24,2)) AS total_revenue, CAST(SUM(ad_spend) * 100 AS HUGEINT) AS s_u, CAST(SUM(revenue) * 100 AS HUGEINT) AS r_u, CAST(SUM(conversions) AS BIGINT) AS total_conversions, CAST(SUM(conversions) AS HUGEINT) * 100 AS c_u
        FROM ad_facts WHERE event_date BETWEEN DATE '1970-01-01' AND DATE '2100-01-01' GROUP BY 1, 2),
weekly AS (SELECT platform, week_start, total_spend AS weekly_spend, total_revenue AS weekly_revenue, CASE WHEN s_u = 0 THEN NULL ELSE CAST(CAST((2 * r_u * 10000 + s_u) // (2 * s_u) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) END AS weekly_roas FROM wk),
l AS (SELECT *, LAG(weekly_roas) OVER (PARTITION BY platform ORDER BY week_start) AS prior_week_roas FROM weekly)
SELECT platform, week_start, weekly_spend, weekly_revenue, weekly_roas, prior_week_roas,
       CASE WHEN prior_week_roas IS NULL OR weekly_roas IS NULL THEN NULL ELSE CASE WHEN CAST(prior_week_roas * 10000 AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST(sign(CAST((weekly_roas - prior_week_roas) * 1000000 AS HUGEINT)) * sign(CAST(prior_week_roas * 10000 AS HUGEINT)) * ((2 * abs(CAST((weekly_roas - prior_week_roas) * 1000000 AS HUGEINT)) * 100 + abs(CAST(prior_week_roas * 10000 AS HUGEINT))) // (2 * abs(CAST(prior_week_roas * 10000 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END END AS roas_wow_pct_change
FROM l
)
SELECT platform, week_start, strftime(week_start, '%b %-d') AS week_label, CASE WHEN weekly_roas IS NULL THEN '—' ELSE CAST(((2 * CAST(weekly_roas * 10000 AS HUGEINT) + 100) // (2 * 100)) // 100 AS VARCHAR) || '.' || lpad(CAST(((2 * CAST(weekly_roas * 10000 AS HUGEINT) + 100) // (2 * 100)) % 100 AS VARCHAR), 2, '0') || 'x' END AS roas_label,
       CASE WHEN roas_wow_pct_change IS NULL THEN '—' ELSE (CASE WHEN roas_wow_pct_change > 0 THEN '+' WHEN roas_wow_pct_change < 0 AND ((2 * CAST(abs(roas_wow_pct_change) * 100 AS HUGEINT) + 10) // (2 * 10)) > 0 THEN '-' ELSE '' END) || CAST(((2 * CAST(abs(roas_wow_pct_change) * 100 AS HUGEINT) + 10) // (2 * 10)) // 10 AS VARCHAR) || '.' || CAST(((2 * CAST(abs(roas_wow_pct_change) * 100 AS HUGEINT) + 10) // (2 * 10)) % 10 AS VARCHAR) || '%' END AS change_label FROM w
