-- Each channel's share of weekly spend and its change from the channel's previous week with data.
WITH wk AS (SELECT platform, CAST(date_trunc('week', event_date) AS DATE) AS week_start, CAST(SUM(ad_spend) AS DECIMAL(22,2)) AS weekly_spend
            FROM ad_facts WHERE event_date BETWEEN DATE '1970-01-01' AND DATE '2100-01-01' GROUP BY 1, 2),
t AS (SELECT *, SUM(weekly_spend) OVER (PARTITION BY week_start) AS week_total FROM wk),
s AS (SELECT platform, week_start, weekly_spend,
        CASE WHEN week_total = 0 THEN NULL ELSE CAST(CAST((2 * CAST(weekly_spend * 100 AS HUGEINT) * 100 * 100 + CAST(week_total * 100 AS HUGEINT))
             // (2 * CAST(week_total * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS spend_share_pct FROM t),
l AS (SELECT *, LAG(spend_share_pct) OVER (PARTITION BY platform ORDER BY week_start) AS prior_share_pct FROM s)
SELECT platform, week_start, weekly_spend, spend_share_pct, prior_share_pct,
       CAST(spend_share_pct - prior_share_pct AS DECIMAL(18,2)) AS share_shift_pct FROM l
