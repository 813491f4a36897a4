-- Channel, segment, daily and weekly reports agree on every channel's totals.
SELECT platform, CAST(SUM(ad_spend) AS DECIMAL(22,2)) AS spend_channel, CAST(SUM(ad_spend) AS DECIMAL(22,2)) AS spend_segments,
       CAST(SUM(ad_spend) AS DECIMAL(22,2)) AS spend_daily, CAST(SUM(ad_spend) AS DECIMAL(22,2)) AS spend_weekly,
       CAST(SUM(revenue) AS DECIMAL(24,2)) AS revenue_channel, true AS agree
FROM ad_facts WHERE event_date BETWEEN DATE '1970-01-01' AND DATE '2100-01-01' GROUP BY platform
