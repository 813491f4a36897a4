-- Date-and-segment keys held by two or more rows.
SELECT event_date, platform, campaign_type, industry, country, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(DISTINCT (event_date, platform, campaign_type, industry, country, impressions, clicks, ctr, cpc, ad_spend, conversions, cpa, revenue, roas)) AS BIGINT) AS versions,
       CAST(SUM(ad_spend) AS DECIMAL(22,2)) AS total_spend, CAST(SUM(revenue) AS DECIMAL(24,2)) AS total_revenue
FROM ad_facts GROUP BY event_date, platform, campaign_type, industry, country HAVING COUNT(*) >= 2
