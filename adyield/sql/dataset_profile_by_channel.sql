-- The dataset profile per channel.
WITH k AS (SELECT event_date, platform, campaign_type, industry, country, COUNT(*) AS n FROM ad_facts GROUP BY ALL),
d AS (SELECT platform, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT event_date, platform, campaign_type, industry, country, impressions, clicks, ctr, cpc,
                                          ad_spend, conversions, cpa, revenue, roas, loaded_at FROM ad_facts) GROUP BY platform)
SELECT k.platform, CAST(SUM(n) AS BIGINT) AS row_count, MIN(event_date) AS first_date, MAX(event_date) AS last_date,
       CAST(COUNT(DISTINCT event_date) AS BIGINT) AS days_with_data,
       CAST(COUNT(DISTINCT (campaign_type, industry, country)) AS BIGINT) AS segments,
       CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
       CAST(COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS rows_in_repeated_keys,
       CAST(SUM(n) - ANY_VALUE(d.distinct_rows) AS BIGINT) AS exact_duplicates
FROM k JOIN d USING (platform) GROUP BY k.platform
