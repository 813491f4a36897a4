-- Shape of the fact table: rows, dates, channels, segments, repeated keys and copies.
WITH k AS (SELECT event_date, platform, campaign_type, industry, country, COUNT(*) AS n FROM ad_facts GROUP BY ALL)
SELECT CAST((SELECT COUNT(*) FROM ad_facts) AS BIGINT) AS row_count,
       (SELECT MIN(event_date) FROM ad_facts) AS first_date, (SELECT MAX(event_date) FROM ad_facts) AS last_date,
       CAST((SELECT COUNT(DISTINCT event_date) FROM ad_facts) AS BIGINT) AS days_with_data,
       CAST((SELECT COUNT(DISTINCT platform) FROM ad_facts) AS BIGINT) AS platforms,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT platform, campaign_type, industry, country FROM ad_facts)) AS BIGINT) AS segments,
       CAST((SELECT COUNT(*) FROM k WHERE n > 1) AS BIGINT) AS repeated_keys,
       CAST((SELECT COALESCE(SUM(n), 0) FROM k WHERE n > 1) AS BIGINT) AS rows_in_repeated_keys,
       CAST((SELECT COUNT(*) FROM ad_facts) - (SELECT COUNT(*) FROM (SELECT DISTINCT event_date, platform, campaign_type, industry, country, impressions, clicks, ctr, cpc, ad_spend, conversions, cpa, revenue, roas, loaded_at FROM ad_facts)) AS BIGINT) AS exact_duplicates
