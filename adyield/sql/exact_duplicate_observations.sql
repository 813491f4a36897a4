-- Rows equal in every column but id, with their ids ascending.
SELECT event_date, platform, campaign_type, industry, country, impressions, clicks, ctr, cpc, ad_spend, conversions, cpa, revenue, roas, loaded_at, CAST(COUNT(*) AS BIGINT) AS copies, list(id ORDER BY id) AS ids
FROM ad_facts GROUP BY event_date, platform, campaign_type, industry, country, impressions, clicks, ctr, cpc, ad_spend, conversions, cpa, revenue, roas, loaded_at HAVING COUNT(*) >= 2
