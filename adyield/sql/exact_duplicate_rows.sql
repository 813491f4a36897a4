-- Every row that equals another in all columns but id.
SELECT id, event_date, platform, campaign_type, industry, country, impressions, clicks, ctr, cpc, ad_spend, conversions, cpa, revenue, roas, loaded_at, CAST(copies AS BIGINT) AS copies
FROM (SELECT *, COUNT(*) OVER (PARTITION BY event_date, platform, campaign_type, industry, country, impressions, clicks, ctr, cpc, ad_spend, conversions, cpa, revenue, roas, loaded_at) AS copies FROM ad_facts) WHERE copies >= 2
