-- Fact rows of every channel (no channel given).
SELECT id, event_date, platform, campaign_type, industry, country, impressions, clicks, ctr, cpc, ad_spend, conversions, cpa, revenue, roas, loaded_at FROM ad_facts
