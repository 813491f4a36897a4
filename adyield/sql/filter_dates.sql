-- Fact rows inside the default date range.
SELECT id, event_date, platform, campaign_type, industry, country, impressions, clicks, ctr, cpc, ad_spend, conversions, cpa, revenue, roas, loaded_at FROM ad_facts WHERE event_date BETWEEN DATE '1970-01-01' AND DATE '2100-01-01'
