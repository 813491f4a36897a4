-- Fact rows of the full year 2024.
SELECT f.id, f.event_date, f.platform, f.campaign_type, f.industry, f.country, f.impressions, f.clicks, f.ctr, f.cpc, f.ad_spend, f.conversions, f.cpa, f.revenue, f.roas, f.loaded_at FROM ad_facts f JOIN period_presets p ON p.preset_key = 'full_year' AND p.year = 2024
WHERE f.event_date BETWEEN p.start_date AND p.end_date
