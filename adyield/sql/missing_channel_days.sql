-- Calendar days inside each channel's date range that have no rows.
WITH span AS (SELECT platform, MIN(event_date) AS a, MAX(event_date) AS b FROM ad_facts GROUP BY platform),
cal AS (SELECT platform, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS event_date FROM span)
SELECT platform, event_date FROM cal
WHERE NOT EXISTS (SELECT 1 FROM ad_facts f WHERE f.platform = cal.platform AND f.event_date = cal.event_date)
