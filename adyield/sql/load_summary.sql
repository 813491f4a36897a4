-- Rows and first and last event date.
SELECT CAST(COUNT(*) AS BIGINT) AS row_count, MIN(event_date) AS first_date, MAX(event_date) AS last_date FROM ad_facts
