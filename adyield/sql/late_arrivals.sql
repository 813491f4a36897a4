-- Rows per channel and event month, how many loaded more than seven days after their event, and the share.
WITH f AS (SELECT platform, CAST(date_trunc('month', event_date) AS DATE) AS event_month,
                  (CAST(timezone('UTC', loaded_at) AS DATE) - event_date) > 7 AS late FROM ad_facts),
g AS (SELECT platform, event_month, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE late) AS BIGINT) AS late_rows
      FROM f GROUP BY platform, event_month)
SELECT platform, event_month, rows, late_rows,
       CAST(CAST((2 * CAST(late_rows AS HUGEINT) * 100 * 100 + rows) // (2 * CAST(rows AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS late_pct
FROM g
