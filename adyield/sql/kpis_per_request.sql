-- Portfolio totals and blended ROAS under the scope of every request answered with 200.
WITH r AS (
  SELECT request_id, route, channel,
    CASE WHEN route NOT IN ('/roas-by-channel', '/roas-by-campaign', '/underperformers', '/rolling-roas', '/wow-efficiency') THEN 404
         WHEN (start_date IS NOT NULL AND (NOT regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(start_date, '%Y-%m-%d') IS NULL))
           OR (end_date IS NOT NULL AND (NOT regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(end_date, '%Y-%m-%d') IS NULL)) THEN 500
         ELSE 200 END AS status,
    COALESCE(CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END, DATE '1970-01-01') AS s,
    COALESCE(CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END, DATE '2100-01-01') AS e
  FROM report_requests),
sc AS (SELECT DISTINCT s, e, channel FROM r WHERE status = 200),
f AS (SELECT sc.s, sc.e, sc.channel AS ch, a.platform, a.campaign_type, a.industry, a.country, a.event_date, a.ad_spend, a.revenue
      FROM sc JOIN ad_facts a ON a.event_date BETWEEN sc.s AND sc.e AND (sc.channel IS NULL OR a.platform = sc.channel)),
k AS (SELECT s, e, ch, SUM(ad_spend) AS sp, SUM(revenue) AS rv FROM f GROUP BY s, e, ch)
SELECT r.request_id, CAST(COALESCE(k.sp, 0) AS DECIMAL(22,2)) AS total_spend, CAST(COALESCE(k.rv, 0) AS DECIMAL(24,2)) AS total_revenue,
       CASE WHEN COALESCE(k.sp, 0) = 0 THEN 0.0 ELSE CAST(k.rv AS DOUBLE) / CAST(k.sp AS DOUBLE) END AS blended_roas
FROM r LEFT JOIN k ON r.s = k.s AND r.e = k.e AND r.channel IS NOT DISTINCT FROM k.ch WHERE r.status = 200
