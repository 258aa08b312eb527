-- Facts per UTC calendar month with their time span.
SELECT CAST(date_trunc('month', event_time) AS DATE) AS event_month, count(*) AS fact_count,
       min(event_time) AS min_event_time, max(event_time) AS max_event_time
FROM raw_events WHERE event_time IS NOT NULL GROUP BY 1 ORDER BY 1
