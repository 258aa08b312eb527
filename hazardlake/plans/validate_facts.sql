-- Null event times are rejected; staging ids are unique, so no key repeats within the table.
SELECT staging_id, event_time IS NOT NULL AS valid,
       CASE WHEN event_time IS NULL THEN 'null_event_time' END AS reject_reason
FROM raw_events
