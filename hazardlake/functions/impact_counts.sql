-- Deaths with 0 as unknown; injured plus displaced (nulls as 0) when positive.
SELECT packet_id, NULLIF(impact.deaths, 0) AS fatalities,
       CASE WHEN coalesce(impact.injured, 0) + coalesce(impact.displaced, 0) > 0
            THEN coalesce(impact.injured, 0) + coalesce(impact.displaced, 0) END AS affected
FROM event_packets
