-- Primary location unless null or empty, else the first affected location, else 'Unknown'.
SELECT packet_id,
  CASE WHEN spatial.primary_location IS NOT NULL AND spatial.primary_location <> '' THEN spatial.primary_location
       WHEN len(spatial.affected_locations) > 0 THEN spatial.affected_locations[1]
       ELSE 'Unknown' END AS location_text
FROM event_packets
