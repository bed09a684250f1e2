SELECT hit_id, feed, event_name || '_' || transaction_id || '_' || event_timestamp AS event_id
FROM tag_hits
