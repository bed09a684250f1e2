-- Each hit once, with its event id and its consents.
SELECT DISTINCT ON (hit_id) *,
       event_name || '_' || transaction_id || '_' || event_timestamp AS event_id,
       ifnull(ad_storage = 'granted', false) AS may_advertise,
       may_advertise AND ifnull(analytics_storage = 'granted', false) AS may_identify
FROM tag_hits
