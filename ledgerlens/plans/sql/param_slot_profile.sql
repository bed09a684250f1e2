SELECT event_name, entry.key AS param_key, count(*) AS entries,
       count(entry.value.string_value) AS string_values,
       count(entry.value.int_value) AS int_values,
       count(entry.value.double_value) AS double_values,
       count(*) FILTER (entry.value.string_value IS NULL AND entry.value.int_value IS NULL
                        AND entry.value.double_value IS NULL) AS empty_values,
       count(DISTINCT event) AS events,
       count(DISTINCT event) FILTER (occurrences > 1) AS repeated_events
FROM (SELECT *, count(*) OVER (PARTITION BY event, entry.key) AS occurrences
      FROM (SELECT event_name, row_number() OVER () AS event, unnest(event_params) AS entry
            FROM web_events)
      WHERE entry IS NOT NULL)
GROUP BY 1, 2
