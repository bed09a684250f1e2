-- Every event with the campaign tags in its page address, and whether they repair it.
SELECT *,
       split_part(page_location, '#', 1) AS address,
       string_split(if(contains(address, '?'), address[strpos(address, '?') + 1:], ''), '&') AS pieces,
       [[piece[len(name) + 1:] FOR piece IN pieces IF starts_with(piece, name) AND piece <> name][1]
        FOR name IN ['utm_source=', 'utm_medium=', 'utm_campaign='] IF NOT tagged] AS written,
       [if(regexp_full_match(tag, '([^%]|%[0-9A-Fa-f]{2})*'), url_decode(replace(tag, '+', ' ')), tag)
        FOR tag IN written] AS tags,
       ifnull(tags[1] <> '(not set)', false) AS repaired
FROM flat_events
