SELECT table_name,
       array_to_string([CASE WHEN regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
                             ELSE coalesce(field, '') END FOR field IN content], ',') AS record_text
FROM all_staged
