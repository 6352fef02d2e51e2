-- Every JSON line that is not blank, and its document if it is one well-formed object.
SELECT file_name, landed_at, raw_line,
       CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{')
            THEN raw_line END AS doc
FROM order_json_lines
WHERE NOT regexp_full_match(raw_line, '[\s\p{Z}]*')
