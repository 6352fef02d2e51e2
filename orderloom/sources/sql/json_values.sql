-- The kind of value of every top-level field of every well-formed JSON line.
SELECT landed_at, member.key AS field_name,
       CASE member.type
           WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'decimal'
           WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'json_null' ELSE lower(member.type)
       END AS value_kind
FROM json_lines, json_each(doc) AS member
