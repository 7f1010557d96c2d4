SELECT dump, file_name, count(*) AS line_count,
       count(*) FILTER (kind = 'record') AS record_count,
       count(*) FILTER (kind = 'wrapper') AS wrapper_count,
       count(*) FILTER (kind = 'malformed') AS malformed_count,
       count(DISTINCT value['Id'].number) AS distinct_ids,
       min(value['Id'].number) AS min_id, max(value['Id'].number) AS max_id,
       coalesce(arg_max(bare_line, line_id) FILTER (bare_line <> '') = '</' || dump || '>', false)
           AS closed
FROM (SELECT *, regexp_replace(line, '^\s+|\s+$', '', 'g') AS bare_line FROM dump_lines)
LEFT JOIN line_readings USING (dump, line_id)
GROUP BY dump, file_name
