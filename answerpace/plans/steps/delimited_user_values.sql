SELECT id,
       array_to_string([regexp_replace(coalesce(field, ''), '[\t\x01\r\n]', ' ', 'g') || chr(1)
                        FOR field IN [display_name, location, reputation::VARCHAR]], '') AS value
FROM users WHERE id IS NOT NULL
