SELECT dump, line_id, file_name,
       CASE WHEN kind = 'wrapper' THEN NULL
            WHEN kind = 'malformed' THEN 'malformed'
            WHEN value['Id'].number IS NULL THEN 'bad_id'
            WHEN dump = 'users' THEN NULL
            WHEN value['PostTypeId'].number IS NULL THEN 'bad_type'
            WHEN value['AcceptedAnswerId'].filled IS NOT NULL
                 AND value['AcceptedAnswerId'].number IS NULL THEN 'bad_reference'
            WHEN value['OwnerUserId'].filled IS NOT NULL
                 AND value['OwnerUserId'].number IS NULL THEN 'bad_reference'
            WHEN value['CreationDate'].ms IS NULL THEN 'bad_date' END AS reason,
       line
FROM dump_lines LEFT JOIN line_readings USING (dump, line_id)
WHERE reason IS NOT NULL
