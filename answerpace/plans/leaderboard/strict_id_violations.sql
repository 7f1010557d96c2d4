SELECT job, dump, line_id, attribute, value[attribute].text AS bad_value
FROM (SELECT 'staged' AS job, 'AcceptedAnswerId' AS attribute, * FROM post_records
      WHERE value['PostTypeId'].text = '1'
      UNION ALL
      SELECT 'staged', 'Id', * FROM post_records
      WHERE value['PostTypeId'].text = '2' AND value['OwnerUserId'].number IS NOT NULL
      UNION ALL
      SELECT 'staged', 'Id', * FROM records WHERE dump = 'users'
      UNION ALL
      SELECT 'single_file', 'AcceptedAnswerId', * FROM post_records
      WHERE value['CreationDate'].filled IS NOT NULL
      UNION ALL
      SELECT 'single_file', unnest(['Id', 'OwnerUserId']), * FROM post_records
      WHERE value['PostTypeId'].text = '2' AND value['CreationDate'].filled IS NOT NULL
        AND value['Id'].filled IS NOT NULL AND value['OwnerUserId'].filled IS NOT NULL)
WHERE value[attribute].number IS NULL
  AND (value[attribute].filled IS NOT NULL OR (job, dump, attribute) = ('staged', 'posts', 'Id'))
