SELECT value['Id'].text AS Id, value['PostTypeId'].text AS PostTypeId,
       value['AcceptedAnswerId'].text AS AcceptedAnswerId,
       value['CreationDate'].text AS CreationDate, value['OwnerUserId'].text AS OwnerUserId
FROM post_records
WHERE value['Id'].filled IS NOT NULL AND value['CreationDate'].filled IS NOT NULL
  AND value['OwnerUserId'].filled IS NOT NULL
