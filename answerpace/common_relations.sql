-- Relations shared by the plain SQL statements of the jobs. DuckDB evaluates only those in use.
WITH
-- Posts with their creation time in milliseconds since 1970, null if the date is invalid.
timed_posts AS (
    SELECT *,
           CASE WHEN creation_date
                     SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}\.\d{1,3}'
                THEN epoch_ms(TRY_CAST(creation_date AS TIMESTAMP)) END AS ms
    FROM posts
),
-- Every question with its accepted answer, before the minimum latency is applied.
all_pairs AS (
    SELECT q.id AS question_id, a.id AS answer_id,
           q.owner_user_id AS asker_id, a.owner_user_id AS user_id,
           epoch_ms(q.ms) AS asked_at, epoch_ms(a.ms) AS answered_at,
           a.ms - q.ms AS latency_ms,
           (floor(a.ms / 1000) - floor(q.ms / 1000))::BIGINT AS whole_seconds,
           list_distinct(regexp_extract_all(lower(q.tags), '<([^<>]+)>', 1)) AS tags,
           regexp_extract_all(lower(q.tags), '<([^<>]+)>', 1)[1] AS topic,
           epoch_us(q.loaded_at) AS question_loaded_us, epoch_us(a.loaded_at) AS answer_loaded_us
    FROM timed_posts q JOIN timed_posts a ON a.id = q.accepted_answer_id
    WHERE q.post_type_id = 1 AND a.post_type_id = 2
      AND q.ms IS NOT NULL AND a.ms IS NOT NULL AND a.owner_user_id IS NOT NULL
),
pairs AS (SELECT * FROM all_pairs WHERE latency_ms >= 5000),
user_speeds AS (
    SELECT user_id, count(*) AS answer_count, sum(latency_ms)::BIGINT AS total_latency_ms,
           sum(latency_ms)::DOUBLE / count(*) / 1000 AS answer_speed
    FROM pairs GROUP BY user_id
),
-- Means as the reports print them: in scientific notation from ten million on.
printed_speeds AS (
    SELECT *,
           CASE WHEN answer_speed < 1e7 THEN plain
                ELSE regexp_replace(replace(plain, '.', ''), '^(\d)(\d+?)0*$', '\1.\2')
                     || 'E' || (strpos(plain, '.') - 2) END AS printed
    FROM (SELECT user_id, answer_speed, answer_speed::VARCHAR AS plain FROM user_speeds)
),
user_names AS (
    SELECT DISTINCT id AS user_id, display_name,
           regexp_replace(coalesce(display_name, ''), '[\t\x01\r\n]', ' ', 'g') AS field_name
    FROM users WHERE id IS NOT NULL
),
-- Each question once, at the earliest time of its rows.
asked_questions AS (
    SELECT id AS question_id, min(ms) AS asked_ms
    FROM timed_posts WHERE post_type_id = 1 AND id IS NOT NULL AND ms IS NOT NULL GROUP BY id
),
scanned_lines AS (
    SELECT *,
           regexp_extract_all(line, '\s([A-Za-z_][\w.-]*)\s*=\s*("[^"]*"|''[^'']*'')', 1) AS names,
           regexp_extract_all(line, '\s([A-Za-z_][\w.-]*)\s*=\s*("[^"]*"|''[^'']*'')', 2) AS quoted
    FROM (SELECT 'posts' AS dump, * FROM post_lines UNION ALL SELECT 'users', * FROM user_lines)
),
dump_lines AS (
    SELECT *,
           CASE WHEN regexp_replace(line, '&(lt|gt|amp|quot|apos|#\d+|#x[[:xdigit:]]+);', '?', 'g')
                     SIMILAR TO '[ \t]*<row(\s+[A-Za-z_][\w.-]*\s*=\s*("[^"<&]*"|''[^''<&]*''))*'
                             || '\s*(/>|></row>)[ \t]*'
                     AND NOT regexp_matches(line, '[\x00-\x08\x0b\x0c\x0e-\x1f]|&#x?0*[0-8];')
                     AND len(names) = len(list_distinct(names)) THEN 'record'
                WHEN line SIMILAR TO '\x{feff}?\s*(<\?xml\s.*\?>|</?posts>|</?users>)?\s*'
                     THEN 'wrapper'
                ELSE 'malformed' END AS kind
    FROM scanned_lines
),
-- Every decoded attribute of the dumps, and every field of the pair files named by its position.
texts AS (
    SELECT dump, line_id, attribute,
           coalesce(array_to_string([
               CASE WHEN piece[1:3] = '&#x' THEN chr(('0' || piece[3:-2])::INT)
                    WHEN piece[1:2] = '&#' THEN chr(piece[3:-2]::INT)
                    WHEN piece = '&lt;' THEN '<' WHEN piece = '&gt;' THEN '>'
                    WHEN piece = '&quot;' THEN '"' WHEN piece = '&apos;' THEN ''''
                    WHEN piece = '&amp;' THEN '&'
                    ELSE replace(piece, chr(9), ' ') END
               FOR piece IN regexp_extract_all(raw[2:-2], '&[^;]*;|[^&]+')], ''), '') AS text
    FROM (SELECT dump, line_id, unnest(names) AS attribute, unnest(quoted) AS raw
          FROM dump_lines WHERE kind = 'record')
    UNION ALL
    SELECT 'pairs', line_id, generate_subscripts(fields, 1)::VARCHAR, unnest(fields)
    FROM (SELECT line_id, string_split(replace(line, chr(9), chr(1)), chr(1)) AS fields
          FROM pair_lines)
),
-- Each text read in every way: unless blank, as an integer and as a date.
readings AS (
    SELECT dump, line_id, attribute, {
        'text': text,
        'filled': CASE WHEN regexp_matches(text, '[^\t-\r\x1c-\x1f\pZ]|[\xa0\x{2007}\x{202f}]')
                       THEN text END,
        'number': CASE WHEN text SIMILAR TO '[+-]?\d+' THEN TRY_CAST(text AS BIGINT) END,
        'ms': CASE WHEN text SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}\.\d{1,3}'
                   THEN epoch_ms(TRY_CAST(text AS TIMESTAMP)) END
    } AS reading
    FROM texts
),
line_readings AS (
    SELECT dump, line_id, map(list(attribute), list(reading)) AS value
    FROM readings GROUP BY dump, line_id
),
records AS (
    SELECT dump, line_id, file_name, line, value
    FROM dump_lines LEFT JOIN line_readings USING (dump, line_id) WHERE kind = 'record'
),
post_records AS (SELECT * FROM records WHERE dump = 'posts'),
user_records AS (
    SELECT *, value['Id'].number AS user_id, value['DisplayName'].text AS display_name,
           regexp_replace(coalesce(display_name, ''), '[\t\x01\r\n]', ' ', 'g') AS field_name
    FROM records WHERE dump = 'users'
),
-- Every dump record that accepts an answer, with that answer. Bad dates read as 1970.
dump_pairs AS (
    SELECT a.value['Id'].number AS answer_id, a.value['OwnerUserId'].number AS user_id,
           q.value['PostTypeId'].text = '1' AS from_question,
           q.value['CreationDate'] AS asked, a.value['CreationDate'] AS answered,
           coalesce(answered['ms'], 0) - coalesce(asked['ms'], 0) AS latency_ms
    FROM post_records q
    JOIN post_records a ON a.value['Id'].number = q.value['AcceptedAnswerId'].number
    WHERE a.value['PostTypeId'].text = '2' AND a.value['OwnerUserId'].number IS NOT NULL
),
staged_speeds AS (
    SELECT user_id, sum(latency_ms)::DOUBLE / count(*) / 1000 AS answer_speed
    FROM dump_pairs WHERE from_question AND latency_ms >= 5000 GROUP BY user_id
),
single_file_speeds AS (
    SELECT user_id, sum(latency_ms)::DOUBLE / count(*) / 1000 AS answer_speed
    FROM dump_pairs
    WHERE asked.filled IS NOT NULL AND answered.filled IS NOT NULL
      AND latency_ms >= 5000 AND user_id <> 0
    GROUP BY user_id
),
-- The lines of the pair files. latency_ms is null for a bad date; lenient_ms reads it as 1970.
pair_records AS (
    SELECT line_id, value['1'].number AS answer_id, value['2'].ms AS asked_ms,
           value['3'].ms AS answered_ms, value['4'].number AS user_id,
           answered_ms - asked_ms AS latency_ms,
           coalesce(answered_ms, 0) - coalesce(asked_ms, 0) AS lenient_ms
    FROM line_readings WHERE dump = 'pairs'
),
last_post_changes AS (
    SELECT * FROM post_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
),
-- The posts after the whole change log, and the per-user totals rebuilt from them.
changed_posts AS (
    SELECT *,
           CASE WHEN creation_date
                     SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}\.\d{1,3}'
                THEN epoch_ms(TRY_CAST(creation_date AS TIMESTAMP)) END AS ms
    FROM (SELECT id, post_type_id, accepted_answer_id, creation_date, owner_user_id
          FROM last_post_changes WHERE op <> 'delete'
          UNION ALL
          SELECT id, post_type_id, accepted_answer_id, creation_date, owner_user_id
          FROM posts ANTI JOIN last_post_changes USING (id))
),
rebuilt_totals AS (
    SELECT a.owner_user_id AS user_id, count(*) AS answer_count,
           sum(a.ms - q.ms)::BIGINT AS total_latency_ms,
           sum(a.ms - q.ms)::DOUBLE / count(*) / 1000 AS answer_speed
    FROM changed_posts q JOIN changed_posts a ON a.id = q.accepted_answer_id
    WHERE q.post_type_id = 1 AND a.post_type_id = 2
      AND a.owner_user_id IS NOT NULL AND a.ms - q.ms >= 5000
    GROUP BY a.owner_user_id
)
