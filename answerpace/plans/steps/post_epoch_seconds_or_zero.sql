SELECT id, creation_date, coalesce(ms / 1000, 0) AS epoch_seconds FROM timed_posts
