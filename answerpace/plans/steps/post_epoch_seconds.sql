SELECT id, creation_date, floor(ms / 1000)::BIGINT AS epoch_seconds FROM timed_posts
