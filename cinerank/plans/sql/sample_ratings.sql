SELECT user_id, item_id, rating, rated_at FROM clean_ratings
WHERE CAST(('0x' || substr(md5(concat_ws(':', 0, 'sample', user_id, item_id, CAST(rating * 2 AS INTEGER),
            coalesce(CAST(epoch(rated_at) AS BIGINT), -1))), 1, 8)) AS BIGINT) / 4294967296.0 < 0.01
