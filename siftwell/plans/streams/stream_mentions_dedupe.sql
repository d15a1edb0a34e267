SELECT shared_at, username, urls, id_song FROM track_mentions WHERE shared_at IS NOT NULL
