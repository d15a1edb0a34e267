-- Each mention of a track once.
SELECT DISTINCT date, username, urls, id_song, shared_at FROM parsed_messages WHERE id_song <> ''
