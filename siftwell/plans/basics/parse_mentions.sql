SELECT date, username, urls, id_song FROM parsed_messages
