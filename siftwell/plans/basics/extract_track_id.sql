SELECT urls AS raw, id_song AS result FROM parsed_messages
