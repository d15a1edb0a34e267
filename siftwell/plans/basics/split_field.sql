SELECT text AS raw, urls AS result FROM parsed_messages
