SELECT artists AS raw, replace(artists, '''', '') AS result FROM track_catalog
