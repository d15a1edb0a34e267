-- The catalogue as it reads from CSV, where empty text is null.
SELECT nullif(id, '') AS id, nullif(name, '') AS name, nullif(artists, '') AS artists,
       nullif(release_date, '') AS release_date, duration_ms, tempo, energy
FROM track_catalog
