SELECT * REPLACE (
    regexp_replace(name, '[^\p{L}\p{N}\p{P}\p{Z}]', '', 'g') AS name,
    translate(artists, '[]''', '') AS artists)
FROM catalog_rows
