SELECT * FROM catalog_rows
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY name, artists, release_date, duration_ms, tempo, energy) = 1
