SELECT * FROM track_catalog
