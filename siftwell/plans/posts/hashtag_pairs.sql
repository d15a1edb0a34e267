SELECT * FROM tag_pairs
