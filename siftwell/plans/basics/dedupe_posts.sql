SELECT * FROM post_snapshot
