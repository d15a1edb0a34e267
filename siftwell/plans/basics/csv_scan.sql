SELECT nullif(COLUMNS(* EXCLUDE (run_at)), '') FROM scraped_posts
