SELECT * REPLACE (make_timestamp(epoch_us(run_at)) AS run_at) FROM scraped_posts WHERE languange = 'in'
