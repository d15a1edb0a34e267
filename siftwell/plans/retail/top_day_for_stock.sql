SELECT try_cast(winner AS DATE) AS day, quantity FROM seller_reports WHERE report = 'top_day'
