SELECT winner AS stockcode, quantity FROM seller_reports WHERE report = 'top_stock'
