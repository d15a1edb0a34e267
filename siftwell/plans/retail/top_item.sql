SELECT winner AS description, quantity FROM seller_reports WHERE report = 'top_item'
