SELECT winner AS country, quantity FROM seller_reports WHERE report = 'lowest_country'
