SELECT * FROM seller_reports
