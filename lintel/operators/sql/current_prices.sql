SELECT * FROM daily_listings WHERE price > 0
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, row_id DESC) = 1
