SELECT line.*, known.price
FROM basket_lines AS line
ASOF JOIN real_prices AS known
    ON line.item_key = known.item_key AND line.time_order_received_utc >= known.valid_from_utc
