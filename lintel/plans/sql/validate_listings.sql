WITH verdicts AS (
    SELECT card_id, id,
           coalesce(CASE WHEN id IS NULL THEN 'no_id' END, dates.error, prices.error, rooms.error) AS error
    FROM raw_cards
    JOIN ${operators/parse_listed_date} dates USING (card_id)
    JOIN ${operators/parse_price} prices USING (card_id)
    JOIN ${operators/parse_rooms} rooms USING (card_id)
)
SELECT card_id, id, error IS NULL AS accepted, error FROM verdicts
