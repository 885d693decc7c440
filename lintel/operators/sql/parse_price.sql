WITH stripped AS (
    SELECT card_id,
           trim(replace(replace(price_text, '£', ''), ',', ''), ' ' || chr(9) || chr(10) || chr(13)) AS digits
    FROM raw_cards
), prices AS (
    SELECT card_id,
           CASE WHEN digits IS NULL THEN 0
                WHEN regexp_full_match(digits, '[+-]?[0-9]+') THEN try_cast(digits AS BIGINT)
           END AS price
    FROM stripped
)
SELECT *, CASE WHEN price IS NULL THEN 'bad_price' END AS error FROM prices
