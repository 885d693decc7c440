WITH chips AS (
    SELECT card_id, unnest(chips) AS chip, generate_subscripts(chips, 1) AS nth FROM raw_cards
), counted AS (
    SELECT card_id, nth,
           CASE WHEN len(regexp_extract_all(chip, '[0-9]+')) = 1
                THEN try_cast(regexp_extract(chip, '[0-9]+') AS BIGINT) END AS n,
           CASE WHEN contains(lower(chip), 'bed') THEN 'bed'
                WHEN contains(lower(chip), 'bath') THEN 'bath'
                WHEN contains(lower(chip), 'living') THEN 'living' END AS kind
    FROM chips WHERE chip IS NOT NULL
), cards AS (
    SELECT card_id, count(nth) = count(n) AS sound,
           arg_max(n, nth) FILTER (kind = 'bed') AS beds,
           arg_max(n, nth) FILTER (kind = 'bath') AS baths,
           arg_max(n, nth) FILTER (kind = 'living') AS livings
    FROM raw_cards LEFT JOIN counted USING (card_id) GROUP BY card_id
)
SELECT card_id,
       CASE WHEN sound THEN coalesce(beds, 0) END AS bedrooms,
       CASE WHEN sound THEN coalesce(baths, 0) END AS bathrooms,
       CASE WHEN sound THEN coalesce(livings, 0) END AS livingrooms,
       CASE WHEN NOT sound THEN 'bad_rooms' END AS error
FROM cards
