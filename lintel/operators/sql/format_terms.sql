WITH items AS (
    SELECT card_id, unnest(tags) AS tag, generate_subscripts(tags, 1) AS nth FROM raw_cards
), escaped AS (
    SELECT card_id, nth,
           CASE WHEN contains(tag, '''') AND NOT contains(tag, '"') THEN '"' ELSE '''' END AS mark,
           replace(replace(replace(replace(tag, '\', '\\'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t') AS body
    FROM items WHERE tag IS NOT NULL
)
SELECT card_id,
       '[' || coalesce(string_agg(mark || replace(body, mark, '\' || mark) || mark, ', ' ORDER BY nth), '') || ']' AS terms
FROM raw_cards LEFT JOIN escaped USING (card_id)
GROUP BY card_id
