WITH pieces AS (
    SELECT card_id, date_text,
           regexp_extract(
               regexp_replace(string_split(date_text, 'on ')[2], '([0-9])(st|nd|rd|th)', '\1', 'g'),
               '^[ \t\n\r]*([0-9]{1,2})[ \t\n\r]+([A-Za-z]{3})[ \t\n\r]+([1-9][0-9]{3})$',
               ['d', 'm', 'y']
           ) AS part
    FROM raw_cards
), dates AS (
    SELECT card_id,
           CASE WHEN date_text IS NULL THEN ''
                ELSE strftime(try_strptime(part.d || ' ' || part.m || ' ' || part.y, '%d %b %Y'), '%Y-%m-%d')
           END AS listed_date
    FROM pieces
)
SELECT *, CASE WHEN listed_date IS NULL THEN 'bad_date' END AS error FROM dates
