WITH homes AS (
    SELECT id, area, bedrooms, regexp_replace(lower(address), '[^a-z0-9]', '', 'g') AS spelling
    FROM ${operators/latest_sightings}
    WHERE length(spelling) >= 10
)
SELECT a.id AS id_a, b.id AS id_b, a.area, levenshtein(a.spelling, b.spelling)::INTEGER AS distance
FROM homes a
JOIN homes b ON a.area = b.area AND a.bedrooms = b.bedrooms AND a.id < b.id
WHERE CASE WHEN abs(length(a.spelling) - length(b.spelling)) <= 2
           THEN levenshtein(a.spelling, b.spelling) <= 2 END
