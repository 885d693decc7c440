SELECT search_id, page_no::INTEGER AS page_no, url || '&pn=' || page_no AS url
FROM (
    SELECT search_id, url, unnest(generate_series(1, greatest(coalesce(n_pages, 1), 1))) AS page_no
    FROM searches JOIN ${operators/search_url} USING (search_id)
)
