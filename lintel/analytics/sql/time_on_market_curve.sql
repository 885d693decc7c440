WITH durations AS (
    SELECT area, (last_seen - first_seen)::INTEGER AS days,
           count(*) FILTER (NOT on_offer) AS n_left, count(*) FILTER (on_offer) AS n_open
    FROM ${analytics/listings_on_offer} JOIN ${operators/dates_seen} USING (id)
    GROUP BY area, days
), at_risk AS (
    SELECT area, days, (sum(n_left + n_open) OVER (PARTITION BY area ORDER BY days DESC))::BIGINT AS n_at_risk,
           n_left, n_open
    FROM durations
)
SELECT *, product(1 - n_left / n_at_risk) OVER (PARTITION BY area ORDER BY days) AS survival FROM at_risk
