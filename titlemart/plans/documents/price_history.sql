WITH $listings,
offers AS (
    SELECT app_id, fetched_at, coalesce($decimal(price, 8, 2), 0)::DECIMAL(8, 2) AS price_usd,
        coalesce($integer(discount), 0) AS discount_pct,
        row_number() OVER (PARTITION BY app_id ORDER BY fetched_at, dump_id) AS place
    FROM listings
),
spells AS (
    SELECT app_id, price_usd, discount_pct, count(*) AS listings, min(fetched_at) AS valid_from,
        min(place) AS place
    FROM (
        SELECT *, place - row_number() OVER (
            PARTITION BY app_id, price_usd, discount_pct ORDER BY place) AS spell
        FROM offers
    )
    GROUP BY app_id, price_usd, discount_pct, spell
)
SELECT app_id, (row_number() OVER history)::INT AS spell_no, price_usd, discount_pct, listings,
    valid_from, lead(valid_from) OVER history AS valid_to
FROM spells
WINDOW history AS (PARTITION BY app_id ORDER BY place)
