WITH prices AS (
    SELECT material_id, _changed AS changed_at,
        try_cast(regexp_extract(standard_price, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(13, 2)) AS price
    FROM materials
    WHERE material_id <> '' AND _changed IS NOT NULL AND price > 0 AND price < 1e11
    QUALIFY row_number() OVER (PARTITION BY material_id, _changed ORDER BY _ingestion_time DESC, price) = 1
),
compared AS (
    SELECT *, lag(price) OVER in_time AS previous_price, lead(price) OVER in_time AS next_price
    FROM prices
    WINDOW in_time AS (PARTITION BY material_id ORDER BY changed_at)
)
SELECT *, coalesce(next_price < 5 * previous_price AND previous_price < 5 * next_price, false) AS reverted
FROM compared
WHERE price >= 5 * previous_price OR previous_price >= 5 * price
