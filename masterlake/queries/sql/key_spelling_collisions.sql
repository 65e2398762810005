WITH spellings AS (
    SELECT table_name, business_key AS spelling, count(*) AS row_count,
        translate(regexp_replace(business_key, '[ \t\xA0]', '', 'g'),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS bare
    FROM all_keys GROUP BY table_name, business_key
)
SELECT table_name, spelling, loose_key, row_count,
    first(spelling) OVER (PARTITION BY table_name, loose_key ORDER BY row_count DESC, spelling) AS usual_spelling
FROM (SELECT *, coalesce(nullif(ltrim(bare, '0'), ''), '0') AS loose_key FROM spellings WHERE bare <> '')
QUALIFY count(*) OVER (PARTITION BY table_name, loose_key) > 1
