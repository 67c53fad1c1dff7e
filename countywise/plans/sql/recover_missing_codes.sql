WITH named AS (
    SELECT store_id, fips_county,
           coalesce(regexp_full_match(fips_county, '[0-9]{5}'), false) AS has_code,
           nullif(trim(regexp_replace(upper(county_name), '[\t-\r ]+', ' ', 'g'), ' '), '') AS name
    FROM county_records
), alphabet AS (
    -- DuckDB counts edits in bytes, so each non-ASCII character stands in as a lower-case letter.
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS letters
    FROM (SELECT unnest(regexp_extract_all(name, '[^\x00-\x7f]')) AS letter FROM named)
), spelled AS (
    SELECT *, translate(name, (SELECT letters FROM alphabet), 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM named
), known AS (
    SELECT fips_county AS code, text FROM spelled
    WHERE has_code AND name IS NOT NULL
    GROUP BY fips_county, name, text
    QUALIFY row_number() OVER (PARTITION BY fips_county ORDER BY count(*) DESC, name) = 1
), nearest AS (
    SELECT store_id, code, levenshtein(s.text, k.text)::INT AS distance
    FROM (SELECT * FROM spelled WHERE NOT has_code) AS s
    LEFT JOIN known AS k
        ON abs(length(s.text) - length(k.text)) <= 2 AND levenshtein(s.text, k.text) <= 2
    QUALIFY rank() OVER (PARTITION BY store_id ORDER BY distance) = 1
)
SELECT store_id, distance, count(code)::INT AS candidates,
       CASE WHEN count(code) = 1 THEN min(code) END AS recovered_code
FROM nearest
GROUP BY store_id, distance
