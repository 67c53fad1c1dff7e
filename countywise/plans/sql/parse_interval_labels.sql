WITH split AS (
    SELECT store_id, replace(prevalence_asd_ci, ' ', '') AS text,
           regexp_replace(text, '[0-9]+(\.[0-9]+)?', '0', 'g') AS outline,
           regexp_extract_all(text, '[0-9]+(\.[0-9]+)?')::DOUBLE[] AS numbers
    FROM county_records
)
SELECT store_id,
       CASE WHEN text IS NULL THEN 'missing' WHEN outline IN ('0(0-0)', '0(0–0)') THEN 'interval'
            WHEN outline = '0(-)' THEN 'bare' ELSE 'malformed' END AS form,
       CASE WHEN form IN ('interval', 'bare') THEN numbers[1] END AS estimate,
       CASE WHEN form = 'interval' THEN numbers[2] END AS lower_ci,
       CASE WHEN form = 'interval' THEN numbers[3] END AS upper_ci,
       estimate BETWEEN lower_ci AND upper_ci AS in_order
FROM split
