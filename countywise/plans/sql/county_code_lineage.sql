WITH RECURSIVE sightings AS (
    SELECT DISTINCT area_id, fips_county FROM county_records
    WHERE area_id IS NOT NULL AND regexp_full_match(fips_county, '[0-9]{5}')
), links AS (
    SELECT DISTINCT a.fips_county AS source, b.fips_county AS target
    FROM sightings AS a JOIN sightings AS b USING (area_id)
), reached AS (
    SELECT source, target FROM links
    UNION
    SELECT reached.source, links.target FROM reached JOIN links ON links.source = reached.target
)
SELECT source AS fips_county, min(target) AS region_code,
       count(DISTINCT target) AS region_counties, count(DISTINCT area_id) AS region_areas
FROM reached JOIN sightings ON sightings.fips_county = target
GROUP BY source
