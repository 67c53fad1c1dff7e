-- Each state code's current name and its counterpart.
SELECT fips_state, state_name, br_state
FROM (
    SELECT fips_code AS fips_state, upper(arg_max(state_name, line_no)) AS state_name
    FROM state_codes
    GROUP BY fips_code
)
LEFT JOIN (
    VALUES ('ARIZONA', 'SANTA CATARINA'), ('ARKANSAS', 'ALAGOAS'), ('MINNESOTA', 'MARANHÃO'),
           ('NEW JERSEY', 'CEARÁ'), ('OKLAHOMA', 'AMAZONAS'), ('TENNESSEE', 'GOIÁS'),
           ('UTAH', 'ESPÍRITO SANTO'), ('VERMONT', 'ACRE'), ('VIRGINIA', 'CEARÁ'),
           ('WISCONSIN', 'AMAZONAS')
) AS counterparts (state_name, br_state) USING (state_name)
