-- The stored mart.
-- uses: default_mart
FROM default_mart
