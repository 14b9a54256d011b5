-- The zone rows with complete polygon text. Points and then rings are collapsed to letters to test its form.
WITH collapsed AS (
    SELECT *,
           regexp_replace(regexp_replace(regexp_replace(
               upper(the_geom), '[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)?\s+[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)?', 'p', 'g'),
               '\s', '', 'g'), '\(p(,p)*\)', 'r', 'g') AS form
    FROM raw_zones
)
SELECT * EXCLUDE (form)
FROM collapsed
WHERE regexp_full_match(form, '(MULTI)?POLYGONEMPTY|POLYGON\(r(,r)*\)|MULTIPOLYGON\(\(r(,r)*\)(,\(r(,r)*\))*\)')
