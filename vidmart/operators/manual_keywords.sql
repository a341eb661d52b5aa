-- Each region's fallback list: split on commas, stripped, empty pieces dropped,
-- first occurrence kept, numbered from 0.
WITH src AS (
  SELECT geo, CASE WHEN fallback_csv IS NOT NULL AND fallback_csv <> '' THEN fallback_csv
                   ELSE search_keyword END AS s
  FROM keyword_settings
), pieces AS (
  SELECT geo, unnest(string_split(s, ',')) AS piece, generate_subscripts(string_split(s, ','), 1) AS idx
  FROM src WHERE s IS NOT NULL
), stripped AS (
  SELECT geo, idx,
         regexp_replace(piece,
           '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS keyword
  FROM pieces
), firsts AS (
  SELECT geo, keyword, min(idx) AS first_idx FROM stripped WHERE keyword <> '' GROUP BY geo, keyword
)
SELECT geo, CAST(row_number() OVER (PARTITION BY geo ORDER BY first_idx) - 1 AS INTEGER) AS pos, keyword
FROM firsts
