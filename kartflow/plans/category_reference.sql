-- Category of every distinct item name of the canonical order lines (DuckDB),
-- by the shop's ordered keyword rules, then the best fuzzy label above 85.
-- The placeholder in the first WITH item is replaced by the order-line query.
WITH o AS (__ORDER_LINES__),
c AS (
  SELECT DISTINCT item_name, lower(regexp_replace(item_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS ln FROM o
),
names AS (SELECT DISTINCT ln FROM c),
labels(pos, label) AS (VALUES
  (0, 'Boxer'), (1, 'Jeans'), (2, 'Panjabi'), (3, 'Twill Chino'), (4, 'Trousers'), (5, 'Mask'),
  (6, 'Leather Bag'), (7, 'Water Bottle'), (8, 'Wallet'), (9, 'Belt'), (10, 'Sweater'), (11, 'Sweatshirt'),
  (12, 'Polo Shirt'), (13, 'Turtle-Neck'), (14, 'T-Shirt'), (15, 'FS Shirt'), (16, 'HS Shirt')),
nn AS (
  SELECT ln, trim(regexp_replace(regexp_replace(ln, '[^\p{L}\p{Nd}]', ' ', 'g'), ' +', ' ', 'g')) AS a FROM names
),
lab AS (
  SELECT pos, label, trim(regexp_replace(regexp_replace(lower(label), '[^\p{L}\p{Nd}]', ' ', 'g'), ' +', ' ', 'g')) AS b
  FROM labels
),
pairs AS (
  SELECT ln, pos, label, a, b,
    array_to_string(list_sort(string_split(a, ' ')), ' ') AS sa,
    array_to_string(list_sort(string_split(b, ' ')), ' ') AS sb
  FROM nn, lab
),
scored AS (
  SELECT ln, pos, label,
    CASE WHEN greatest(length(a), length(b)) = 0 THEN 0.0
      ELSE 100.0 * (1 - least(levenshtein(a, b), levenshtein(sa, sb)) / greatest(length(a), length(b))) END AS score
  FROM pairs
),
best AS (
  SELECT ln, arg_min(label, (-score, pos)) AS label, max(score) AS score FROM scored GROUP BY ln
),
cat AS (
  SELECT c.*,
    CASE
      WHEN ln IS NULL OR ln = '' THEN 'Others'
      WHEN contains(ln, 'sweatshirt') OR contains(ln, 'hoodie') OR contains(ln, 'pullover') THEN 'Sweatshirt'
      WHEN contains(ln, 'polo') THEN 'Polo Shirt'
      WHEN contains(ln, 'turtleneck') OR contains(ln, 'turtle-neck') OR contains(ln, 'mock neck') THEN 'Turtle-Neck'
      WHEN contains(ln, 'bundle') THEN 'Bundles'
      WHEN contains(ln, 'active wear') OR contains(ln, 'activewear') OR contains(ln, 'jersy') OR contains(ln, 'jersey')
        OR contains(ln, 'tank top') THEN 'T-Shirt'
      WHEN contains(ln, 'boxer') THEN 'Boxer'
      WHEN contains(ln, 'jeans') THEN 'Jeans'
      WHEN contains(ln, 'panjabi') OR contains(ln, 'punjabi') THEN 'Panjabi'
      WHEN contains(ln, 'twill chino') OR contains(ln, 'chino') OR contains(ln, 'twill') THEN 'Twill Chino'
      WHEN contains(ln, 'trousers') OR contains(ln, 'trouser') THEN 'Trousers'
      WHEN contains(ln, 'mask') THEN 'Mask'
      WHEN contains(ln, 'bag') OR contains(ln, 'backpack') THEN 'Leather Bag'
      WHEN contains(ln, 'water bottle') THEN 'Water Bottle'
      WHEN contains(ln, 'wallet') THEN 'Wallet'
      WHEN contains(ln, 'belt') THEN 'Belt'
      WHEN contains(ln, 'sweater') OR contains(ln, 'cardigan') OR contains(ln, 'knitwear') THEN 'Sweater'
      WHEN contains(ln, 't-shirt') OR contains(ln, 't shirt') OR contains(ln, 'tee') THEN 'T-Shirt'
      WHEN contains(ln, 'shirt') THEN
        CASE WHEN contains(ln, 'full sleeve') OR contains(ln, 'long sleeve') OR contains(ln, 'fs') OR contains(ln, 'l/s')
          OR contains(ln, 'fullsleeve') THEN 'FS Shirt' ELSE 'HS Shirt' END
      ELSE coalesce((SELECT b.label FROM best b WHERE b.ln = c.ln AND b.score > 85), 'Others')
    END AS category
  FROM c
)
SELECT item_name, category FROM cat
