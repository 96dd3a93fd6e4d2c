-- Sales lines from the canonical order lines (DuckDB).  The placeholder in
-- the first WITH item is replaced by the order-line query.  Category rules are the
-- shop's ordered keyword rules, then the best fuzzy label above 85.
WITH o AS (__ORDER_LINES__),
k AS (
  SELECT *, coalesce(item_name, 'Unknown Product') AS nm FROM o
),
c AS (
  SELECT *, lower(regexp_replace(nm, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS ln
  FROM k WHERE NOT contains(lower(nm), 'choose any')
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
),
sub AS (
  SELECT cat.*,
    CASE
      WHEN ln IS NULL OR ln = '' THEN category
      WHEN category = 'Jeans' THEN CASE WHEN contains(ln, 'regular') THEN 'Regular Fit Jeans'
        WHEN contains(ln, 'slim') THEN 'Slim Fit Jeans' WHEN contains(ln, 'straight') THEN 'Straight Fit Jeans' ELSE 'Jeans' END
      WHEN category = 'T-Shirt' THEN CASE WHEN contains(ln, 'drop shoulder') THEN 'Drop Shoulder'
        WHEN contains(ln, 'tank top') THEN 'Tank Top' WHEN contains(ln, 'active wear') OR contains(ln, 'activewear') THEN 'Active Wear'
        WHEN contains(ln, 'jersy') OR contains(ln, 'jersey') THEN 'Jersy'
        WHEN contains(ln, 'full sleeve') OR contains(ln, 'long sleeve') OR contains(ln, 'fs') THEN 'FS-T-Shirt' ELSE 'HS T-Shirt' END
      WHEN category = 'FS Shirt' THEN CASE WHEN contains(ln, 'flannel') THEN 'Flannel Shirt' WHEN contains(ln, 'denim') THEN 'Denim Shirt'
        WHEN contains(ln, 'oxford') THEN 'Oxford Shirt' WHEN contains(ln, 'kaftan') THEN 'Kaftan Shirt'
        WHEN contains(ln, 'casual') THEN 'FS Casual Shirt' ELSE 'FS Shirt' END
      WHEN category = 'HS Shirt' THEN CASE WHEN contains(ln, 'contrast') THEN 'Contrast Shirt'
        WHEN contains(ln, 'casual') THEN 'HS Casual Shirt' ELSE 'HS Shirt' END
      WHEN category = 'Wallet' THEN CASE WHEN contains(ln, 'passport') THEN 'Passport Holder'
        WHEN contains(ln, 'card holder') THEN 'Card Holder' WHEN contains(ln, 'long') THEN 'Long Wallet'
        WHEN contains(ln, 'bifold') THEN 'Bifold Wallet' WHEN contains(ln, 'trifold') THEN 'Trifold Wallet' ELSE 'Wallet' END
      WHEN category = 'Panjabi' THEN CASE WHEN contains(ln, 'embroidered cotton panjabi') THEN 'Old Panjabi' ELSE 'Panjabi' END
      WHEN category = 'Sweatshirt' THEN CASE WHEN contains(ln, 'cotton terry') THEN 'Cotton Terry Sweatshirt'
        WHEN contains(ln, 'french terry') THEN 'French Terry Sweatshirt' ELSE 'Sweatshirt' END
      WHEN category = 'Twill Chino' THEN CASE WHEN contains(ln, 'pant') THEN 'Twill Chino Pant'
        WHEN contains(ln, 'joggers') THEN 'Twill Joggers' WHEN contains(ln, 'five pockets') THEN 'Five Pockets' ELSE 'Twill Chino' END
      WHEN category = 'Trousers' THEN CASE WHEN contains(ln, 'joggers') THEN 'Joggers'
        WHEN contains(ln, 'regular fit') THEN 'Cotton Trousers' ELSE 'Trousers' END
      WHEN category = 'Bundles' THEN CASE WHEN length(concat_ws(', ',
          CASE WHEN contains(ln, 'jeans') THEN 'Jeans' END, CASE WHEN contains(ln, 'shirt') THEN 'Shirt' END,
          CASE WHEN contains(ln, 't-shirt') THEN 'T-Shirt' END)) > 0
        THEN 'Bundle (' || concat_ws(', ', CASE WHEN contains(ln, 'jeans') THEN 'Jeans' END,
          CASE WHEN contains(ln, 'shirt') THEN 'Shirt' END, CASE WHEN contains(ln, 't-shirt') THEN 'T-Shirt' END) || ')'
        ELSE 'Bundle' END
      ELSE category
    END AS sub_category
  FROM cat
)
SELECT line_seq, order_id, order_ts, coalesce(status, 'completed') AS status, customer_name, phone, address, city, state,
  nm AS item_name, coalesce(sku, 'N/A') AS sku, unit_price, greatest(quantity, 0)::DECIMAL(12,3) AS quantity,
  order_total, payment_method, trx_id, category, sub_category,
  regexp_replace(CASE WHEN strpos(nm, ' - ') > 0 THEN regexp_extract(nm, '(?s)^(.*) - ', 1) ELSE nm END,
    '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS base_product,
  CASE WHEN strpos(nm, ' - ') > 0 THEN regexp_replace(regexp_extract(nm, '(?s)^.* - (.*)$', 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
    ELSE 'N/A' END AS size,
  regexp_replace(CASE WHEN strpos(nm, ' - ') > 0 THEN regexp_extract(nm, '(?s)^(.*) - ', 1) ELSE nm END,
    '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') || ' [' || coalesce(sku, 'N/A') || ']' AS identity,
  round(unit_price * greatest(quantity, 0), 4)::DECIMAL(18,4) AS amount
FROM sub
