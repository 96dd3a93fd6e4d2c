-- Stock rows with sub-category, base product, size and identity (DuckDB).
-- The placeholder in the first WITH item is replaced by the stock-table query;
-- sub-categories use the same rules as the sales lines, on the product name.
WITH st AS (__STOCK_TABLE__),
cat AS (SELECT st.*, lower(regexp_replace(product, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS ln FROM st),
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
SELECT item_id, category, sub_category, product,
  regexp_replace(CASE WHEN strpos(product, ' - ') > 0 THEN regexp_extract(product, '(?s)^(.*) - ', 1) ELSE product END,
    '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS base_product,
  coalesce(size, CASE WHEN strpos(product, ' - ') > 0 THEN regexp_replace(regexp_extract(product, '(?s)^.* - (.*)$', 1),
    '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') ELSE 'N/A' END) AS size,
  regexp_replace(CASE WHEN strpos(product, ' - ') > 0 THEN regexp_extract(product, '(?s)^(.*) - ', 1) ELSE product END,
    '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') || ' [' || sku || ']' AS identity,
  sku, stock, price
FROM sub
