-- Every coupon of every complete download.
-- uses: coupon_downloads, json_objects
SELECT page.entity, f['id'].text AS id, run_id, catalog_at, f['name'].text AS name,
    f['invoice_name'].text AS invoice_name, f['discount_type'].text AS discount_type,
    list_filter([try_cast(f['discount_percentage'].text AS DOUBLE)], lambda x: isfinite(x))[1] AS discount_percentage,
    f['discount_amount'].whole AS discount_amount, f['currency_code'].text AS currency_code,
    f['duration_type'].text AS duration_type, f['status'].text AS status, f['apply_on'].text AS apply_on,
    f['apply_discount_on'].text AS apply_discount_on, f['plan_constraint'].text AS plan_constraint,
    f['addon_constraint'].text AS addon_constraint,
    if(f['plan_ids'].type = 'ARRAY', f['plan_ids'].text, NULL) ->> '$[*]' AS plan_ids,
    if(f['addon_ids'].type = 'ARRAY', f['addon_ids'].text, NULL) ->> '$[*]' AS addon_ids,
    f['created_at'].epoch AS created_at, f['updated_at'].epoch AS updated_at, f['valid_till'].epoch AS valid_till,
    f['archived_at'].epoch AS archived_at
FROM coupon_downloads page JOIN json_objects ON source = 'coupons' AND doc_id = page_id
WHERE regexp_matches(path, '^\$\.list\[\d+\]\.coupon$') AND id != ''
QUALIFY row_number() OVER (
    PARTITION BY page.entity, run_id, id
    ORDER BY updated_at DESC NULLS LAST, page_id DESC, regexp_extract(path, '\d+')::INTEGER DESC) = 1
