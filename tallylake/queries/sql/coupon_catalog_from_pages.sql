-- uses: coupon_editions
FROM coupon_editions
SEMI JOIN (SELECT entity, arg_max(run_id, (catalog_at, run_id)) AS run_id FROM coupon_downloads GROUP BY entity)
    USING (entity, run_id)
