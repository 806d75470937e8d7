-- uses: live_rows
SELECT now.month, now.entity, now.id, now.customer_id, now.company, now.status, now.currency_code, now.rate,
    now.total_arr / 100 AS total_arr, now.mrr_eur / 100 AS mrr_eur, now.mrr_discount_eur / 100 AS mrr_discount_eur,
    now.arr_eur / 100 AS arr_eur, now.arr_discount_eur / 100 AS arr_discount_eur,
    earlier.currency_code AS currency_code_prev_month, earlier.rate AS rate_prev_month,
    earlier.total_arr / 100 AS total_arr_prev_month,
    now.rate * earlier.total_arr / 100 AS arr_eur_compare, earlier.rate * earlier.total_arr / 100 AS arr_eur_prev,
    (now.rate * earlier.total_arr - earlier.rate * earlier.total_arr) / 100 AS rx_result,
    (now.total_arr - earlier.total_arr) / 100 AS arr_diff,
    (now.total_arr - earlier.total_arr) * now.rate / 100 AS arr_diff_eur
FROM snapshot_backfill now
LEFT JOIN live_rows earlier
    ON earlier.entity = now.entity AND earlier.id = now.id AND earlier.month + INTERVAL 1 MONTH = now.month
