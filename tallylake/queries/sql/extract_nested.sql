-- uses: page_records
SELECT page_id, invoice.entity, invoice.id AS invoice_id, invoice.f['updated_at'].utc AS updated_at,
    invoice.f['date'].utc AS invoice_date, item.f['entity_type'].text AS entity_type,
    item.f['entity_id'].text AS entity_id, item.f['quantity'].whole AS quantity, item.f['amount'].whole AS amount
FROM page_records invoice
JOIN json_objects item ON source = 'pages' AND doc_id = page_id
    AND regexp_replace(item.path, '\[\d+\]$', '') = invoice.path || '.line_items'
WHERE endpoint = 'invoices'
