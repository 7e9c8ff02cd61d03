SELECT org_id, sku_id, CAST(in_transit_qty AS BIGINT) AS in_transit_qty FROM in_transit
