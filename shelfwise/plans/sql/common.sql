WITH
current_lines AS (
    SELECT * EXCLUDE (rn)
    FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM receipt_lines)
    WHERE rn = 1
),
clean_sales AS (
    SELECT l.line_id, l.receipt_id, l.store_id, l.sku_id,
           CAST(try_strptime(l.bill_date, '%Y%m%d') AS DATE) AS sale_date,
           l.qty, l.unit_price, l.line_amount, s.tag_price,
           CAST(l.qty * s.tag_price AS DECIMAL(18,2)) AS list_amount,
           CAST(l.qty * s.tag_price - l.line_amount AS DECIMAL(18,2)) AS discount_amount,
           l.sold_at, s.product_id, s.color_code, s.year_id, s.quarter_id, s.tiny_class, s.band,
           coalesce(s.mictiny_class, s.tiny_class) AS micro_class
    FROM current_lines l
    JOIN sku_master s ON l.sku_id = s.sku_id
    WHERE l.status = 'submitted' AND l.is_active = 'Y'
      AND l.store_id IN (SELECT org_id FROM org_units WHERE org_type = 'store')
),
ledger AS (
    SELECT move_id,
           DATE '1970-01-01' + CAST(epoch_us(moved_at) // 86400000000 AS INTEGER) AS move_date,
           org_id, sku_id, move_type,
           direction * qty AS signed_qty,
           CAST(direction * amount AS DECIMAL(18,2)) AS signed_amount
    FROM stock_moves
    WHERE is_active = 'Y'
      AND org_id IN (SELECT org_id FROM org_units)
      AND sku_id IN (SELECT sku_id FROM sku_master)
),
current_model AS (
    SELECT m.*
    FROM model_outputs m
    JOIN (SELECT run_date, output_kind, max(created_at) AS newest FROM model_outputs GROUP BY run_date, output_kind) b
      ON m.run_date = b.run_date AND m.output_kind = b.output_kind AND m.created_at = b.newest
),
stores AS (
    SELECT s.org_id AS store_id, s.org_code AS store_code, s.store_kind, s.first_bill_date, s.last_bill_date,
           s.is_toc, s.zone_name, s.dealer_id, s.comp_since,
           (s.first_bill_date IS NOT NULL AND s.last_bill_date IS NULL) AS is_open,
           c.org_id AS city_id, r.org_id AS region_id, r.org_code AS region_code, c.org_code AS city_code
    FROM org_units s
    LEFT JOIN org_units c ON s.parent_id = c.org_id AND c.org_type = 'city'
    LEFT JOIN org_units r ON c.parent_id = r.org_id AND r.org_type = 'region'
    WHERE s.org_type = 'store'
),
season_products AS (
    SELECT DISTINCT product_id FROM sku_master
    WHERE ((year_id = 2026 AND quarter_id = '2') OR (year_id = 2026 AND quarter_id = '3'))
      AND brand = 'Main line' AND is_active = 'Y'
),
day_end AS (
    SELECT * FROM stock_snapshots WHERE snapshot_kind = 'day_end' AND snapshot_date = DATE '2026-06-28'
),
in_transit AS (
    SELECT receive_org_id AS org_id, sku_id, sum(send_qty) AS in_transit_qty
    FROM shipments
    WHERE status = 'submitted' AND send_date > DATE '2026-06-14' AND send_date <= DATE '2026-06-28'
      AND (receive_date IS NULL OR receive_date > DATE '2026-06-28')
    GROUP BY 1, 2
),
flags_d AS (
    SELECT s.store_id, s.product_id, s.color_code, CAST(count(*) AS INTEGER) AS stocked_sizes,
           coalesce(bool_or(CASE WHEN st.region_code IN ('R1', 'R2')
                        THEN (s.size_name, s.n1, s.n2) IN (('M', 'L', 'XL'), ('L', 'XL', 'XXL'))
                        ELSE (s.size_name, s.n1, s.n2) IN (('S', 'M', 'L'), ('M', 'L', 'XL')) END), FALSE) AS is_full
    FROM (
        SELECT d.org_id AS store_id, k.product_id, k.color_code, k.size_name,
               lead(k.size_name, 1) OVER w AS n1, lead(k.size_name, 2) OVER w AS n2
        FROM day_end d JOIN sku_master k ON k.sku_id = d.sku_id
        WHERE d.on_hand_qty > 0 AND d.org_id IN (SELECT org_id FROM org_units WHERE org_type = 'store')
          AND (k.product_id, k.color_code) IN (SELECT product_id, color_code FROM sku_master GROUP BY 1, 2 HAVING count(DISTINCT size_code) >= 3)
        WINDOW w AS (PARTITION BY d.org_id, k.product_id, k.color_code ORDER BY CAST(k.size_code AS INTEGER), k.size_name)
    ) s LEFT JOIN stores st ON st.store_id = s.store_id
    GROUP BY 1, 2, 3
),
skc_broken AS (
    SELECT product_id, color_code, CAST(count(*) FILTER (WHERE NOT is_full) AS DOUBLE) / count(*) AS broken_rate FROM flags_d GROUP BY 1, 2
),
network AS (
    SELECT k.product_id, k.color_code, sum(w) AS warehouse_qty, sum(s) AS store_qty, sum(t) AS transit_qty
    FROM (
        SELECT d.sku_id, d.on_hand_qty AS w, 0 AS s, 0 AS t FROM day_end d JOIN org_units o ON o.org_id = d.org_id WHERE o.org_code = 'WH01'
        UNION ALL SELECT d.sku_id, 0, d.on_hand_qty, 0 FROM day_end d JOIN org_units o ON o.org_id = d.org_id WHERE o.org_type = 'store'
        UNION ALL SELECT i.sku_id, 0, 0, i.in_transit_qty FROM in_transit i JOIN org_units o ON o.org_id = i.org_id WHERE o.org_type = 'store'
    ) p JOIN sku_master k ON k.sku_id = p.sku_id AND k.product_id IN (SELECT product_id FROM season_products)
    GROUP BY 1, 2
),
sold_life AS (
    SELECT product_id, color_code, sum(qty) AS sold FROM clean_sales WHERE sale_date <= DATE '2026-06-28' GROUP BY 1, 2
),
sell AS (
    SELECT n.product_id, n.color_code, coalesce(s.sold, 0) AS sold_qty,
           n.store_qty + n.transit_qty + n.warehouse_qty AS inventory_qty, n.store_qty, n.transit_qty, n.warehouse_qty,
           coalesce(CAST(coalesce(s.sold, 0) AS DOUBLE) / nullif(coalesce(s.sold, 0) + n.store_qty + n.transit_qty + n.warehouse_qty, 0), 0) AS sell_through,
           coalesce(CAST(coalesce(s.sold, 0) AS DOUBLE) / nullif(coalesce(s.sold, 0) + n.store_qty + n.transit_qty, 0), 0) AS shipped_sell_through
    FROM network n LEFT JOIN sold_life s USING (product_id, color_code)
),
age AS (
    SELECT k.product_id, k.color_code, min(l.move_date) AS first_date, DATE '2026-06-28' - min(l.move_date) + 1 AS days_on_sale
    FROM ledger l JOIN sku_master k ON k.sku_id = l.sku_id
    WHERE l.move_type IN ('retail', 'replenish_in', 'transfer_in') AND l.move_date <= DATE '2026-06-28'
      AND l.org_id IN (SELECT org_id FROM org_units WHERE org_type = 'store')
    GROUP BY 1, 2
),
pace AS (
    SELECT s.product_id, s.color_code, k.year_id, k.quarter_id, k.tiny_class, s.sell_through / a.days_on_sale AS pace,
           least(greatest(s.sell_through, 0.0), 1.0) AS published_sell_through,
           CASE WHEN s.sold_qty + s.inventory_qty = 0 THEN 'low'
                WHEN s.sell_through / a.days_on_sale > 0.010 THEN 'high'
                WHEN s.sell_through / a.days_on_sale >= 0.004 THEN 'conform' ELSE 'low' END AS pace_class
    FROM sell s JOIN age a USING (product_id, color_code)
    JOIN (SELECT product_id, max(year_id) AS year_id, max(quarter_id) AS quarter_id, max(tiny_class) AS tiny_class FROM sku_master GROUP BY 1) k USING (product_id)
),
weights AS (
    SELECT * FROM (
        WITH owned AS (SELECT store_id, city_id, region_id FROM stores WHERE store_kind = 'owned'),
        by_day AS (
            SELECT c.store_id, isodow(c.sale_date) AS weekday, sum(c.line_amount) AS amt
            FROM clean_sales c WHERE c.store_id IN (SELECT store_id FROM owned) AND year(c.sale_date) = 2025 GROUP BY 1, 2
        ),
        annual AS (SELECT store_id, sum(amt) AS annual FROM by_day GROUP BY 1),
        grid AS (
            SELECT a.store_id, w.weekday, a.annual, coalesce(b.amt, 0) AS amt, b.amt IS NOT NULL AS sold, o.city_id, o.region_id
            FROM annual a CROSS JOIN range(1, 8) w(weekday)
            LEFT JOIN by_day b ON b.store_id = a.store_id AND b.weekday = w.weekday JOIN owned o ON o.store_id = a.store_id
        )
        SELECT store_id AS org_id, 'store' AS org_level, weekday, CAST(amt AS DOUBLE) / CAST(annual AS DOUBLE) AS weight FROM grid WHERE annual <> 0
        UNION ALL SELECT city_id, 'city', weekday, CAST(sum(amt) AS DOUBLE) / CAST(sum(annual) AS DOUBLE) FROM grid WHERE sold AND city_id IS NOT NULL GROUP BY city_id, weekday HAVING sum(annual) <> 0
        UNION ALL SELECT region_id, 'region', weekday, CAST(sum(amt) AS DOUBLE) / CAST(sum(annual) AS DOUBLE) FROM grid WHERE sold AND region_id IS NOT NULL GROUP BY region_id, weekday HAVING sum(annual) <> 0
        UNION ALL SELECT (SELECT org_id FROM org_units WHERE org_type = 'root'), 'root', weekday, avg(CAST(amt AS DOUBLE) / CAST(annual AS DOUBLE)) FROM grid WHERE annual <> 0 GROUP BY weekday
    )
),
daily_target AS (
    SELECT * FROM (
        WITH wk AS (
            SELECT store_id, any_value(target_amount) AS target_amount,
                   CAST(date_trunc('week', make_date(year_id, 1, 4)) + INTERVAL (7 * (week_id - 1)) DAY AS DATE) AS monday
            FROM weekly_targets WHERE target_amount > 0 GROUP BY store_id, year_id, week_id
        ),
        wk_month AS (SELECT * FROM wk WHERE monday <= DATE '2026-06-30' AND monday + 6 >= DATE '2026-06-01'),
        per_org AS (
            SELECT w.store_id AS org_id, 'store' AS org_level, w.monday, w.target_amount FROM wk_month w
            UNION ALL SELECT s.city_id, 'city', w.monday, w.target_amount FROM wk_month w JOIN stores s USING (store_id) WHERE s.city_id IS NOT NULL
            UNION ALL SELECT s.region_id, 'region', w.monday, w.target_amount FROM wk_month w JOIN stores s USING (store_id) WHERE s.region_id IS NOT NULL
            UNION ALL SELECT (SELECT org_id FROM org_units WHERE org_type = 'root'), 'root', w.monday, w.target_amount FROM wk_month w
        ),
        weekly AS (SELECT org_id, org_level, monday, sum(target_amount) AS t FROM per_org GROUP BY 1, 2, 3),
        days AS (
            SELECT w.*, CAST(w.monday + CAST(i AS INTEGER) AS DATE) AS day_date, CAST(i AS INTEGER) + 1 AS weekday FROM weekly w CROSS JOIN range(0, 7) r(i)
        ),
        weighted AS (
            SELECT d.*, coalesce(CASE WHEN coalesce(o.weight, 0) <> 0 THEN o.weight ELSE r.weight END, 0) AS w
            FROM days d
            LEFT JOIN weights o ON o.org_id = d.org_id AND o.weekday = d.weekday
            LEFT JOIN (SELECT weekday, weight FROM weights WHERE org_level = 'root') r ON r.weekday = d.weekday
        )
        SELECT * FROM (
            SELECT day_date, org_id, org_level,
                   CAST(t AS DOUBLE) * w / nullif(sum(w) OVER (PARTITION BY org_id, monday), 0) AS target_amount
            FROM weighted
        ) WHERE day_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
    )
),
mtd_t AS (
    SELECT day_date, org_id, org_level,
           sum(target_amount) OVER (PARTITION BY org_id ORDER BY day_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS target_to_date,
           sum(target_amount) OVER (PARTITION BY org_id) AS month_target
    FROM (SELECT day_date, org_id, any_value(org_level) AS org_level, sum(target_amount) AS target_amount FROM daily_target GROUP BY 1, 2)
),
attain AS (
    SELECT t.org_id AS store_id, coalesce(CAST(a.amt AS DOUBLE), 0.0) AS actual_mtd, t.target_to_date,
           coalesce(CAST(a.amt AS DOUBLE), 0.0) / t.target_to_date AS ratio,
           CAST(CASE WHEN coalesce(CAST(a.amt AS DOUBLE), 0.0) / t.target_to_date > 0.9 THEN 1
                     WHEN coalesce(CAST(a.amt AS DOUBLE), 0.0) / t.target_to_date < 0.8 THEN -1 ELSE 0 END AS INTEGER) AS rating,
           t.month_target
    FROM mtd_t t
    LEFT JOIN (
        SELECT c.store_id, sum(c.line_amount) AS amt FROM clean_sales c JOIN stores s ON s.store_id = c.store_id AND s.store_kind = 'owned'
        WHERE c.sale_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-28' GROUP BY 1
    ) a ON a.store_id = t.org_id
    WHERE t.org_level = 'store' AND t.day_date = DATE '2026-06-28' AND t.target_to_date > 0
),
profile AS (
    SELECT * FROM (
        WITH lines AS (
    SELECT store_id, sale_date, CAST((epoch_us(sold_at) // 3600000000) % 24 AS INTEGER) AS hour, line_amount
    FROM clean_sales WHERE sold_at IS NOT NULL AND sale_date BETWEEN DATE '2025-06-28' AND DATE '2026-06-28'
)
, days AS (SELECT DISTINCT store_id, sale_date FROM lines)
, vals AS (
    SELECT d.store_id, d.sale_date, h.hour, coalesce((SELECT sum(l.line_amount) FROM lines l WHERE l.store_id = d.store_id AND l.sale_date = d.sale_date AND l.hour = h.hour), 0) AS v
    FROM days d CROSS JOIN (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) h
)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY store_id, hour ORDER BY v) AS rn, count(*) OVER (PARTITION BY store_id, hour) AS n FROM vals)
, q AS (
    SELECT store_id, hour, max(v) FILTER (WHERE rn = CAST(ceil(n * 0.25) AS BIGINT)) AS q1, max(v) FILTER (WHERE rn = CAST(ceil(n * 0.75) AS BIGINT)) AS q3
    FROM ranked GROUP BY 1, 2
)
, avgs AS (
    SELECT v.store_id, v.hour, avg(CASE WHEN v.v BETWEEN q.q1 - 3 * (q.q3 - q.q1) AND q.q3 + 3 * (q.q3 - q.q1) THEN CAST(v.v AS DOUBLE) END) AS avg_turnover
    FROM vals v JOIN q USING (store_id, hour) GROUP BY 1, 2
)
        SELECT store_id, hour, avg_turnover,
       CASE WHEN bool_or(avg_turnover IS NULL) OVER (PARTITION BY store_id) THEN NULL
            ELSE avg_turnover / CASE WHEN sum(avg_turnover) OVER (PARTITION BY store_id) = 0 THEN 1 ELSE sum(avg_turnover) OVER (PARTITION BY store_id) END END AS share
FROM avgs
    )
),
season_sku AS (SELECT * FROM sku_master WHERE product_id IN (SELECT product_id FROM season_products)),
stock_now AS (
    SELECT org_id AS store_id, sku_id, on_hand_qty AS q FROM day_end UNION ALL SELECT org_id, sku_id, in_transit_qty FROM in_transit
),
available_now AS (
    SELECT store_id, sku_id, sum(q) AS q FROM stock_now
    WHERE store_id IN (SELECT store_id FROM stores WHERE store_kind = 'owned' AND is_open) AND sku_id IN (SELECT sku_id FROM season_sku)
    GROUP BY 1, 2
),
projected_now AS (
    SELECT store_id, sku_id, sum(q) AS q
    FROM (
        SELECT * FROM available_now
        UNION ALL SELECT receive_org_id, sku_id, qty FROM current_model WHERE run_date = DATE '2026-06-28' AND output_kind IN ('replenish', 'transfer')
        UNION ALL SELECT send_org_id, sku_id, -qty FROM current_model WHERE run_date = DATE '2026-06-28' AND output_kind IN ('transfer', 'return')
    )
    WHERE store_id IN (SELECT store_id FROM stores) GROUP BY 1, 2
),
size_runs AS (
    SELECT r.late, st.city_id, r.store_id, r.product_id, r.color_code,
           coalesce(bool_or((r.size_name, r.n1, r.n2) IN (('M', 'L', 'XL'), (CASE WHEN st.region_code IN ('R1', 'R2') THEN 'L' ELSE 'S' END,
                    CASE WHEN st.region_code IN ('R1', 'R2') THEN 'XL' ELSE 'M' END, CASE WHEN st.region_code IN ('R1', 'R2') THEN 'XXL' ELSE 'L' END))), FALSE) AS is_full
    FROM (
        SELECT a.late, a.store_id, k.product_id, k.color_code, k.size_name, lead(k.size_name, 1) OVER w AS n1, lead(k.size_name, 2) OVER w AS n2
        FROM (SELECT FALSE AS late, * FROM available_now UNION ALL SELECT TRUE, * FROM projected_now) a JOIN sku_master k ON k.sku_id = a.sku_id
        WHERE a.q > 0 AND (k.product_id, k.color_code) IN (SELECT product_id, color_code FROM sku_master GROUP BY 1, 2 HAVING count(DISTINCT size_code) >= 3)
        WINDOW w AS (PARTITION BY a.late, a.store_id, k.product_id, k.color_code ORDER BY CAST(k.size_code AS INTEGER), k.size_name)
    ) r LEFT JOIN stores st ON st.store_id = r.store_id
    GROUP BY 1, 2, 3, 4, 5
),
week_class AS (
    SELECT product_id, color_code, arg_max(struct_pack(label := label, stage := stage), output_id) AS c
    FROM current_model WHERE output_kind = 'skc_class' AND run_date = DATE '2026-06-22' GROUP BY 1, 2
),
products AS (
    SELECT product_id, max(product_name) AS product_name, max(year_id) AS year_id, max(quarter_id) AS quarter_id, max(tiny_class) AS tiny_class, max(band) AS band
    FROM sku_master WHERE brand = 'Main line' AND year_id >= 2015 GROUP BY 1
)
