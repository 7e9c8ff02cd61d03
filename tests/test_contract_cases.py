"""Small cases of rules that only show on some dates or with odd values."""

import datetime as dt

from shelfwise import Settings
from shelfwise.plans import evaluation, lifecycle, planning, reference_data, sales
from shelfwise.sources.tables import RetailTables
from tests.tables import org_tree, small_tables


def test_replaced_batch_stays_replaced_when_its_date_moves(spark):
    old, new = dt.datetime(2026, 6, 9, 1), dt.datetime(2026, 6, 9, 5)
    row = {"run_date": dt.date(2026, 6, 9), "output_kind": "replenish", "send_org_id": 900, "receive_org_id": 5, "sku_id": 1, "product_id": 1, "color_code": "c", "qty": 3}
    t = small_tables(
        spark,
        org_units=org_tree([{"org_id": 5, "org_code": "S5", "first_bill_date": dt.date(2025, 1, 1)}]),
        model_outputs=[row | {"output_id": 1, "created_at": old, "send_date": dt.date(2026, 6, 10)}, row | {"output_id": 2, "created_at": new, "send_date": dt.date(2026, 7, 20)}],
    )
    assert evaluation.replenishment_vs_actual(t).count() == 0


def test_short_ranges_find_corrected_lines(spark, root):
    """Reading only a range's lines gives what the whole table gives for these dates."""
    lo, hi = dt.date(2026, 6, 24), dt.date(2026, 6, 24)
    t = RetailTables(spark, f"{root}/odd")
    columns = ["line_id", "sale_date", "qty", "line_amount"]
    short = sales.sales_between(t, lo, hi).select(*columns)
    whole = sales.clean_sales(t).where("sale_date = date'2026-06-24'").select(*columns)
    assert whole.count() > 0 and sorted(short.collect()) == sorted(whole.collect())
    assert "GreaterThanOrEqual(bill_date,20260624)" in short._jdf.queryExecution().toString()


def test_scorecard_covers_two_weeks_on_any_weekday(spark, root):
    t, wednesday = RetailTables(spark, f"{root}/sf0.01"), dt.date(2026, 6, 24)
    qty = {r.store_id: r.q for r in sales.clean_sales(t).where("sale_date > date'2026-06-10' and sale_date <= date'2026-06-24'").groupBy("store_id").agg({"qty": "sum"}).withColumnRenamed("sum(qty)", "q").collect()}
    rows = lifecycle.store_scorecard(t, Settings(as_of=wednesday)).collect()
    assert rows and all(r.qty_14d == qty.get(r.store_id, 0) for r in rows)


def test_prior_year_dates(spark, root):
    days = {r.day_date: r.prior_date for r in reference_data.prior_year_calendar(RetailTables(spark, f"{root}/odd")).collect()}
    expected = {(2026, 6, 28): (2025, 6, 29), (2025, 12, 30): (2024, 12, 31), (2026, 12, 28): (2025, 12, 31), (2027, 1, 2): (2026, 1, 1)}
    assert {d: days[dt.date(*d)] for d in expected} == {d: dt.date(*p) for d, p in expected.items()}


def test_promotions_keep_known_products_and_real_dates(spark):
    t = small_tables(
        spark,
        org_units=org_tree([{"org_id": 5, "org_code": "S5", "first_bill_date": dt.date(2025, 1, 1)}]),
        sku_master=[{"sku_id": 1, "product_id": 7, "brand": "Main line", "year_id": 2026}],
    )
    schema = "promo_id long, promo_code string, promo_name string, promo_type string, begin_date string, end_date string, all_stores string, status string, is_active string, product_list array<long>, store_list array<long>"
    rows = [(1, "a", "n", "gift", "20260228", "20260231", "N", "draft", "Y", [7, 8, 7], [5, 6]), (2, "b", "n", "gift", "", None, "Y", "draft", "Y", None, None)]
    out = reference_data.promotion_scope(t.with_table("promotions", spark.createDataFrame(rows, schema))).orderBy("promo_id").collect()
    assert [(r.begin_date, r.end_date, r.product_ids, r.store_ids) for r in out] == [(dt.date(2026, 2, 28), None, [7], [5]), (None, None, [], [])]


def test_rule_based_orders_need_a_target(spark, root):
    t = RetailTables(spark, f"{root}/sf0.01")
    orders = planning.rule_based_orders(t).collect()
    proposals = {r.proposal_id: r for r in t.read("delivery_proposals").where("proposal_date = date'2026-06-28'").collect()}
    targets = {(r.org_id, r.sku_id) for r in t.stock_snapshots.where("snapshot_kind = 'day_end' and snapshot_date = date'2026-06-28' and target_qty > 0 and trim(target_active) != ''").collect()}
    assert orders and {o.proposal_id for o in orders} <= {i for i, p in proposals.items() if (p.receive_org_id, p.sku_id) in targets}
    assert all(o.qty == proposals[o.proposal_id].qty and o.route_qty == sum(x.qty for x in orders if x.refno == o.refno) for o in orders)
