import pytest

import model
from conftest import scale_dir
from marketflow.plans import orders

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_parse_and_price_items(spark, scale):
    root = scale_dir(scale)
    checks = model.order_checks(root)
    got = {(r.seq, r.item_no): tuple(r)[2:] for r in orders.parse_order_requests(spark, root).collect()}
    want = {}
    for seq, (_, items, _, _, _) in checks.items():
        for it in items or []:
            want[(seq, it["item_no"])] = (it["id_present"], it["quantity_present"], it["product_id"], it["quantity"])
    assert got == want
    prices = {p["product_id"]: p["price"] for p in model.load(root, "products")}
    got = {(r.seq, r.item_no): (r.unit_price, r.amount) for r in orders.price_order_items(spark, root).collect()}
    want = {k: (prices.get(v[2]), prices[v[2]] * v[3] if v[2] in prices else None)
            for k, v in want.items() if v[2] is not None and v[3] is not None}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_validate_and_total(spark, scale):
    root = scale_dir(scale)
    checks = model.order_checks(root)
    got = {r.seq: r.error for r in orders.validate_order_requests(spark, root).collect()}
    assert got == {k: v[2] for k, v in checks.items()}
    got = {r.seq: (r.items, r.price) for r in orders.order_request_totals(spark, root).collect()}
    want = {k: (len(v[1]), v[4]) for k, v in checks.items() if v[1] and v[3] is None}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_open_escrows_and_addresses(spark, scale):
    root = scale_dir(scale)
    checks = model.order_checks(root)
    owner = {e["owner_address"] for e in model.load(root, "escrows")}
    got = {r.seq: (r.customer_address, r.owner_address, r.courier_address, r.amount, r.paid)
           for r in orders.open_escrows(spark, root).collect()}
    want = {k: (model.body(v[0])["address"], min(owner), None, int(v[4] // 1), False)
            for k, v in checks.items() if v[2] is None}
    assert got == want
    got = {r.seq: (r.address, r.valid) for r in orders.address_validity(spark, root).collect()}
    want = {}
    for r in model.distinct_log(root, {"order", "pick_up_order"}):
        a = model.body(r).get("address")
        if isinstance(a, str):
            want[r["seq"]] = (a, model.valid_address(a))
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_place_orders(spark, scale):
    root = scale_dir(scale)
    got = {r.seq: (r.order_id, r.price, r.error) for r in orders.place_orders(spark, root).collect()}
    assert got == model.place_orders(root)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", [
    (orders.address_validity, "ADDRESS_VALIDITY_SQL"),
    (orders.parse_order_requests, "PARSE_ORDER_REQUESTS_SQL"),
    (orders.price_order_items, "PRICE_ORDER_ITEMS_SQL"),
    (orders.order_request_totals, "ORDER_REQUEST_TOTALS_SQL"),
], ids=["address", "parse", "price", "totals"])
def test_order_requests_match_sql(spark, scale, job, sql):
    from conftest import assert_matches_sql
    from marketflow.operators import order_intake

    root = scale_dir(scale)
    assert_matches_sql(job(spark, root), root, getattr(order_intake, sql))
