"""The tables that store jobs write, compared with the stored ones and the request log."""

import os
import tempfile
from collections import Counter
from math import floor

import pytest

import model
from conftest import scale_dir
from marketflow.plans import catalog, orders


@pytest.fixture
def written(spark):
    """Reads a table that a job wrote in this test."""
    out = tempfile.mkdtemp(prefix="mf-written-", dir="/tmp")
    before = spark.conf.get("marketflow.output.dir", None)
    spark.conf.set("marketflow.output.dir", out)

    def read(job, table=""):
        (run,) = os.listdir(f"{out}/{job}")
        return [r.asDict() for r in spark.read.parquet(f"{out}/{job}/{run}/{table}").collect()]

    yield read
    spark.conf.unset("marketflow.output.dir") if before is None else spark.conf.set("marketflow.output.dir", before)


def added(rows, stored, key):
    known = {r[key] for r in stored}
    assert len(rows) - len(stored) == len({r[key] for r in rows} - known)
    return [r for r in rows if r[key] not in known]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_placed_orders(spark, written, scale):
    root = scale_dir(scale)
    orders.place_orders(spark, root)
    checks = model.order_checks(root)
    placed = {order: (*checks[seq][:2], price) for seq, (order, price, error) in model.place_orders(root).items() if error is None}
    assert placed

    new = added(written("place_orders", "store_orders"), model.load(root, "store_orders"), "order_id")
    got = {r["order_id"]: (r["price"], r["status"], r["created_at"], r["customer"]) for r in new}
    assert got == {o: (price, "CREATED", r["ts"], r["actor"]) for o, (r, _, price) in placed.items()}

    new = added(written("place_orders", "order_lines"), model.load(root, "order_lines"), "line_id")
    items = Counter((o, i["product_id"], i["quantity"]) for o, (_, items, _) in placed.items() for i in items)
    assert Counter((r["order_id"], r["product_id"], r["quantity"]) for r in new) == items

    stored = model.load(root, "escrows")
    owner = min(e["owner_address"] for e in stored if e["owner_address"])
    new = added(written("place_orders", "escrows"), stored, "order_id")
    got = {r["order_id"]: (r["customer_address"], r["owner_address"], r["courier_address"], r["amount"], r["paid"]) for r in new}
    assert got == {o: (model.body(r)["address"], owner, None, floor(price), False) for o, (r, _, price) in placed.items()}


def test_imported_catalog(spark, written):
    root = scale_dir("sf0.001")
    catalog.import_catalog(spark, root)
    files = model.import_catalog(root)
    lines = [fields for (file, _), (_, fields, _) in model.check_lines(root).items() if files[file][0] is None]
    new = added(written("import_catalog", "products"), model.load(root, "products"), "product_id")
    assert lines and Counter((r["name"], r["price"]) for r in new) == Counter((f[1], model.price_of(f[2])) for f in lines)
    names = {c["category_id"]: c["name"].lower() for c in written("import_catalog", "categories")}
    products = {r["product_id"]: r["name"] for r in new}
    links = added(written("import_catalog", "product_categories"), model.load(root, "product_categories"), "link_id")
    got = Counter((products[r["product_id"]], names[r["category_id"]]) for r in links)
    assert got == Counter((f[1], piece.lower()) for f in lines for piece in f[0].split("|"))
