"""Upkeep jobs: what they return, and the tables that they write."""

import datetime
import os
import tempfile

import pytest

from conftest import assert_matches_sql, duck_rows, rows_of_df, scale_dir
from marketflow.operators.upkeep import AUDIT_STORE_SQL
from marketflow.operators import upkeep as operators
from marketflow.plans import upkeep
from marketflow.sources.tables import STORE_SCHEMAS


@pytest.fixture()
def out():
    return os.path.join(tempfile.mkdtemp(prefix="mf-upkeep-", dir="/tmp"), "new")


def table(spark, root, name):
    return rows_of_df(spark.read.parquet(f"{root}/{name}.parquet"))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_audit_matches_sql(spark, scale):
    assert_matches_sql(upkeep.audit_store(spark, scale_dir(scale)), scale_dir(scale), AUDIT_STORE_SQL)


def test_audit_sorts_no_rows_to_find_faults(spark):
    names = ("store_orders", "order_lines", "products", "product_categories", "categories", "escrows", "accounts")
    tables = [spark.createDataFrame([], STORE_SCHEMAS[name]) for name in names]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = operators.audit_store(*tables)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("ShuffledHashJoin") == 8 and "SortMergeJoin" not in plan


def test_merged_products_are_named_everywhere(spark, out):
    root = scale_dir("sf0.01")
    kept = {r.product_id: r.kept_id for r in upkeep.merge_duplicate_products(spark, root, out).collect()}
    products = duck_rows(root, "SELECT product_id, name, price FROM products")
    least = {}
    for id_, name, _ in sorted(products):
        least.setdefault(name.lower(), id_)
    assert kept == {id_: least[name.lower()] for id_, name, _ in products} and len(set(kept.values())) < len(kept)
    assert table(spark, out, "products") == [p for p in products if kept[p[0]] == p[0]]
    for name, place in (("order_lines", 2), ("product_categories", 1)):
        old = duck_rows(root, f"SELECT * FROM {name}")
        new = [(*r[:place], kept.get(r[place], r[place]), *r[place + 1 :]) for r in old]
        assert table(spark, out, name) == sorted(new, key=repr) != old


def test_merging_twice_changes_nothing(spark, out):
    upkeep.merge_duplicate_products(spark, scale_dir("sf0.001"), out)
    for name in ("categories", "store_orders", "escrows", "accounts"):
        spark.read.parquet(f"{scale_dir('sf0.001')}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    again = upkeep.merge_duplicate_products(spark, out, f"{out}/again")
    assert again.where("product_id != kept_id").isEmpty()
    for name in ("products", "order_lines", "product_categories"):
        assert table(spark, out, name) == table(spark, f"{out}/again", name)


def test_pseudonyms_join_and_hide(spark, out):
    root = scale_dir("sf0.001")
    orders = upkeep.anonymize_store(spark, root, "made-up secret", out).collect()
    emails = dict(duck_rows(root, "SELECT order_id, customer FROM store_orders"))
    pairs = {(emails[r.order_id], r.customer) for r in orders}
    assert len(orders) == len(emails) and len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
    accounts = spark.read.parquet(f"{out}/accounts.parquet")
    assert accounts.columns == ["user_id", "role", "customer"]
    by_id = dict(duck_rows(root, "SELECT user_id, email FROM accounts"))
    known = dict(pairs)
    shared = [r for r in accounts.collect() if by_id[r.user_id] in known]
    assert shared and all(known[by_id[r.user_id]] == r.customer for r in shared)
    assert not any("@" in str(v) or "made-up" in str(v) for r in [*orders, *accounts.collect()] for v in r)
    other = {r.customer for r in upkeep.anonymize_store(spark, root).collect()}
    assert not other & {b for _, b in pairs}


def test_pseudonym_is_a_keyed_hash(spark):
    import hashlib
    import hmac

    from marketflow.operators.upkeep import pseudonym
    from pyspark.sql import functions as F

    for secret in ("s", "x" * 100):
        found = spark.range(1).select(pseudonym(F.lit("é@example.org"), secret)).first()[0]
        assert found == hmac.new(secret.encode(), "é@example.org".encode(), hashlib.sha256).hexdigest()


def test_archive_takes_each_row_once(spark, out):
    root, day = scale_dir("sf0.01"), datetime.date(2025, 1, 1)
    months = rows_of_df(upkeep.archive_orders(spark, root, None, out))
    expected = """
    WITH o AS (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month FROM store_orders WHERE status = 'COMPLETE' AND created_at < DATE '2025-01-01'),
    l AS (SELECT o.month, l.line_id FROM o JOIN order_lines l ON l.order_id = o.order_id)
    SELECT month, COUNT(*), (SELECT COUNT(*) FROM l WHERE l.month = o.month), (SELECT COUNT(*) FROM escrows e JOIN o p ON p.order_id = e.order_id WHERE p.month = o.month),
           (SELECT COUNT(*) FROM l JOIN returns r ON r.line_id = l.line_id WHERE l.month = o.month), CAST(SUM(price) AS DECIMAL(38,2))
    FROM o GROUP BY month
    """
    assert months == duck_rows(root, expected) and len(months) == 12
    for name in ("store_orders", "order_lines", "escrows", "returns"):
        old = spark.read.parquet(f"{out}/archive/{name}.parquet").drop("month")
        new = spark.read.parquet(f"{out}/store/{name}.parquet")
        assert old.count() > 0 and rows_of_df(new.unionByName(old)) == duck_rows(root, f"SELECT * FROM {name}")
    again = upkeep.archive_orders(spark, f"{out}/store", day)
    assert again.isEmpty()
