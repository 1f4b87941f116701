"""How customers shop: each job against SQL or a plain statement of its rule."""

import datetime
import re
from collections import Counter
from decimal import Decimal as D

import numpy as np
import pytest

from conftest import assert_matches_sql, duck_rows, rows, rows_of_df, scale_dir
from marketflow.operators import baskets, sales, terms, visits
from marketflow.operators.segments import best_means, customer_segments
from marketflow.plans import analysis
from marketflow.sources.views import UNSOLD_PRODUCTS_SQL

CASES = [
    (analysis.bought_together, baskets.BOUGHT_TOGETHER_SQL),
    (analysis.customer_sessions, visits.CUSTOMER_SESSIONS_SQL),
    (analysis.sales_calendar, sales.SALES_CALENDAR_SQL),
    (analysis.product_return_rates, sales.PRODUCT_RETURN_RATES_SQL),
    (analysis.product_classes, sales.PRODUCT_CLASSES_SQL),
    (analysis.unusual_quantities, sales.UNUSUAL_QUANTITIES_SQL),
    (analysis.store_sql, UNSOLD_PRODUCTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    assert_matches_sql(job(spark, scale_dir(scale)), scale_dir(scale), sql)


def test_best_seller_keeps_ten_partners_before_its_rows_meet(spark):
    plan = analysis.bought_together(spark, scale_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    limits = re.findall(r"WindowGroupLimit .*\b10, (Partial|Final)", plan)
    assert sorted(set(limits)) == ["Final", "Partial"]


def test_partners_are_counted_from_parts_of_baskets(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PIECE", 2)
    monkeypatch.setattr(baskets, "ORDERS_A_PART", 3)
    found = analysis.bought_together(spark, scale_dir("sf0.001"))
    assert_matches_sql(found, scale_dir("sf0.001"), baskets.BOUGHT_TOGETHER_SQL)
    assert not re.search(r"hashpartitioning\(product_id#\d+L?, other_id#", found._jdf.queryExecution().executedPlan().toString())


def test_visit_ends_after_an_hour_of_silence(spark):
    at = lambda text: datetime.datetime.fromisoformat(f"2024-01-01T{text}")
    times = ["10:00:00", "10:59:59.999999", "11:59:59.999998", "12:59:59.999998", "13:30:00", "13:00:00"]
    log = rows(spark, "seq long, ts timestamp_ntz, kind string, actor string", [(i, at(t), "search", "a") for i, t in enumerate(times)] * 2)
    found = sorted((r.started_at, r.ended_at, r.requests) for r in visits.customer_sessions(log).collect())
    assert found == [(at(times[0]), at(times[2]), 3), (at(times[3]), at(times[4]), 3)]


def pattern(term):
    """A search term as a regular expression, letter by letter."""
    out, letters = "", iter(term.lower())
    for c in letters:
        out += {"%": ".*", "_": "."}.get(c) or re.escape(next(letters, c) if c == "\\" else c)
    return re.compile(out, re.DOTALL)


TERMS = ["", "%", "_", "__", "a", "La", "lamp", "LAMP", "l%p", "l_mp", "100\\%", "100%", "a\\", "\\a", "x%%y", "é", "e", "no such", "p b", "\\\\", "b%\\_", "mp\nx", "%%lam%"]
NAMES = ["Lamp", "lamp big", "LAMP BIG", "", "a", "ab", "100% cotton", "100 x", "É clair", "e", "a\\b", "b_c", "b-_", "lump", "mp\nx", "x--y", "xy", "lam"]


def test_terms_find_what_each_would_alone(spark):
    names = rows(spark, "id long, name string", list(enumerate(NAMES)))
    found = terms.match_terms(rows(spark, "term string", [(t,) for t in TERMS]), names).collect()
    assert sorted((r.term, r.id) for r in found) == sorted((t, i) for t in TERMS for i, n in enumerate(NAMES) if pattern(t).search(n.lower()))


def test_search_report_counts_products_and_categories(spark):
    root = scale_dir("sf0.001")
    found = rows_of_df(analysis.search_report(spark, root))
    products, categories, links = (duck_rows(root, f"SELECT {c} FROM {t}") for c, t in (("product_id, name", "products"), ("category_id, name", "categories"), ("product_id, category_id", "product_categories")))
    asked = Counter(terms.asked_searches(spark.read.parquet(f"{root}/request_log.parquet")).select("name_term", "category_term", "searches").rdd.flatMap(lambda r: [(r[0], r[1])] * r[2]).collect())
    expected = []
    for (name, category), searches in asked.items():
        p = {i for i, n in products if pattern(name).search(n.lower())}
        c = {i for i, n in categories if pattern(category).search(n.lower())}
        both = [(a, b) for a, b in links if a in p and b in c]
        expected.append((name, category, searches, len({a for a, _ in both} if category else p), len({b for _, b in both})))
    assert found == sorted(expected, key=repr) and len(found) > 50


def test_segments_are_close_to_the_best_of_many_starts(spark):
    found = customer_segments(spark.read.parquet(scale_dir("sf0.01") + "/store_orders.parquet")).toPandas()
    points = np.log1p(found[["orders", "spent", "idle_days"]].to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segment = found.segment.to_numpy()
    means = np.array([points[segment == s].mean(axis=0) for s in range(1, 6)])
    distances = ((points[:, None] - means) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 != segment).mean() <= 0.01
    best = best_means(points, np.ones(len(points)), 5, starts=200, seed=9)
    least = ((points[:, None] - best) ** 2).sum(axis=2).min(axis=1).sum()
    assert distances[np.arange(len(points)), segment - 1].sum() <= 1.02 * least
    spent = found.astype({"spent": float}).groupby("segment").spent.mean().tolist()
    assert spent == sorted(spent, reverse=True)


@pytest.mark.parametrize("count", [0, 1, 3, 5])
def test_segments_of_few_customers(spark, count):
    day = datetime.datetime(2024, 1, 1)
    orders = [(i, D(10**i), day + datetime.timedelta(days=30 * i), f"c{i}") for i in range(count)]
    found = customer_segments(rows(spark, "order_id long, price decimal(18,2), created_at timestamp_ntz, customer string", orders)).collect()
    assert sorted(r.segment for r in found) == list(range(1, count + 1))


def test_couriers_without_a_name_are_one(spark):
    table = rows(spark, "courier string, hours double", [(None, 1.0), (None, 4.0), ("", 2.0), ("=", 3.0), ("x", -1.0)])
    found = {r.courier: (r.deliveries, r.median_hours) for r in sales.courier_delivery_summary(table).collect()}
    assert found == {None: (2, 2.5), "": (1, 2.0), "=": (1, 3.0), "x": (1, -1.0)}
