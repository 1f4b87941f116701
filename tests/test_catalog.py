import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

import model
from conftest import scale_dir
from marketflow.functions.text import csv_fields, parse_price
from marketflow.plans import catalog

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_parse_lines_like_python_csv(spark, scale):
    root = scale_dir(scale)
    got = {(r.file, r.line_no): (r.well_formed, r.categories, r.name, r.price_text)
           for r in catalog.parse_catalog_lines(spark, root).collect()}
    want = {}
    for (file, n), (r, f, _) in model.check_lines(root).items():
        ok = len(f) == 3
        want[(file, n)] = (ok, f[0].split("|") if ok else None, f[1] if ok else None, f[2] if ok else None)
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_validation_and_first_errors(spark, scale):
    root = scale_dir(scale)
    checked = model.check_lines(root)
    got = {(r.file, r.line_no): r.error for r in catalog.validate_catalog_lines(spark, root).collect()}
    assert got == {k: v[2] for k, v in checked.items()}
    got = {r.file: (r.line_no, r.error) for r in catalog.upload_first_errors(spark, root).collect()}
    want = {}
    for (file, n), (_, _, err) in sorted(checked.items(), key=lambda kv: kv[0][1]):
        if err is not None and file not in want:
            want[file] = (n, err)
    assert got == want
    got = {(r.file, r.line_no): r.price for r in catalog.parse_price_text(spark, root).collect()}
    assert got == {k: model.price_of(v[1][2]) for k, v in checked.items() if len(v[1]) == 3}


@pytest.mark.parametrize("scale", SCALES)
def test_import_catalog(spark, scale):
    root = scale_dir(scale)
    got = {r.file: (r.error, r.new_products, r.new_links) for r in catalog.import_catalog(spark, root).collect()}
    assert got == model.import_catalog(root)


@pytest.mark.parametrize("scale", SCALES)
def test_ids_categories_and_links(spark, scale):
    root = scale_dir(scale)
    checked = model.check_lines(root)
    failed = {k[0] for k, v in checked.items() if v[2] is not None}
    accepted = [(r, f) for r, f, e in (checked[k] for k in checked) if r["file"] not in failed]
    accepted.sort(key=lambda x: (x[0]["uploaded_at"], x[0]["file"], x[0]["line_no"]))
    start = max(p["product_id"] for p in model.load(root, "products"))
    want = {(r["file"], r["line_no"]): (start + i + 1, f[1], model.price_of(f[2])) for i, (r, f) in enumerate(accepted)}
    got = {(r.file, r.line_no): (r.product_id, r.name, r.price) for r in catalog.assign_product_ids(spark, root).collect()}
    assert got == want
    stored = {}
    for c in sorted(model.load(root, "categories"), key=lambda c: c["category_id"]):
        stored.setdefault(c["name"].lower(), c["category_id"])
    links, fresh = {}, {}
    for r, f in accepted:
        for pos, piece in enumerate(f[0].split("|")):
            links[(r["file"], r["line_no"], pos)] = (piece, stored.get(piece.lower()))
            if piece.lower() not in stored and piece.lower() not in fresh:
                fresh[piece.lower()] = (piece, r["file"], r["line_no"])
    got = {(r.file, r.line_no, r.position): (r.category, r.category_id) for r in catalog.link_categories(spark, root).collect()}
    assert got == links
    got = {r.name.lower(): (r.name, r.first_file, r.first_line_no) for r in catalog.new_categories(spark, root).collect()}
    assert got == fresh
    got = {(r.file, r.line_no): (r.name, r.product_id) for r in catalog.existing_product_names(spark, root).collect()}
    first = {}
    for p in sorted(model.load(root, "products"), key=lambda p: p["product_id"]):
        first.setdefault(p["name"].lower(), p["product_id"])
    assert got == {k: (v[1][1], first[v[1][1].lower()]) for k, v in checked.items()
                   if len(v[1]) == 3 and v[1][1].lower() in first}


# CSV-looking lines built from the characters that matter to the splitter.
line_text = st.text(alphabet=st.sampled_from(['a', 'b', ',', '"', ' ', '|', 'é']), max_size=14)


@settings(max_examples=200, deadline=None)
@given(st.lists(line_text, min_size=1, max_size=20))
def test_csv_split_matches_python_csv(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i INT, line STRING")
    got = {r.i: r.f for r in df.select("i", csv_fields(F.col("line")).alias("f")).collect()}
    assert got == {i: model.csv_fields(s) for i, s in enumerate(lines)}


def test_price_rules(spark):
    cases = [" 1.005", "1.2e+01", "0.001", "-1.2", "x", "nan", "inf", "1_0", "", "0", " 12 ", "+3", ".5", "5.",
             "1e400", "0.005", "1E2"]
    df = spark.createDataFrame([(c,) for c in cases], "t STRING")
    got = {r.t: r.p for r in df.select("t", parse_price(F.col("t")).alias("p")).collect()}
    assert got == {c: model.price_of(c) for c in cases}


def test_one_file_at_a_time_rejects_names_of_earlier_files(spark):
    import datetime
    from marketflow.operators import catalog as ops

    t = datetime.datetime(2025, 1, 1)
    # Made-up uploads: b.csv repeats a name added by a.csv; c.csv would repeat
    # one of b.csv, which is rejected, so c.csv is accepted; d.csv is bad itself.
    uploads = spark.createDataFrame([
        ("a.csv", 0, "Tools,Hammer,1.00", t),
        ("b.csv", 0, "Tools,Saw,2.00", t + datetime.timedelta(1)),
        ("b.csv", 1, "Tools,HAMMER,2.00", t + datetime.timedelta(1)),
        ("c.csv", 0, "Tools,saw,3.00", t + datetime.timedelta(2)),
        ("d.csv", 0, "Tools,Drill", t + datetime.timedelta(3)),
    ], "file STRING, line_no BIGINT, line STRING, uploaded_at TIMESTAMP_NTZ")
    products = spark.createDataFrame([(1, "Nail", None)], "product_id BIGINT, name STRING, price DECIMAL(18,2)")
    categories = spark.createDataFrame([(1, "tools")], "category_id BIGINT, name STRING")
    maxima = {"product_id": 1, "category_id": 1, "link_id": 0}
    r = ops.import_catalog(uploads, products, categories, maxima, one_file_at_a_time=True)
    got = {x.file: (x.error, x.new_products) for x in r["files"].collect()}
    assert got == {"a.csv": (None, 1), "b.csv": ("Product HAMMER already exists.", 0),
                   "c.csv": (None, 1), "d.csv": ("Incorrect number of values on line 0.", 0)}
    assert sorted((x.product_id, x.name) for x in r["products"].collect()) == [(2, "Hammer"), (3, "saw")]
    assert r["categories"].count() == 0
