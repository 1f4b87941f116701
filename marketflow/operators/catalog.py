"""Catalog import from uploaded CSV files.

Each upload row is one physical line of a headerless `categories,name,price`
file. Lines are split as CSV by a regular expression inside the JVM, checked
(field count, price, name already stored) and a file is accepted only when
none of its lines fails. Accepted lines become products with ids after the
stored maximum, unknown category names become categories (once per name,
ignoring case, in first-seen spelling) and every category piece becomes a
link. Ids are dense and follow upload order, numbered without a
single-partition window.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.ranking import number_rows
from marketflow.functions.text import csv_fields, parse_price, split_categories
from marketflow.session import materialize

UPLOAD_ORDER = ["uploaded_at", "file", "line_no"]


def parse_catalog_lines(uploads: DataFrame) -> DataFrame:
    """(file, line_no, uploaded_at, well_formed, categories, name, price_text)
    per distinct upload line; the last three are null unless the line has
    exactly three fields."""
    lines = uploads.dropDuplicates(["file", "line_no"])
    fields = csv_fields(F.col("line"))
    parsed = lines.select("file", "line_no", "uploaded_at", fields.alias("_f"))
    ok = F.size("_f") == F.lit(3)
    return parsed.select(
        "file",
        "line_no",
        "uploaded_at",
        ok.alias("well_formed"),
        F.when(ok, split_categories(F.col("_f")[0])).alias("categories"),
        F.when(ok, F.col("_f")[1]).alias("name"),
        F.when(ok, F.col("_f")[2]).alias("price_text"),
    )


def split_category_field(parsed: DataFrame) -> DataFrame:
    """One row per category piece of each well-formed line, with its position."""
    return parsed.where(F.col("well_formed")).select(
        "file", "line_no", "uploaded_at", F.posexplode("categories").alias("position", "piece")
    ).withColumn("position", F.col("position").cast("int"))


def parse_price_text(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("well_formed")).select(
        "file", "line_no", "price_text", parse_price(F.col("price_text")).alias("price")
    )


def stored_names(products: DataFrame) -> DataFrame:
    """(name_key, product_id): lower-cased stored names with their smallest id."""
    return products.groupBy(F.lower(F.col("name")).alias("name_key")).agg(F.min("product_id").alias("product_id"))


def existing_product_names(parsed: DataFrame, products: DataFrame) -> DataFrame:
    """Well-formed lines whose name equals a stored product name ignoring case."""
    keyed = parsed.where(F.col("well_formed")).withColumn("name_key", F.lower(F.col("name")))
    return keyed.join(stored_names(products), "name_key").select("file", "line_no", "name", "product_id")


def validate_catalog_lines(parsed: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with its first broken rule (null when valid), plus the
    parsed fields the import needs."""
    taken = stored_names(products).select("name_key", F.lit(True).alias("_taken"))
    keyed = parsed.withColumn("name_key", F.lower(F.col("name"))).join(taken, "name_key", "left")
    price = parse_price(F.col("price_text"))
    error = (
        F.when(~F.col("well_formed"), F.format_string("Incorrect number of values on line %d.", F.col("line_no")))
        .when(price.isNull(), F.format_string("Incorrect price on line %d.", F.col("line_no")))
        .when(F.col("_taken").isNotNull(), F.format_string("Product %s already exists.", F.col("name")))
    )
    return keyed.select(
        "file", "line_no", "uploaded_at", "categories", "name", price.alias("price"), error.alias("error")
    )


def upload_first_errors(checked: DataFrame) -> DataFrame:
    """Per failing file, the earliest failing line and its message."""
    first = (
        checked.where(F.col("error").isNotNull())
        .groupBy("file")
        .agg(F.min(F.struct("line_no", "error")).alias("_first"))
    )
    return first.select("file", F.col("_first.line_no").alias("line_no"), F.col("_first.error").alias("error"))


def accepted_lines(checked: DataFrame) -> DataFrame:
    """Lines of files with no failing line."""
    failed = checked.where(F.col("error").isNotNull()).select("file").distinct()
    return checked.join(failed, "file", "left_anti")


def stored_categories(categories: DataFrame) -> DataFrame:
    """(name_key, category_id): lower-cased stored names with their smallest id."""
    return categories.groupBy(F.lower(F.col("name")).alias("name_key")).agg(F.min("category_id").alias("category_id"))


def accepted_pieces(accepted: DataFrame, categories: DataFrame) -> DataFrame:
    """Category pieces of accepted lines, each resolved to the stored category
    it names (ignoring case) or null when new."""
    pieces = accepted.select(
        "file", "line_no", "uploaded_at", F.posexplode("categories").alias("position", "category")
    ).withColumn("position", F.col("position").cast("int"))
    return pieces.withColumn("name_key", F.lower(F.col("category"))).join(
        stored_categories(categories), "name_key", "left"
    )


def new_categories(pieces: DataFrame) -> DataFrame:
    """Unknown category names, once per name ignoring case, in the spelling and
    place of their first occurrence in upload order."""
    first = (
        pieces.where(F.col("category_id").isNull())
        .groupBy("name_key")
        .agg(F.min(F.struct("uploaded_at", "file", "line_no", "position", "category")).alias("_first"))
    )
    return first.select(
        F.col("_first.category").alias("name"),
        F.col("_first.file").alias("first_file"),
        F.col("_first.line_no").alias("first_line_no"),
        F.col("_first.uploaded_at").alias("first_uploaded_at"),
        F.col("_first.position").alias("first_position"),
        "name_key",
    )


def assign_product_ids(accepted: DataFrame, max_product_id: int) -> DataFrame:
    """Accepted lines numbered after the stored maximum in upload order."""
    order = [F.col(c).asc() for c in UPLOAD_ORDER]
    return number_rows(
        accepted.select("file", "line_no", "uploaded_at", "name", "price"),
        order,
        "product_id",
        max_product_id + 1,
    ).select("file", "line_no", "product_id", "name", "price")


def taken_by_earlier_files(checked: DataFrame) -> DataFrame:
    """Line errors as if files were imported one at a time in upload order:
    a name also counts as taken when an earlier accepted file added it.

    A file is accepted when it has no error of its own and none of its names
    (ignoring case) appears in an earlier accepted file. This is decided in
    rounds: per name, the earliest accepted and the earliest undecided
    candidate file are found by grouped minimums (never by pairing files
    that share a name); a candidate with an earlier accepted file on one of
    its names is rejected, and one with no earlier undecided candidate on
    any of its names is accepted. The earliest undecided file is always
    decided, so the rounds end; in practice one or two suffice.
    """
    # Written, so that the rounds don't parse every line again.
    checked = materialize(checked)
    fkey = F.struct("uploaded_at", "file")
    lines = checked.withColumn("fkey", fkey).withColumn("name_key", F.lower(F.col("name")))
    bad_files = lines.where(F.col("error").isNotNull()).select("file").distinct()
    candidates = lines.join(bad_files, "file", "left_anti")
    names = candidates.select("file", "fkey", "name_key").distinct()
    state = candidates.select("file", "fkey").distinct().withColumn("state", F.lit(0))
    while True:
        state = materialize(state)
        if state.where(F.col("state") == F.lit(0)).limit(1).count() == 0:
            break
        tagged = names.join(state.select("file", "state"), "file")
        per_name = tagged.groupBy("name_key").agg(
            F.min(F.when(F.col("state") == F.lit(1), F.col("fkey"))).alias("first_accepted"),
            F.min(F.when(F.col("state") == F.lit(0), F.col("fkey"))).alias("first_open"),
        )
        verdict = (
            names.join(per_name, "name_key")
            .groupBy("file")
            .agg(
                F.max(F.coalesce(F.col("first_accepted") < F.col("fkey"), F.lit(False))).alias("blocked_by_accepted"),
                F.max(F.coalesce(F.col("first_open") < F.col("fkey"), F.lit(False))).alias("waits"),
            )
        )
        state = state.join(verdict, "file", "left").select(
            "file",
            "fkey",
            F.when(F.col("state") != F.lit(0), F.col("state"))
            .when(F.coalesce(F.col("blocked_by_accepted"), F.lit(False)), F.lit(2))
            .when(~F.coalesce(F.col("waits"), F.lit(False)), F.lit(1))
            .otherwise(F.lit(0))
            .alias("state"),
        )
    accepted_names = (
        names.join(state.where(F.col("state") == F.lit(1)).select("file"), "file")
        .groupBy("name_key")
        .agg(F.min("fkey").alias("first_accepted"))
    )
    judged = lines.join(accepted_names, "name_key", "left")
    taken_earlier = F.coalesce(F.col("first_accepted") < F.col("fkey"), F.lit(False))
    error = F.coalesce(
        F.col("error"),
        F.when(taken_earlier, F.format_string("Product %s already exists.", F.col("name"))),
    )
    return judged.withColumn("error", error).select(*checked.columns)


def import_catalog(
    uploads: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    max_ids: dict[str, int],
    one_file_at_a_time: bool = False,
) -> dict[str, DataFrame]:
    """Validate every file as a whole and build the rows an import appends.

    `max_ids` holds the stored maxima of product_id, category_id and link_id.
    Files are checked against the stored products only, unless
    `one_file_at_a_time`, when names added by earlier accepted files are
    taken too. Returns 'files' (file, error, new_products, new_links) and the
    rows to append: 'products', 'categories' and 'links'.
    """
    checked = validate_catalog_lines(parse_catalog_lines(uploads), products)
    if one_file_at_a_time:
        checked = taken_by_earlier_files(checked)
    # The checked lines feed the report and all three appended tables; keep
    # them (memory, spilling to disk) instead of re-parsing every upload line
    # per branch. The caller releases them with result["checked"].unpersist().
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    accepted = accepted_lines(checked)
    pieces = accepted_pieces(accepted, categories)
    new_products = assign_product_ids(accepted, max_ids["product_id"])
    fresh = new_categories(pieces)
    new_cats = number_rows(
        fresh,
        [F.col(c).asc() for c in ("first_uploaded_at", "first_file", "first_line_no", "first_position")],
        "category_id",
        max_ids["category_id"] + 1,
    )
    resolved = pieces.join(new_cats.select("name_key", F.col("category_id").alias("_new_id")), "name_key", "left")
    resolved = resolved.withColumn("category_id", F.coalesce(F.col("category_id"), F.col("_new_id")))
    links = number_rows(
        resolved.join(new_products.select("file", "line_no", "product_id"), ["file", "line_no"]),
        [F.col(c).asc() for c in ("uploaded_at", "file", "line_no", "position")],
        "link_id",
        max_ids["link_id"] + 1,
    ).select("link_id", "product_id", "category_id")

    per_file_lines = accepted.groupBy("file").agg(
        F.count(F.lit(1)).cast("bigint").alias("new_products"),
        F.sum(F.size("categories")).cast("bigint").alias("new_links"),
    )
    errors = upload_first_errors(checked).select("file", "error")
    files = checked.select("file").distinct()
    report = (
        files.join(errors, "file", "left")
        .join(per_file_lines, "file", "left")
        .select(
            "file",
            "error",
            F.coalesce(F.col("new_products"), F.lit(0).cast("bigint")).alias("new_products"),
            F.coalesce(F.col("new_links"), F.lit(0).cast("bigint")).alias("new_links"),
        )
    )
    return {
        "files": report,
        "product_lines": new_products,
        "products": new_products.select("product_id", "name", "price"),
        "categories": new_cats.select("category_id", "name"),
        "links": links,
        "pieces": resolved,
        "checked": checked,
    }


def stored_maxima(products: DataFrame, categories: DataFrame, product_categories: DataFrame) -> dict[str, int]:
    """Largest stored ids (0 for an empty table), one small aggregate each."""
    return {
        "product_id": products.agg(F.max("product_id")).first()[0] or 0,
        "category_id": categories.agg(F.max("category_id")).first()[0] or 0,
        "link_id": product_categories.agg(F.max("link_id")).first()[0] or 0,
    }
