"""The whole request log in arrival order, each request seeing the state left
by earlier ones.

The kinds interact through four kinds of state, each resolved without a
sequential loop:

* Accounts, per email. Registrations and deletions form a small automaton:
  with k stored accounts for an email, the first k deletions each remove one
  (registrations meanwhile find the email taken); after that the email is
  free or held by one account, and the state before any request is simply
  whether the last registration or deletion before it was a registration.
  Counts and "last seq" values before each request are skew-safe keyed
  running sums and maxima, read at a probe row placed just before each
  request. Logins check the accounts alive at their time the same way.
* The catalog. Each update request imports the file it names as its own
  upload, stamped with the request's position, one file at a time; products
  exist for requests after the one that added them.
* Orders. Order requests are priced against products that exist at their
  time and create orders that exist for later commands.
* The lifecycle. Payments, pick-ups and deliveries replay in closed form
  against stored and newly created orders.

Requests of a kind that needs a token are refused first when the token is
missing, of the wrong role or expired; a refused request changes nothing.

Each kind's requests are read from the log, freed of copies and parsed once,
into a written table of typed fields that all later steps share; so are the
states that several steps look up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.json import field_missing, json_string
from marketflow.functions.ranking import keyed_running_sums, number_rows
from marketflow.functions.text import is_valid_email
from marketflow.operators import catalog, lifecycle, order_intake
from marketflow.operators.accounts import (
    MISSING_AUTH,
    REGISTRATION_KINDS,
    registration_checks,
    registrations,
    required_role,
    token_error,
    token_fresh,
)
from marketflow.session import materialize
from marketflow.sources.requests import distinct_requests, with_body
from marketflow.sources.tables import Store

BEFORE_ALL = lifecycle.BEFORE_ALL


def _no_ref() -> Column:
    return F.lit(None).cast("bigint").alias("ref")


def _account_state(events: DataFrame, probes: DataFrame, stored: DataFrame) -> DataFrame:
    """Per probe (email, seq): deletions before it, seqs of the last
    registration and deletion before it, stored count k, and the derived
    state: `phase2` (the stored accounts are all deleted) and `held` (the
    email is held by a registered account)."""
    value_rows = events.select(
        "email",
        "seq",
        F.lit(1).alias("sub"),
        F.when(F.col("etype") == F.lit("del"), 1).otherwise(0).cast("bigint").alias("d"),
        F.when(F.col("etype") == F.lit("reg"), F.col("seq")).alias("r"),
        F.when(F.col("etype") == F.lit("del"), F.col("seq")).alias("x"),
    )
    probe_rows = probes.select(
        "email",
        "seq",
        F.lit(0).alias("sub"),
        F.lit(0).cast("bigint").alias("d"),
        F.lit(None).cast("bigint").alias("r"),
        F.lit(None).cast("bigint").alias("x"),
    )
    run = keyed_running_sums(
        value_rows.unionByName(probe_rows),
        "email",
        [F.col("seq").asc(), F.col("sub").asc()],
        {"d_before": F.col("d"), "last_reg": F.col("r"), "last_del": F.col("x")},
        {"last_reg": "max", "last_del": "max"},
    ).where(F.col("sub") == F.lit(0))
    k = stored.groupBy("email").agg(F.count(F.lit(1)).alias("k"))
    with_k = run.join(k, "email", "left").withColumn("k", F.coalesce(F.col("k"), F.lit(0)))
    phase2 = F.col("d_before") >= F.col("k")
    held = phase2 & (
        F.coalesce(F.col("last_reg"), F.lit(BEFORE_ALL)) > F.coalesce(F.col("last_del"), F.lit(BEFORE_ALL))
    )
    return with_k.select("email", "seq", "d_before", "k", phase2.alias("phase2"), held.alias("held"))


def _last_accepted_reg(accepted_regs: DataFrame, probes: DataFrame) -> DataFrame:
    """Per probe (email, seq): the seq of the latest accepted registration
    before it."""
    rows = accepted_regs.select("email", "seq", F.lit(1).alias("sub"), F.col("seq").alias("r")).unionByName(
        probes.select("email", "seq", F.lit(0).alias("sub"), F.lit(None).cast("bigint").alias("r"))
    )
    return (
        keyed_running_sums(rows, "email", [F.col("seq").asc(), F.col("sub").asc()], {"lar": F.col("r")}, {"lar": "max"})
        .where(F.col("sub") == F.lit(0))
        .select("email", "seq", "lar")
    )


def replay_accounts(log: DataFrame, accounts: DataFrame) -> dict[str, DataFrame]:
    """Registrations, deletions and logins interleaved in seq order."""
    regs = materialize(registration_checks(registrations(log)))
    dels = distinct_requests(log, ["delete"]).select(
        "seq",
        F.col("actor").alias("email"),
        (
            F.col("actor").isNotNull()
            & F.col("role").isNotNull()
            & F.col("issued_at").isNotNull()
            & F.coalesce(token_fresh(F.col("ts"), F.col("issued_at")), F.lit(False))
        ).alias("authorized"),
    )
    dels = materialize(dels)
    v = F.col("v")
    logins = with_body(distinct_requests(log, ["login"])).select(
        "seq",
        "ts",
        json_string(v, "email").alias("email"),
        json_string(v, "credential").alias("credential"),
        F.when(field_missing(v, "email"), F.lit("Field email is missing."))
        .when(field_missing(v, "credential"), F.lit("Field password is missing."))
        .when(~is_valid_email(json_string(v, "email")), F.lit("Invalid email."))
        .alias("pre_error"),
    )
    logins = materialize(logins)
    stored = accounts.where(F.col("email").isNotNull())
    events = regs.where(F.col("pre_error").isNull()).select("email", "seq", F.lit("reg").alias("etype")).unionByName(
        dels.where(F.col("authorized")).select("email", "seq", F.lit("del").alias("etype"))
    )
    probes = events.select("email", "seq").unionByName(
        logins.where(F.col("pre_error").isNull()).select("email", "seq")
    )
    state = materialize(_account_state(events, probes, stored))

    reg_state = regs.join(state, ["email", "seq"], "left")
    reg_ok = F.coalesce(F.col("pre_error").isNull() & F.col("phase2") & ~F.col("held"), F.lit(False))
    max_user = accounts.agg(F.max("user_id")).first()[0] or 0
    accepted_regs = reg_state.where(reg_ok).select("seq", "kind", "email", "forename", "surname", "credential")
    accepted = number_rows(accepted_regs, [F.col("seq").asc()], "user_id", max_user + 1).withColumn(
        "role", F.when(F.col("kind") == F.lit("register_courier"), F.lit("courier")).otherwise(F.lit("customer"))
    )
    refused = F.coalesce(F.col("pre_error"), F.lit("Email already exists."))
    reg_out = reg_state.where(~reg_ok).select("seq", "kind", refused.alias("error"), _no_ref()).unionByName(
        accepted.select("seq", "kind", F.lit(None).cast("string").alias("error"), F.col("user_id").alias("ref"))
    )

    lar = materialize(_last_accepted_reg(accepted, probes))
    # Only stored accounts whose email a deletion or login names need numbering.
    named = probes.select("email").distinct()
    ranked = keyed_running_sums(
        stored.join(named, "email", "left_semi"), "email", [F.col("user_id").asc()], {"rank": F.lit(1)}
    )
    del_state = dels.join(state, ["email", "seq"], "left").join(lar, ["email", "seq"], "left")
    del_ok = F.col("authorized") & (~F.col("phase2") | F.col("held"))
    from_stored = del_state.where(del_ok & ~F.col("phase2")).withColumn("rank", F.col("d_before") + 1).join(
        ranked.select("email", "rank", F.col("user_id").alias("removed")), ["email", "rank"]
    )
    from_new = del_state.where(del_ok & F.col("phase2")).join(
        accepted.select(F.col("seq").alias("lar"), F.col("user_id").alias("removed")), "lar"
    )
    removed = materialize(from_stored.select("seq", "removed").unionByName(from_new.select("seq", "removed")))
    del_out = dels.join(removed, "seq", "left").select(
        "seq",
        F.lit("delete").alias("kind"),
        F.when(~F.col("authorized"), F.lit(MISSING_AUTH))
        .when(F.col("removed").isNull(), F.lit("Unknown user."))
        .alias("error"),
        F.col("removed").alias("ref"),
    )

    login_state = logins.join(state, ["email", "seq"], "left").join(lar, ["email", "seq"], "left")
    stored_match = (
        login_state.where(F.col("pre_error").isNull() & ~F.col("phase2"))
        .join(ranked.select("email", "credential", "rank", "user_id"), ["email", "credential"])
        .where(F.col("rank") > F.col("d_before"))
        .groupBy("seq")
        .agg(F.min_by("user_id", "rank").alias("who"))
    )
    new_match = (
        login_state.where(F.col("pre_error").isNull() & F.col("phase2") & F.col("held"))
        .join(accepted.select(F.col("seq").alias("lar"), F.col("credential").alias("c2"), "user_id"), "lar")
        .where(F.col("c2") == F.col("credential"))
        .select("seq", F.col("user_id").alias("who"))
    )
    matched = stored_match.unionByName(new_match)
    login_out = logins.join(matched, "seq", "left").select(
        "seq",
        F.lit("login").alias("kind"),
        F.coalesce(F.col("pre_error"), F.when(F.col("who").isNull(), F.lit("Invalid credentials."))).alias("error"),
        F.col("who").alias("ref"),
    )
    removed_ids = removed.select(F.col("removed").alias("user_id"))
    new_rows = accepted.select("user_id", "email", "credential", "forename", "surname", "role")
    final = accounts.unionByName(new_rows).join(removed_ids, "user_id", "left_anti")
    return {"outcomes": reg_out.unionByName(del_out).unionByName(login_out), "accounts": final}


def replay_updates(log: DataFrame, uploads: DataFrame, store: Store) -> dict[str, DataFrame]:
    """Each authorised update request imports the file it names, one file at
    a time in seq order; products added exist for later requests."""
    updates = materialize(with_body(distinct_requests(log, ["update"])).select(
        "seq", "ts", json_string(F.col("v"), "file").alias("file"), token_error(F.lit("owner")).alias("auth")
    ))
    wanted = updates.where(F.col("auth").isNull() & F.col("file").isNotNull() & (F.col("file") != F.lit("")))
    # Each request's file becomes its own upload, ordered by the request's seq.
    relabelled = uploads.join(wanted.select("seq", "file"), "file").select(
        F.concat(F.col("file"), F.lit("@"), F.col("seq").cast("string")).alias("file"),
        "line_no",
        "line",
        F.timestamp_micros(F.col("seq")).alias("uploaded_at"),
        F.col("seq").alias("_seq"),
    )
    maxima = catalog.stored_maxima(store.products, store.categories, store.product_categories)
    result = catalog.import_catalog(
        relabelled.drop("_seq"), store.products, store.categories, maxima, one_file_at_a_time=True
    )
    per_file = result["files"].select(
        F.regexp_extract("file", r"@(-?[0-9]+)$", 1).cast("bigint").alias("seq"), "error", "new_products"
    )
    outcomes = updates.join(per_file, "seq", "left").select(
        "seq",
        F.lit("update").alias("kind"),
        F.coalesce(
            F.col("auth"),
            F.when(F.col("new_products").isNull(), F.lit("Field file is missing.")),
            F.col("error"),
        ).alias("error"),
        F.when(F.col("auth").isNull() & F.col("error").isNull(), F.col("new_products")).alias("ref"),
    )
    added = result["product_lines"].select(
        "product_id",
        "name",
        "price",
        F.regexp_extract("file", r"@(-?[0-9]+)$", 1).cast("bigint").alias("available_from"),
    )
    return {
        "outcomes": outcomes,
        "checked": result["checked"],
        "added_products": added,
        "products": store.products.unionByName(result["products"]),
        "categories": store.categories.unionByName(result["categories"]),
        "product_categories": store.product_categories.unionByName(result["links"]),
    }


def process_request_log(log: DataFrame, uploads: DataFrame, store: Store) -> dict[str, DataFrame]:
    """Run every request in arrival order. Returns 'outcomes' (seq, kind,
    error, ref) and the final store tables; `ref` is the new or removed
    user_id, the logged-in user_id, the new order_id, the order a command
    names, or the number of products an update added."""
    accounts = replay_accounts(log, store.accounts)
    updates = replay_updates(log, uploads, store)

    catalog_then = store.products.select("product_id", "name", "price", F.lit(BEFORE_ALL).cast("bigint").alias("available_from")).unionByName(
        updates["added_products"]
    )
    owner = order_intake.owner_address(store.escrows)
    placed = order_intake.place_orders(log, catalog_then, store.store_orders, store.order_lines, owner)
    order_out = placed["outcomes"].select(
        "seq", F.lit("order").alias("kind"), "error", F.col("order_id").alias("ref")
    )
    orders_all = store.store_orders.withColumn("born_seq", F.lit(BEFORE_ALL).cast("bigint")).unionByName(
        placed["born"]
    )
    escrows_all = store.escrows.unionByName(placed["escrows"])

    auth = token_error(required_role(F.col("kind"))).alias("auth")
    commands = materialize(lifecycle.parse_commands(log, also=(auth,)))
    result = lifecycle.replay(commands.where(F.col("auth").isNull()).drop("auth"), orders_all, escrows_all)
    refused = commands.where(F.col("auth").isNotNull()).select("seq", "order_id", "kind", F.col("auth").alias("error"))
    command_out = result["outcomes"].unionByName(refused).select("seq", "kind", "error", F.col("order_id").alias("ref"))
    handled = list(REGISTRATION_KINDS) + ["login", "delete", "update", "order"] + list(lifecycle.COMMAND_KINDS)
    others = distinct_requests(log.where(~F.col("kind").isin(handled)), columns=("ts", "kind", "actor", "role", "issued_at"))
    others = others.select("seq", "kind", token_error(required_role(F.col("kind"))).alias("error"), _no_ref())
    outcomes = (
        accounts["outcomes"]
        .unionByName(updates["outcomes"])
        .unionByName(order_out)
        .unionByName(command_out)
        .unionByName(others)
    )
    final_orders = lifecycle.updated_orders(orders_all, result["state"]).drop("born_seq")
    return {
        "outcomes": outcomes,
        "accounts": accounts["accounts"],
        "products": updates["products"],
        "categories": updates["categories"],
        "product_categories": updates["product_categories"],
        "store_orders": final_orders,
        "order_lines": store.order_lines.unionByName(placed["lines"]),
        "escrows": lifecycle.updated_escrows(escrows_all, result["state"]),
        "payments": lifecycle.payments_without_escrow(escrows_all, result["state"]),
        "release": lambda: (updates["checked"].unpersist(), placed["release"](), result["release"]()),
    }
