"""Plain-Python statements of the shop's rules, applied request by request.

The Spark jobs are checked against these on whole tables: the same rules
written as a sequential loop over rows, with Python's own JSON and regex.
"""

import datetime
import json
import re

import pyarrow.parquet as pq

EMAIL = re.compile(r"[a-z0-9]+[._]?[a-z0-9]+@\w+\.\w{2,3}")
ADDRESS = re.compile(r"0x[0-9a-fA-F]{40}")
HOUR = datetime.timedelta(hours=1)


def load(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def distinct_log(root, kinds=None):
    seen = {}
    for r in load(root, "request_log"):
        if r["seq"] is None or (kinds is not None and r["kind"] not in kinds):
            continue
        seen.setdefault(r["seq"], r)
    return [seen[k] for k in sorted(seen)]


def body(r):
    try:
        v = json.loads(r["body"]) if r["body"] is not None else None
    except (ValueError, RecursionError):
        return {}
    return v if isinstance(v, dict) else {}


def is_int(x):
    return type(x) is int and 1 <= x <= 2**63 - 1


def string_or_none(d, key):
    x = d.get(key)
    return x if isinstance(x, str) else None


def missing(d, key):
    s = string_or_none(d, key)
    return s is None or s == ""


def valid_email(s):
    return s is not None and EMAIL.fullmatch(s) is not None


def valid_address(s):
    return s is not None and ADDRESS.fullmatch(s) is not None


ROLE = {
    "order": "customer", "pay": "customer", "delivered": "customer", "search": "customer",
    "status": "customer", "pick_up_order": "courier", "orders_to_deliver": "courier",
    "update": "owner", "product_statistics": "owner", "category_statistics": "owner", "delete": "any",
}


def token_error(r):
    need = ROLE.get(r["kind"])
    if need is None:
        return None
    if r["actor"] is None or r["role"] is None or r["issued_at"] is None:
        return "Missing Authorization Header"
    if need != "any" and r["role"] != need:
        return "Missing Authorization Header"
    if r["ts"] >= r["issued_at"] + HOUR:
        return "Missing Authorization Header"
    return None


def registrations(root):
    accounts = load(root, "accounts")
    taken = {a["email"] for a in accounts}
    next_id = max([a["user_id"] for a in accounts if a["user_id"] is not None], default=0) + 1
    out = {}
    for r in distinct_log(root, {"register_customer", "register_courier"}):
        d = body(r)
        err = None
        for f in ("forename", "surname", "email", "password"):
            if missing(d, f):
                err = f"Field {f} is missing."
                break
        if err is None and not valid_email(d["email"]):
            err = "Invalid email."
        if err is None and len(d["password"]) < 8:
            err = "Invalid password."
        if err is None and d["email"] in taken:
            err = "Email already exists."
        if err is None:
            taken.add(d["email"])
            role = "courier" if r["kind"] == "register_courier" else "customer"
            out[r["seq"]] = (next_id, role, None)
            next_id += 1
        else:
            out[r["seq"]] = (None, None, err)
    return out


def logins(root):
    accounts = sorted(load(root, "accounts"), key=lambda a: a["user_id"])
    out = {}
    for r in distinct_log(root, {"login"}):
        d = body(r)
        if missing(d, "email"):
            out[r["seq"]] = ("Field email is missing.",) + (None,) * 5
            continue
        if missing(d, "credential"):
            out[r["seq"]] = ("Field password is missing.",) + (None,) * 5
            continue
        if not valid_email(d["email"]):
            out[r["seq"]] = ("Invalid email.",) + (None,) * 5
            continue
        acct = next((a for a in accounts if a["email"] == d["email"] and a["credential"] == d["credential"]), None)
        if acct is None:
            out[r["seq"]] = ("Invalid credentials.",) + (None,) * 5
        else:
            out[r["seq"]] = (None, acct["email"], acct["forename"], acct["surname"], acct["role"], r["ts"] + HOUR)
    return out


def deletions(root):
    remaining = sorted(load(root, "accounts"), key=lambda a: a["user_id"])
    out = {}
    for r in distinct_log(root, {"delete"}):
        if r["actor"] is None or r["role"] is None or r["issued_at"] is None or r["ts"] >= r["issued_at"] + HOUR:
            out[r["seq"]] = (None, "Missing Authorization Header")
            continue
        acct = next((a for a in remaining if a["email"] == r["actor"]), None)
        if acct is None:
            out[r["seq"]] = (None, "Unknown user.")
        else:
            remaining.remove(acct)
            out[r["seq"]] = (acct["user_id"], None)
    return out


MAX_PRICE = __import__("decimal").Decimal("9999999999999999.99")


def order_items(d):
    items = d.get("requests")
    if not isinstance(items, list) or not items:
        return None
    out = []
    for n, it in enumerate(items):
        obj = isinstance(it, dict)
        out.append({
            "item_no": n,
            "id_present": obj and "id" in it,
            "quantity_present": obj and "quantity" in it,
            "product_id": it["id"] if obj and is_int(it.get("id")) else None,
            "quantity": it["quantity"] if obj and is_int(it.get("quantity")) else None,
        })
    return out


def order_checks(root):
    """seq -> (item rows, body error, first item error, total) for order requests."""
    prices = {p["product_id"]: p["price"] for p in load(root, "products")}
    out = {}
    for r in distinct_log(root, {"order"}):
        d = body(r)
        items = order_items(d)
        err = item_err = None
        total = None
        if items is None:
            err = "Field requests is missing."
        else:
            total = 0
            for it in items:
                n = it["item_no"]
                e = None
                if not it["id_present"]:
                    e = f"Product id is missing for request number {n}."
                elif not it["quantity_present"]:
                    e = f"Product quantity is missing for request number {n}."
                elif it["product_id"] is None:
                    e = f"Invalid product id for request number {n}."
                elif it["quantity"] is None:
                    e = f"Invalid product quantity for request number {n}."
                elif it["product_id"] not in prices:
                    e = f"Invalid product for request number {n}."
                if e and item_err is None:
                    item_err = e
                if it["product_id"] in prices and it["quantity"] is not None:
                    total += prices[it["product_id"]] * it["quantity"]
            err = item_err
            if err is None:
                a = d.get("address")
                if not isinstance(a, str) or a == "":
                    err = "Field address is missing."
                elif not valid_address(a):
                    err = "Invalid address."
        out[r["seq"]] = (r, items, err, item_err, total)
    return out


def place_orders(root):
    max_id = max(o["order_id"] for o in load(root, "store_orders"))
    out = {}
    for seq, (r, items, err, item_err, total) in sorted(order_checks(root).items()):
        e = token_error(dict(r, kind="order")) or err
        if e is None and total > MAX_PRICE:
            e = "Order total out of range."
        if e is None:
            max_id += 1
            out[seq] = (max_id, total, None)
        else:
            out[seq] = (None, None, e)
    return out


KEY_ERR = {"missing_keys": "Missing keys.", "missing_passphrase": "Missing passphrase.",
           "undecryptable": "Invalid credentials."}


def commands(root, kinds=("pay", "pick_up_order", "delivered")):
    out = []
    for r in distinct_log(root, set(kinds)):
        d = body(r)
        out.append(dict(
            seq=r["seq"], kind=r["kind"], key_check=r["key_check"],
            id_present="id" in d and d["id"] != "",
            order_id=d["id"] if is_int(d.get("id")) else None,
            address=d["address"] if isinstance(d.get("address"), str) else None,
        ))
    return out


def judge(c, state):
    if not c["id_present"]:
        return "Missing order id."
    if c["order_id"] is None or c["order_id"] not in state:
        return "Invalid order id."
    status, paid = state[c["order_id"]][:2]
    kind = c["kind"]
    if kind == "pick_up_order" and status != "CREATED" or kind == "delivered" and status != "PENDING":
        return "Invalid order id."
    if kind == "pick_up_order":
        if not c["address"]:
            return "Missing address."
        if not valid_address(c["address"]):
            return "Invalid address."
        return None if paid else "Transfer not complete."
    k = c["key_check"]
    if k in KEY_ERR:
        return KEY_ERR[k]
    if k == "malformed":
        return "Invalid credentials." if kind == "pay" else "Invalid customer account."
    if kind == "pay":
        return "Transfer already complete." if paid else None
    return None if paid else "Transfer not complete."


def stored_state(root):
    esc = {e["order_id"]: e for e in load(root, "escrows")}
    return {o["order_id"]: [o["status"], bool(esc[o["order_id"]]["paid"]) if o["order_id"] in esc
                            and esc[o["order_id"]]["paid"] is not None else False,
                            esc.get(o["order_id"], {}).get("courier_address")]
            for o in load(root, "store_orders")}


def replay(root, kinds=("pay", "pick_up_order", "delivered")):
    state = stored_state(root)
    out = {}
    for c in commands(root, kinds):
        err = judge(c, state)
        out[c["seq"]] = (c["order_id"], c["kind"], err)
        if err is None:
            s = state[c["order_id"]]
            if c["kind"] == "pay":
                s[1] = True
            elif c["kind"] == "pick_up_order":
                s[0] = "PENDING"
                s[2] = c["address"]
            else:
                s[0] = "COMPLETE"
    return out, state


PRICE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def csv_fields(line):
    import csv
    rows = list(csv.reader([line]))
    return rows[0] if rows else []


def price_of(text):
    import decimal
    t = text.strip(" ")
    if not PRICE.fullmatch(t):
        return None
    d = decimal.Decimal(t)
    if d > MAX_PRICE:
        return None
    v = d.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return v if 0 < v <= MAX_PRICE else None


def upload_lines(root):
    seen = {}
    for r in load(root, "catalog_uploads"):
        seen.setdefault((r["file"], r["line_no"]), r)
    return [seen[k] for k in sorted(seen, key=lambda k: (seen[k]["uploaded_at"], k[0], k[1]))]


def check_lines(root, stored_names=None):
    names = stored_names if stored_names is not None else {p["name"].lower() for p in load(root, "products")}
    out = {}
    for r in upload_lines(root):
        f = csv_fields(r["line"])
        n = r["line_no"]
        if len(f) != 3:
            err = f"Incorrect number of values on line {n}."
        elif price_of(f[2]) is None:
            err = f"Incorrect price on line {n}."
        elif f[1].lower() in names:
            err = f"Product {f[1]} already exists."
        else:
            err = None
        out[(r["file"], n)] = (r, f, err)
    return out


def import_catalog(root):
    checked = check_lines(root)
    failed = {k[0] for k, v in checked.items() if v[2] is not None}
    files = {}
    for (file, n), (r, f, err) in sorted(checked.items(), key=lambda kv: kv[0][1]):
        e, p, l = files.get(file, (None, 0, 0))
        if err is not None and e is None:
            e = err
        if file not in failed:
            p += 1
            l += len(f[0].split("|"))
        files[file] = (e, p, l)
    return files


def import_one_file_at_a_time(root):
    names = {p["name"].lower() for p in load(root, "products")}
    lines = upload_lines(root)
    files = []
    for r in lines:
        if r["file"] not in files:
            files.append(r["file"])
    out = {}
    for file in files:
        rows = sorted((r for r in lines if r["file"] == file), key=lambda r: r["line_no"])
        err = None
        for r in rows:
            f = csv_fields(r["line"])
            n = r["line_no"]
            if len(f) != 3:
                e = f"Incorrect number of values on line {n}."
            elif price_of(f[2]) is None:
                e = f"Incorrect price on line {n}."
            elif f[1].lower() in names:
                e = f"Product {f[1]} already exists."
            else:
                e = None
            if e:
                err = e
                break
        if err is None:
            for r in rows:
                names.add(csv_fields(r["line"])[1].lower())
        out[file] = (err, 0 if err else len(rows))
    return out


def process_log(root):
    """Every request in seq order against one mutable store."""
    accounts = sorted(load(root, "accounts"), key=lambda a: a["user_id"])
    next_user = max(a["user_id"] for a in accounts) + 1
    products = {p["product_id"]: p for p in load(root, "products")}
    names = {p["name"].lower() for p in products.values()}
    next_product = max(products) + 1
    uploads = {}
    for r in upload_lines(root):
        uploads.setdefault(r["file"], []).append(r)
    state = stored_state(root)
    next_order = max(o["order_id"] for o in load(root, "store_orders")) + 1
    cmds = {c["seq"]: c for c in commands(root)}
    out = {}
    for r in distinct_log(root):
        kind, seq, d = r["kind"], r["seq"], body(r)
        auth = token_error(r)
        if kind in ("register_customer", "register_courier"):
            err = next((f"Field {f} is missing." for f in ("forename", "surname", "email", "password") if missing(d, f)), None)
            if err is None and not valid_email(d["email"]):
                err = "Invalid email."
            if err is None and len(d["password"]) < 8:
                err = "Invalid password."
            if err is None and any(a["email"] == d["email"] for a in accounts):
                err = "Email already exists."
            ref = None
            if err is None:
                ref = next_user
                next_user += 1
                accounts.append(dict(user_id=ref, email=d["email"], credential=string_or_none(d, "credential")))
            out[seq] = (kind, err, ref)
        elif kind == "delete":
            if r["actor"] is None or r["role"] is None or r["issued_at"] is None or r["ts"] >= r["issued_at"] + HOUR:
                out[seq] = (kind, "Missing Authorization Header", None)
                continue
            acct = next((a for a in accounts if a["email"] == r["actor"]), None)
            if acct is None:
                out[seq] = (kind, "Unknown user.", None)
            else:
                accounts.remove(acct)
                out[seq] = (kind, None, acct["user_id"])
        elif kind == "login":
            if missing(d, "email"):
                out[seq] = (kind, "Field email is missing.", None)
            elif missing(d, "credential"):
                out[seq] = (kind, "Field password is missing.", None)
            elif not valid_email(d["email"]):
                out[seq] = (kind, "Invalid email.", None)
            else:
                acct = next((a for a in accounts if a["email"] == d["email"] and a["credential"] == d["credential"]), None)
                out[seq] = (kind, None, acct["user_id"]) if acct else (kind, "Invalid credentials.", None)
        elif kind == "update":
            f = string_or_none(d, "file")
            if auth:
                out[seq] = (kind, auth, None)
            elif not f or f not in uploads:
                out[seq] = (kind, "Field file is missing.", None)
            else:
                rows = sorted(uploads[f], key=lambda x: x["line_no"])
                err = None
                for x in rows:
                    fields = csv_fields(x["line"])
                    n = x["line_no"]
                    if len(fields) != 3:
                        err = f"Incorrect number of values on line {n}."
                    elif price_of(fields[2]) is None:
                        err = f"Incorrect price on line {n}."
                    elif fields[1].lower() in names:
                        err = f"Product {fields[1]} already exists."
                    if err:
                        break
                if err is None:
                    for x in rows:
                        fields = csv_fields(x["line"])
                        products[next_product] = dict(product_id=next_product, name=fields[1], price=price_of(fields[2]))
                        names.add(fields[1].lower())
                        next_product += 1
                out[seq] = (kind, err, None if err else len(rows))
        elif kind == "order":
            items = order_items(d)
            err = auth
            total = 0
            if err is None and items is None:
                err = "Field requests is missing."
            if err is None:
                for it in items:
                    n = it["item_no"]
                    if not it["id_present"]:
                        err = f"Product id is missing for request number {n}."
                    elif not it["quantity_present"]:
                        err = f"Product quantity is missing for request number {n}."
                    elif it["product_id"] is None:
                        err = f"Invalid product id for request number {n}."
                    elif it["quantity"] is None:
                        err = f"Invalid product quantity for request number {n}."
                    elif it["product_id"] not in products:
                        err = f"Invalid product for request number {n}."
                    if err:
                        break
                    total += products[it["product_id"]]["price"] * it["quantity"]
            if err is None:
                a = d.get("address")
                if not isinstance(a, str) or a == "":
                    err = "Field address is missing."
                elif not valid_address(a):
                    err = "Invalid address."
            if err is None and total > MAX_PRICE:
                err = "Order total out of range."
            if err is None:
                state[next_order] = ["CREATED", False, None]
                out[seq] = (kind, None, next_order)
                next_order += 1
            else:
                out[seq] = (kind, err, None)
        elif kind in ("pay", "pick_up_order", "delivered"):
            c = cmds[seq]
            err = auth or judge(c, state)
            if err is None:
                s = state[c["order_id"]]
                if kind == "pay":
                    s[1] = True
                elif kind == "pick_up_order":
                    s[0], s[2] = "PENDING", c["address"]
                else:
                    s[0] = "COMPLETE"
            out[seq] = (kind, err, c["order_id"])
        else:
            out[seq] = (kind, auth, None)
    return out
