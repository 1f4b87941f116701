import pytest

import model
from conftest import rows, scale_dir
from marketflow.operators import log_replay as ops
from marketflow.plans import log_replay
from marketflow.sources.tables import STATE_TABLES, STORE_SCHEMAS, Store


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_process_request_log_equals_sequential_model(spark, scale):
    root = scale_dir(scale)
    got = {r.seq: (r.kind, r.error, r.ref) for r in log_replay.process_request_log(spark, root).collect()}
    want = model.process_log(root)
    assert got.keys() == want.keys()
    bad = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
    assert not bad, list(bad.items())[:10]


def test_requests_and_uploads_are_parsed_once(spark):
    """What is written at the end must come from parsed tables, not from bodies and lines again."""
    made = {name: spark.createDataFrame([], schema) for name, schema in STORE_SCHEMAS.items()}
    # Made up for the test.
    bodies = [
        ("register_customer", None, None, '{"forename":"A","surname":"B","email":"ab@c.de","password":"12345678","credential":"x"}'),
        ("login", None, None, '{"email":"ab@c.de","credential":"x"}'),
        ("update", "o@c.de", "owner", '{"file":"f"}'),
        ("order", "ab@c.de", "customer", '{"requests":[{"id":1,"quantity":2}],"address":"0x' + "a" * 40 + '"}'),
        ("pay", "ab@c.de", "customer", '{"id":1}'),
        ("pick_up_order", "k@c.de", "courier", '{"id":1,"address":"0x' + "b" * 40 + '"}'),
        ("delivered", "ab@c.de", "customer", '{"id":1}'),
        ("search", "ab@c.de", "customer", "{}"),
        ("delete", "ab@c.de", "customer", "{}"),
    ]
    now = "timestamp_ntz'2024-01-01 10:00:00'"
    log = rows(spark, "seq long, kind string, actor string, role string, body string", [(i, *b) for i, b in enumerate(bodies, 1)])
    log = log.selectExpr("seq", f"{now} as ts", "kind", "actor", "role", f"{now} as issued_at", "body", "cast(null as string) as key_check")
    uploads = rows(spark, "file string, line_no long, line string", [("f", 0, "c|d,tea,2.50")]).selectExpr("*", f"{now} as uploaded_at")
    result = ops.process_request_log(log.union(log), uploads, Store(**{name: made[name] for name in STATE_TABLES}))
    found = {r.seq: (r.error, r.ref) for r in result["outcomes"].collect()}
    assert found == {i: (None, ref) for i, ref in enumerate([1, 1, 1, 1, 1, 1, 1, None, 1], 1)}
    for name in (*STATE_TABLES, "payments", "outcomes"):
        plan = result[name]._jdf.queryExecution().optimizedPlan().toString()
        assert "parse_json" not in plan.lower() and "regexp_extract_all" not in plan, name
    result["release"]()
