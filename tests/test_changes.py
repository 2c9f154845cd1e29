"""Change-feed decoding and order records on a hand-built feed."""

import json

from helpers import rows
from pyspark.sql import functions as F
from shopstream.operators import changes
from shopstream.plans.changes import extract_order_inserts

ENTRY = "struct<entry_type:string,schema_name:string,table_name:string,execute_ms:bigint,payload:string>"


def image(**cols):
    return [{"name": k, "value": v} for k, v in cols.items()]


def payload(op, rows_=None, **extra):
    body = {"op": op, **extra}
    if rows_ is not None:
        body["rows"] = [{"after": r} for r in rows_]
    return json.dumps(body)


def feed(spark):
    entries = [
        ("TRANSACTIONBEGIN", "", "", None),
        ("ROWDATA", "shop", "order_info", payload("INSERT", [image(id="1", amount="9.50"), image(id="2", amount="20.00")])),
        ("ROWDATA", "shop", "order_info", payload("INSERT", [image(id="3", note=None)])),
        ("ROWDATA", "shop", "order_info", payload("UPDATE", [image(id="1", amount="1.00")])),
        ("ROWDATA", "shop", "order_info", payload("DELETE", [[]])),
        ("ROWDATA", "shop", "order_info", payload("INSERT", [])),
        ("ROWDATA", "shop", "order_info", '{"op":"INSERT","rows":[{"after":'),
        ("ROWDATA", "shop", "user_info", payload("INSERT", [image(id="9")])),
        ("ROWDATA", "other", "order_info", payload("INSERT", [image(id="8")])),
        ("ROWDATA", "shop", "Order_Info", payload("INSERT", [image(id="7")])),
        ("ROWDATA", "shop", "order_info", payload("ALTER", [], sql="alter table x")),
        ("ROWDATA", "shop", "order_info", payload("INSERT", [image(id="4", amount="1") + image(amount="2")])),
        ("ROWDATA", "shop", "order_info", ""),
        ("TRANSACTIONEND", "", "", None),
    ]
    msgs = [(1, [dict(entry_type=t, schema_name=s, table_name=n, execute_ms=0, payload=p) for t, s, n, p in entries]),
            (2, [])]
    return spark.createDataFrame(msgs, f"message_id bigint, entries array<{ENTRY}>")


def test_entries_keep_positions(spark):
    got = rows(changes.change_entries(feed(spark)))
    assert [r["entry_index"] for r in got] == list(range(14))
    assert all(r["message_id"] == 1 for r in got)


def test_decoded_and_rejected_partition_subscribed_rows(spark):
    subscribed = changes.row_entries(changes.subscribe(changes.change_entries(feed(spark)), r"shop\..*"))
    decoded = {r["entry_index"]: (r["op"], r["n_rows"]) for r in rows(changes.decode_changes(subscribed))}
    rejected = {r["entry_index"] for r in rows(changes.rejected_entries(subscribed))}
    assert rejected == {6, 12}
    assert decoded[5] == ("INSERT", 0) and decoded[10] == ("ALTER", 0)
    assert set(decoded) | rejected == {1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 12}


def test_order_records(spark):
    records, rejected = extract_order_inserts(changes.change_entries(feed(spark)), r"shop\..*")
    got = {(r["entry_index"], r["row_index"]): (r["order_id"], json.loads(r["record"])) for r in rows(records)}
    assert got == {
        (1, 0): ("1", {"id": "1", "amount": "9.50"}),
        (1, 1): ("2", {"id": "2", "amount": "20.00"}),
        (2, 0): ("3", {"id": "3", "note": None}),
        (11, 0): ("4", {"id": "4", "amount": "2"}),
    }
    assert {r["entry_index"] for r in rows(rejected)} == {6, 12}


def test_null_as_empty(spark):
    subscribed = changes.row_entries(changes.subscribe(changes.change_entries(feed(spark)), r"shop\..*"))
    inserted = changes.explode_rows(changes.order_inserts(changes.decode_changes(subscribed)))
    got = {r["entry_index"]: json.loads(r["record"]) for r in rows(changes.after_image_records(inserted, True))}
    assert got[2] == {"id": "3", "note": ""}


def test_repeated_and_missing_names(spark):
    images = [None, [], image(a="1", b=None), image(a="1", b="2") + [{"name": None, "value": "x"}, None] + image(a=None, c="3"),
              [{"name": None, "value": "x"}]]
    df = spark.createDataFrame(list(enumerate(images)), "id int, image array<struct<name:string,value:string>>")
    got = rows(df.select(F.to_json(changes.after_image_map(F.col("image"))).alias("record")).orderBy("id"))
    assert [r["record"] for r in got] == [None, "{}", '{"a":"1","b":null}', '{"b":"2","a":null,"c":"3"}', "{}"]
