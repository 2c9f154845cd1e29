"""Change-feed extraction: from fetched binlog messages to order records.

A fetch holds entries in commit order.  Entries are numbered by position, filtered by a
``schema.table`` subscription regex and by entry type, then decoded: a payload must be a
JSON object with a string ``op`` and an array ``rows``; anything else is quarantined and
the feed continues.  Every step is a narrow transformation (no shuffle), so the same code
serves batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions import jsontext as J

ROW_DATA = "ROWDATA"
INSERT = "INSERT"
ORDER_TABLE = "order_info"
DEFAULT_SUBSCRIPTION = r"shopdb\..*"

_IMAGE = "array<struct<name:string,value:string>>"


def change_entries(messages: DataFrame) -> DataFrame:
    """One row per entry: ``message_id, entry_index`` (0-based) and the entry's fields,
    payload unparsed.  Empty fetches give no rows."""
    exploded = messages.select("message_id", F.posexplode("entries").alias("entry_index", "e"))
    return exploded.select("message_id", F.col("entry_index").cast("int").alias("entry_index"),
                           "e.entry_type", "e.schema_name", "e.table_name", "e.execute_ms", "e.payload")


def full_match(text: Column, pattern: str) -> Column:
    """``text`` matches ``pattern`` over its whole length (case-sensitive)."""
    return F.coalesce(text.rlike(f"^(?:{pattern})$"), F.lit(False))


def subscribe(entries: DataFrame, pattern: str = DEFAULT_SUBSCRIPTION) -> DataFrame:
    """Entries whose ``schema_name.table_name`` fully matches ``pattern``."""
    qualified = F.concat(F.col("schema_name"), F.lit("."), F.col("table_name"))
    return entries.where(full_match(qualified, pattern))


def row_entries(entries: DataFrame) -> DataFrame:
    """Row-data entries only; transaction markers are dropped."""
    return entries.where(F.col("entry_type") == F.lit(ROW_DATA))


def _decode(entries: DataFrame) -> DataFrame:
    with_obj = J.with_parsed_object(entries, "payload", "_obj")
    o = F.col("_obj")
    rows = J.array_field(o, "rows")
    ok = o.isNotNull() & J.is_string(o, "op") & rows.isNotNull()
    return with_obj.select(*entries.columns, ok.alias("_ok"),
                           F.when(ok, J.string_field(o, "op")).alias("op"),
                           F.when(ok, rows).alias("rows"))


def decode_changes(entries: DataFrame) -> DataFrame:
    """Decodable entries with ``op``, ``rows`` (array of VARIANT) and ``n_rows``."""
    d = _decode(entries).where(F.col("_ok")).drop("_ok")
    return d.withColumn("n_rows", F.size("rows").cast("int"))


def rejected_entries(entries: DataFrame) -> DataFrame:
    """Entries whose payload is null, empty, not JSON, not an object, or lacks a string
    ``op`` or an array ``rows``; payload unchanged."""
    return _decode(entries).where(~F.col("_ok")).drop("_ok", "op", "rows")


def order_inserts(decoded: DataFrame, table: str = ORDER_TABLE) -> DataFrame:
    """Inserts on ``table`` (exact, case-sensitive); updates, deletes and DDL are dropped."""
    return decoded.where((F.col("table_name") == F.lit(table)) & (F.col("op") == F.lit(INSERT)))


def explode_rows(inserts: DataFrame) -> DataFrame:
    """One row per changed row (``row_index`` 0-based) with its ``after`` image as
    ``array<struct<name, value>>``; an insert without rows gives none."""
    exploded = inserts.select(*[c for c in inserts.columns if c not in ("rows",)],
                              F.posexplode("rows").alias("row_index", "_row"))
    after = F.try_variant_get(F.col("_row"), "$.after", _IMAGE)
    return exploded.withColumn("row_index", F.col("row_index").cast("int")) \
        .withColumn("after", F.coalesce(after, F.expr(f"cast(array() as {_IMAGE})"))) \
        .withColumn("n_after", F.size("after").cast("int")).drop("_row")


def last_value_per_name(image: Column) -> Column:
    """Image entries with a name, keeping only each name's last occurrence.

    Pass a column that is there already: in images that repeat a name, ``image`` is evaluated for each entry.
    """
    named = F.filter(image, lambda e: e["name"].isNotNull())
    names = named["name"]
    last = F.filter(named, lambda e, i: ~F.array_contains(
        F.slice(names, i + 2, F.greatest(F.size(names) - i - 1, F.lit(1))), e["name"])
        | (i + 1 >= F.size(names)))
    return F.when(F.size(F.array_distinct(names)) < F.size(names), last).otherwise(named)


def after_image_map(image: Column, null_as_empty: bool = False) -> Column:
    """``map<string,string>`` of an after image; SQL nulls stay null unless
    ``null_as_empty``, where they become ``''``."""
    entries = last_value_per_name(image)
    if null_as_empty:
        entries = F.transform(entries, lambda e: F.struct(
            e["name"].alias("name"), F.coalesce(e["value"], F.lit("")).alias("value")))
    return F.map_from_entries(entries)


def after_image_records(rows: DataFrame, null_as_empty: bool = False, id_field: str = "id") -> DataFrame:
    """``record``: the after image as a JSON object of strings (or nulls), and
    ``order_id``: its ``id_field`` value."""
    m = after_image_map(F.col("after"), null_as_empty)
    return rows.withColumn("_m", m) \
        .withColumn("order_id", F.try_element_at(F.col("_m"), F.lit(id_field))) \
        .withColumn("record", F.to_json(F.col("_m"))).drop("_m")


def records_and_rejects(entries: DataFrame, id_field: str = "id") -> DataFrame:
    """Inserted rows and undecodable entries of ``entries`` from one decoding.

    ``message_id, entry_index, row_index, order_id, record, table_name, payload, rejected``: a record for each row
    that an insert adds, and one row for each entry that can't be decoded, with its payload.
    """
    none = F.expr("cast(array() as array<variant>)")
    rows = F.when(~F.col("_ok"), F.array(F.lit(None).cast("variant"))).when(F.col("op") == INSERT, F.col("rows")).otherwise(none)
    found = _decode(entries).withColumn("rows", rows)
    records = after_image_records(explode_rows(found), id_field=id_field)
    ok = F.col("_ok")
    return records.select(
        "message_id", "entry_index", *[F.when(ok, F.col(c)).alias(c) for c in ("row_index", "order_id", "record")],
        *[F.when(~ok, F.col(c)).alias(c) for c in ("table_name", "payload")], (~ok).alias("rejected"))
