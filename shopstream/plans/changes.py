"""Change-feed jobs: entries, subscription, decoding, order inserts and order records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import session
from shopstream.operators import changes
from shopstream.sources.tables import read_table
from shopstream.streaming import common

SUBSCRIPTION = changes.DEFAULT_SUBSCRIPTION
ORDER_TOPIC = "order_info"


def entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return changes.change_entries(read_table(spark, tables_dir, "change_messages"))


def subscribed_row_entries(spark: SparkSession, tables_dir: str, pattern: str = SUBSCRIPTION) -> DataFrame:
    return changes.row_entries(changes.subscribe(entries(spark, tables_dir), pattern))


def inserted_rows(spark: SparkSession, tables_dir: str, pattern: str = SUBSCRIPTION) -> DataFrame:
    decoded = changes.decode_changes(subscribed_row_entries(spark, tables_dir, pattern))
    return changes.explode_rows(changes.order_inserts(decoded))


def change_feed_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entries(spark, tables_dir)


def cdc_subscribe(spark: SparkSession, tables_dir: str, pattern: str = SUBSCRIPTION) -> DataFrame:
    return changes.subscribe(entries(spark, tables_dir), pattern) \
        .select("message_id", "entry_index", "schema_name", "table_name")


def cdc_row_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.row_entries(entries(spark, tables_dir)) \
        .select("message_id", "entry_index", "schema_name", "table_name")


def cdc_decode_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.decode_changes(subscribed_row_entries(spark, tables_dir)) \
        .select("message_id", "entry_index", "table_name", "op", "n_rows")


def cdc_rejected_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.rejected_entries(subscribed_row_entries(spark, tables_dir)) \
        .select("message_id", "entry_index", "table_name", "payload")


def cdc_order_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = changes.decode_changes(subscribed_row_entries(spark, tables_dir))
    return changes.order_inserts(decoded).select("message_id", "entry_index", "n_rows")


def cdc_explode_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inserted_rows(spark, tables_dir).select("message_id", "entry_index", "row_index", "n_after")


def cdc_after_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.after_image_records(inserted_rows(spark, tables_dir)) \
        .select("message_id", "entry_index", "row_index", "record")


def cdc_after_image_null_as_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.after_image_records(inserted_rows(spark, tables_dir), null_as_empty=True) \
        .select("message_id", "entry_index", "row_index", "record")


def extract_order_inserts(entries_df: DataFrame, pattern: str = SUBSCRIPTION, table: str = changes.ORDER_TABLE,
                          id_field: str = "id") -> tuple[DataFrame, DataFrame]:
    """``(records, rejected)`` of a change-entry DataFrame: order records
    ``message_id, entry_index, row_index, order_id, record`` and undecodable entries."""
    subscribed = changes.row_entries(changes.subscribe(entries_df, pattern)) \
        .where(F.col("table_name") == F.lit(table))
    decoded = changes.decode_changes(subscribed)
    records = changes.after_image_records(changes.explode_rows(changes.order_inserts(decoded, table)),
                                          id_field=id_field) \
        .select("message_id", "entry_index", "row_index", "order_id", "record")
    rejected = changes.rejected_entries(subscribed).select("message_id", "entry_index", "table_name", "payload")
    return records, rejected


ORDERS_SCHEMA = "message_id bigint, entry_index int, row_index int, order_id string, record string, batch_id bigint"


def write_order_outputs(spark: SparkSession, records: DataFrame, rejected: DataFrame, out_root: str,
                        run: int) -> DataFrame:
    """Store the order records of run number ``run`` in ``orders/`` with their keys, then publish
    them from there to the order topic folder (one JSON record per line); undecodable entries go
    to ``quarantine/``.  Doing a run again replaces its own output only.  Returns this run's records."""
    common.write_batch(records, f"{out_root}/orders", run)
    stored = spark.read.schema(ORDERS_SCHEMA).parquet(f"{out_root}/orders").where(F.col("batch_id") == F.lit(run))
    common.write_batch(stored.select(F.col("record").alias("value"), F.lit(ORDER_TOPIC).alias("topic")),
                       f"{out_root}/topics", run, ["topic"], "text")
    common.write_batch(rejected, f"{out_root}/quarantine", run)
    return stored.drop("batch_id")


def order_inserts_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, rejected = extract_order_inserts(entries(spark, tables_dir))
    return write_order_outputs(spark, records, rejected, session.new_run_dir(spark, "orders"), 0)


# DuckDB SQL stating the same results, over the raw tables registered as views; the tests compare against it.

ENTRIES_SQL = """
SELECT message_id, CAST(i - 1 AS INTEGER) AS entry_index,
       entries[i].entry_type AS entry_type, entries[i].schema_name AS schema_name,
       entries[i].table_name AS table_name, entries[i].execute_ms AS execute_ms, entries[i].payload AS payload
FROM change_messages, range(1, CAST(len(entries) AS BIGINT) + 1) t(i)
"""

CHANGE_FEED_SOURCE_SQL = ENTRIES_SQL

CDC_SUBSCRIBE_SQL = f"""
SELECT message_id, entry_index, schema_name, table_name FROM ({ENTRIES_SQL}) e
WHERE regexp_full_match(schema_name || '.' || table_name, 'shopdb\\..*')
"""

CDC_ROW_ENTRIES_SQL = f"SELECT message_id, entry_index, schema_name, table_name FROM ({ENTRIES_SQL}) e WHERE entry_type = 'ROWDATA'"

SUBSCRIBED_ROWS_SQL = f"""
SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                    AND json_type(payload, '$.op') = 'VARCHAR' AND json_type(payload, '$.rows') = 'ARRAY'
               THEN TRUE ELSE FALSE END AS ok
FROM ({ENTRIES_SQL}) e
WHERE entry_type = 'ROWDATA' AND regexp_full_match(schema_name || '.' || table_name, 'shopdb\\..*')
"""

CDC_DECODE_CHANGES_SQL = f"""
SELECT message_id, entry_index, table_name, json_extract_string(payload, '$.op') AS op,
       CAST(json_array_length(payload, '$.rows') AS INTEGER) AS n_rows
FROM ({SUBSCRIBED_ROWS_SQL}) s WHERE ok
"""

CDC_REJECTED_ENTRIES_SQL = f"SELECT message_id, entry_index, table_name, payload FROM ({SUBSCRIBED_ROWS_SQL}) s WHERE NOT ok"

CDC_ORDER_INSERTS_SQL = f"""
SELECT message_id, entry_index, n_rows FROM ({CDC_DECODE_CHANGES_SQL}) d
WHERE table_name = 'order_info' AND op = 'INSERT'
"""

INSERTED_ROWS_SQL = f"""
SELECT s.message_id, s.entry_index, CAST(r.i - 1 AS INTEGER) AS row_index,
       json_extract(s.payload, '$.rows[' || (r.i - 1) || '].after') AS after
FROM ({SUBSCRIBED_ROWS_SQL}) s, range(1, CAST(json_array_length(s.payload, '$.rows') AS BIGINT) + 1) r(i)
WHERE s.ok AND s.table_name = 'order_info' AND json_extract_string(s.payload, '$.op') = 'INSERT'
"""

CDC_EXPLODE_ROWS_SQL = f"""
SELECT message_id, entry_index, row_index, CAST(coalesce(json_array_length(after), 0) AS INTEGER) AS n_after
FROM ({INSERTED_ROWS_SQL}) x
"""

_IMAGE_PAIRS_SQL = f"""
SELECT x.message_id, x.entry_index, x.row_index, c.k,
       json_extract_string(x.after, '$[' || (c.k - 1) || '].name') AS name,
       json_extract_string(x.after, '$[' || (c.k - 1) || '].value') AS value
FROM ({INSERTED_ROWS_SQL}) x, range(1, CAST(coalesce(json_array_length(x.after), 0) AS BIGINT) + 1) c(k)
"""

_LAST_PAIRS_SQL = f"""
SELECT * FROM ({_IMAGE_PAIRS_SQL}) p WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id, entry_index, row_index, name ORDER BY k DESC) = 1
"""


def _record_sql(value_expr: str) -> str:
    return f"""
SELECT x.message_id, x.entry_index, x.row_index,
       coalesce((SELECT CAST(json_group_object(p.name, {value_expr}) AS VARCHAR) FROM ({_LAST_PAIRS_SQL}) p
                 WHERE p.message_id = x.message_id AND p.entry_index = x.entry_index AND p.row_index = x.row_index),
                '{{}}') AS record
FROM ({INSERTED_ROWS_SQL}) x
"""


CDC_AFTER_IMAGE_SQL = _record_sql("p.value")
CDC_AFTER_IMAGE_NULL_AS_EMPTY_SQL = _record_sql("coalesce(p.value, '')")
ORDER_INSERTS_EXTRACT_SQL = f"""
SELECT message_id, entry_index, row_index, json_extract_string(record, '$.id') AS order_id, record
FROM ({CDC_AFTER_IMAGE_SQL}) r
"""
