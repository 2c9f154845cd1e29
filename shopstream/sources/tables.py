"""The raw input tables, one Parquet dataset each under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_RECORDS_SCHEMA = "topic string, bus_partition int, bus_offset bigint, bus_ts timestamp, value string"
CAPTURED_REQUESTS_SCHEMA = "request_id bigint, received_ms bigint, body string"
CHANGE_MESSAGES_SCHEMA = ("message_id bigint, fetched_at timestamp, entries array<struct<entry_type:string,"
                          "schema_name:string,table_name:string,execute_ms:bigint,payload:string>>")
SEEN_DEVICES_SCHEMA = "set_key string, member string"
REPORT_REQUESTS_SCHEMA = "request_id bigint, received_at timestamp, path string, query string"
MOCK_RUNS_SCHEMA = ("run_id bigint, app_id string, start_date string, end_date string, "
                    "startup_num bigint, random_key bigint")
OPTION_WEIGHTS_SCHEMA = "group_name string, option_value string, weight int"

SCHEMAS = {
    "log_records": LOG_RECORDS_SCHEMA,
    "captured_requests": CAPTURED_REQUESTS_SCHEMA,
    "change_messages": CHANGE_MESSAGES_SCHEMA,
    "seen_devices": SEEN_DEVICES_SCHEMA,
    "report_requests": REPORT_REQUESTS_SCHEMA,
    "mock_runs": MOCK_RUNS_SCHEMA,
    "option_weights": OPTION_WEIGHTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name``; known tables are read with their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
