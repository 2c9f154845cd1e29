"""Append streams, stopped and started again: the same rows as the batch jobs, none lost or repeated."""

import time

import pytest

from helpers import rows
from shopstream.operators import changes, intake, launches
from shopstream.plans.changes import extract_order_inserts
from shopstream.sources.tables import SCHEMAS, read_table
from shopstream.streaming import common, intake_stream, orders_stream, parse_stream


def records(df):
    return sorted(map(str, rows(df)))


def expected(name, table):
    if name == "captured_requests":
        return intake.stamped_logs(table).select("request_id", "topic", "value"), intake.rejected_requests(table)
    if name == "log_records":
        return launches.valid_launches(table).select(*parse_stream.LAUNCH_OUTPUT), launches.startup_rejects(table)
    return extract_order_inserts(changes.change_entries(table))


@pytest.mark.parametrize("name, order, start, read, read_rejects", [
    ("captured_requests", "request_id", intake_stream.start_intake_stream, intake_stream.read_accepted, intake_stream.read_quarantine),
    ("log_records", "bus_ts", parse_stream.start_parse_stream, parse_stream.read_parsed, parse_stream.read_quarantine),
    ("change_messages", "message_id", orders_stream.start_orders_stream, orders_stream.read_orders, orders_stream.read_quarantine),
])
def test_restarts_lose_and_repeat_nothing(spark, data_dir, tmp_path, name, order, start, read, read_rejects):
    table = read_table(spark, f"{data_dir}/sf0.001", name)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    parts = table.randomSplit([0.4, 0.3, 0.3], 7)
    assert read(spark, out).count() == 0
    for k, part in enumerate(parts):
        part.orderBy(order).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(1.1)
        query = start(spark, common.file_stream(spark, landing, SCHEMAS[name]), out, common.DRAIN)
        common.run_to_end(query)
        if k == 1:  # without the mark of its end, this batch counts as cut short and is done again
            for file in (tmp_path / "out" / "_checkpoint" / "commits").glob("*1*"):
                file.unlink()
    accepted, rejected = expected(name, table)
    assert records(read(spark, out)) == records(accepted)
    found = read_rejects(spark, out)
    assert records(found.select(*[c for c in rejected.columns if c in found.columns])) == records(rejected.select(*[c for c in rejected.columns if c in found.columns]))
    assert accepted.count() > 0
