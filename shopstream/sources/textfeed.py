"""The change feed delivered as text: one JSON envelope with a fetch's entries on each line.

Lines that can't be read as an envelope are kept aside, and the rest of the feed goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.sources.tables import CHANGE_MESSAGES_SCHEMA
from shopstream.streaming import common

LANDED_SCHEMA = f"{CHANGE_MESSAGES_SCHEMA}, line string, outcome string"


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """``lines`` (``value``) as change messages with ``outcome``: ``message``, or ``unreadable`` with its ``line``.

    An envelope is a JSON object with ``message_id`` and ``entries``; blank lines are left out.
    """
    parsed = F.from_json("value", f"{CHANGE_MESSAGES_SCHEMA}, _corrupt string", {"columnNameOfCorruptRecord": "_corrupt"})
    found = lines.where(F.trim("value") != "").select("value", parsed.alias("m"))
    readable = F.col("m._corrupt").isNull() & F.col("m.message_id").isNotNull() & F.col("m.entries").isNotNull()
    return found.select(*[F.when(readable, F.col(f"m.{c}")).alias(c) for c in ("message_id", "fetched_at", "entries")],
                        F.when(~readable, F.col("value")).alias("line"), F.when(readable, "message").otherwise("unreadable").alias("outcome"))


def start_text_feed(spark: SparkSession, folder: str, out_root: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream the text files landing in ``folder`` into ``out_root/messages``, each line once."""
    return common.append(parse_envelopes(spark.readStream.text(folder)), f"{out_root}/messages", ["outcome"],
                         f"{out_root}/_checkpoint", trigger)


def stream_messages(spark: SparkSession, out_root: str) -> DataFrame:
    """The landed messages as a stream, for the jobs that follow the change feed."""
    return common.file_stream(spark, f"{out_root}/messages", LANDED_SCHEMA, files_per_batch=100) \
        .where(F.col("outcome") == "message").select("message_id", "fetched_at", "entries")


def read_unreadable(spark: SparkSession, out_root: str) -> DataFrame:
    return common.read_appended(spark, f"{out_root}/messages", LANDED_SCHEMA).where(F.col("outcome") == "unreadable").select("line")
