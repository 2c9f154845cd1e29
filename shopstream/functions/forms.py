"""Form-encoded request bodies (``application/x-www-form-urlencoded``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "�"


def first_param_raw(body: Column, name: str) -> Column:
    """Undecoded value of the first parameter called exactly ``name``, else null.

    Parameters are split on ``&``; a parameter's name ends at its first ``=``.  A
    parameter without ``=`` has an empty value.
    """
    params = F.split(body, "&")
    hit = F.try_element_at(F.filter(params, lambda p: F.substring_index(p, "=", 1) == F.lit(name)), F.lit(1))
    eq = F.instr(hit, "=")
    return F.when(hit.isNull(), F.lit(None).cast("string")) \
        .when(eq > 0, F.substr(hit, eq + 1)) \
        .otherwise(F.lit(""))


def _occurrences(text: Column, part: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))) / F.lit(len(part))


def percent_decode(raw: Column) -> Column:
    """``raw`` percent-decoded as UTF-8 with ``+`` as space; null when it cannot be decoded.

    Malformed escapes make ``try_url_decode`` return null; escapes that form invalid UTF-8
    decode to U+FFFD, so the decoded text may hold no more of those than were sent.
    """
    decoded = F.try_url_decode(raw)
    sent = _occurrences(raw, REPLACEMENT_CHAR) + _occurrences(F.upper(raw), "%EF%BF%BD")
    added = decoded.contains(REPLACEMENT_CHAR) & (_occurrences(decoded, REPLACEMENT_CHAR) > sent)
    return F.when(added, F.lit(None).cast("string")).otherwise(decoded)


def query_params(query: Column) -> Column:
    """``array<struct<name, value>>`` of a URL query string, both percent-decoded.

    A null query has no parameters; undecodable names or values become null.
    """
    pairs = F.split(query, "&")
    return F.transform(pairs, lambda p: F.struct(
        percent_decode(F.substring_index(p, "=", 1)).alias("name"),
        percent_decode(F.when(F.instr(p, "=") > 0, F.substr(p, F.instr(p, "=") + 1))
                       .otherwise(F.lit(""))).alias("value")))
