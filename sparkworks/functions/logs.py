"""Parsing web-server access-log lines (common log format, optional extras)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HOST IDENT USER [dd/Mon/yyyy:HH:MM:SS +hhmm] "REQUEST" STATUS SIZE, then optionally " anything".
ACCESS_LOG_PATTERN = (
    r'(?s)^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] '
    r'"(.*?)" (\d{3}) (\d+|-)( .*)?\z'
)


# Separator for packing the captured fields into one string (a control character).
_SEP = "\u0001"
# Captured groups used: host, time, request, status, size.
_GROUPS = (1, 4, 5, 6, 7)


def referer(line: Column) -> Column:
    """The quoted text right after the size, the page a visitor came from; null for none, "-" or an empty one."""
    after_size = F.regexp_extract(line, ACCESS_LOG_PATTERN, 8)
    page = F.regexp_extract(after_size, r'^ "([^"]*)"', 1)
    return F.when(~page.isin("", "-"), page)


def parse_access_log(df: DataFrame, col: str = "value") -> DataFrame:
    """Add host, ts (UTC), method, endpoint, protocol, status and content_size.

    Lines that do not match the pattern get null in every parsed column. The
    request is split on single spaces; requests of fewer than two tokens give
    null method, endpoint and protocol.

    A single ``regexp_replace`` packs the captured groups into a
    separator-joined string. A matching line always packs to something shorter
    than itself and a line that does not match comes back unchanged, so
    ``packed != line`` tells whether it parsed without a second regex pass
    (filters pushed below this projection repeat only that one pass). A line
    whose fields contain the separator falls back to per-field extraction.
    """
    line = F.col(col)
    packed = F.regexp_replace(line, ACCESS_LOG_PATTERN, _SEP.join(f"${g}" for g in _GROUPS))
    staged = df.withColumn("_packed", packed).withColumn(
        "_ok", F.coalesce(F.col("_packed") != line, F.lit(False))).withColumn(
        "_parts", F.when(F.col("_ok"), F.split(F.col("_packed"), _SEP)))
    fast = F.size(F.col("_parts")) == len(_GROUPS)
    fields = {
        name: F.when(fast, F.get(F.col("_parts"), i)).otherwise(F.regexp_extract(line, ACCESS_LOG_PATTERN, g))
        for i, (name, g) in enumerate(zip(["_host", "_time", "_request", "_status", "_size"], _GROUPS))
    }
    staged = staged.withColumns(fields).withColumn("_tokens", F.split(F.col("_request"), " "))
    ok = F.col("_ok")
    has_request = F.size(F.col("_tokens")) >= 2
    size = F.col("_size")
    parsed = {
        "host": F.when(ok, F.col("_host")),
        "ts": F.when(ok, F.try_to_timestamp(F.col("_time"), F.lit("dd/MMM/yyyy:HH:mm:ss xx"))),
        "method": F.when(ok & has_request, F.get(F.col("_tokens"), 0)),
        "endpoint": F.when(ok & has_request, F.get(F.col("_tokens"), 1)),
        "protocol": F.when(ok & has_request, F.get(F.col("_tokens"), 2)),
        "status": F.when(ok, F.col("_status").try_cast("int")),
        "content_size": F.when(ok & (size != "-"), size.try_cast("bigint")),
    }
    # Emitting the fields through a generator keeps later filters on them (ts,
    # host, endpoint not null) above the parse: Catalyst cannot push a
    # predicate on generated columns below the generator, so the regex runs
    # once per line instead of once more inside every pushed-down filter.
    fields_row = F.struct(*[c.alias(n) for n, c in parsed.items()])
    return staged.select(*df.columns, F.inline(F.array(fields_row)))
