"""Loading user profiles from landed responses of a random-user API."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sparkworks.functions import json as J
from sparkworks.functions.scalar import utc_day
from sparkworks.operators.validation import outcome, read_outcomes
from sparkworks.session import checkpoint_root, scratch_dir
from sparkworks.sources.files import (
    MICROS_FORMAT, bulk_append, ensure_table, scan_csv_schema, scan_json, sink_csv, write_table,
)
from sparkworks.sources.folders import matching
from sparkworks.sources.tables import read_table

# The declared part of a response that the load uses: target column -> path in one result.
PROFILE_PATHS = {
    "firstname": "$.name.first",
    "lastname": "$.name.last",
    "country": "$.location.country",
    "username": "$.login.username",
    "password": "$.login.password",
    "email": "$.email",
}
PROFILE_COLUMNS = list(PROFILE_PATHS)
USERS_SCHEMA = StructType([StructField(c, StringType(), False) for c in PROFILE_COLUMNS])

_VALID_BODY = ("CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' "
               "THEN body END")
_FIELDS_SQL = ",\n       ".join(
    f"json_extract_string(obj, '$.results[' || i || ']{p[1:]}') AS {c}" for c, p in PROFILE_PATHS.items())
_CHECKS_SQL = " AND ".join(
    f"json_type(obj, '$.results[' || i || ']{p[1:]}') = 'VARCHAR'" for p in PROFILE_PATHS.values())

# Every result of each usable response as a candidate, with its position.
_CANDIDATES_SQL = f"""
WITH j AS (SELECT request_id, status, {_VALID_BODY} AS obj FROM user_payloads),
r AS (SELECT *, CASE WHEN json_type(obj, '$.results') = 'ARRAY' THEN json_array_length(obj, '$.results') END AS nres
      FROM j WHERE status = 200 AND obj IS NOT NULL),
c AS (SELECT request_id, obj, unnest(range(CAST(nres AS BIGINT))) AS i FROM r WHERE nres > 0)
SELECT request_id, CAST(i AS INTEGER) AS pos,
       {_FIELDS_SQL}
FROM c WHERE {_CHECKS_SQL}
"""

# Profiles loaded from the first result of each passing response.
USER_PROFILE_LOAD_SQL = f"""
SELECT request_id, {", ".join(PROFILE_COLUMNS)} FROM ({_CANDIDATES_SQL}) WHERE pos = 0
"""

# Profiles from every result of each usable response.
USER_PROFILES_ALL_RESULTS_SQL = f"""
SELECT request_id, pos, {", ".join(PROFILE_COLUMNS)} FROM ({_CANDIDATES_SQL})
"""

# The loaded profiles without their request id.
USER_PROFILES_CSV_EXPORT_SQL = f"""
SELECT {", ".join(PROFILE_COLUMNS)} FROM ({_CANDIDATES_SQL}) WHERE pos = 0
"""

# One current profile per username over all passing responses.
USER_DIRECTORY_SQL = f"""
SELECT username, arg_max(firstname, seen) AS firstname, arg_max(lastname, seen) AS lastname, arg_max(country, seen) AS country,
       arg_max(email, seen) AS email, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS responses
FROM (SELECT c.*, p.fetched_at, (p.fetched_at, request_id) AS seen FROM ({USER_PROFILE_LOAD_SQL}) c JOIN user_payloads p USING (request_id))
GROUP BY username
"""


def _profile(result: Column) -> dict[str, Column]:
    return {c: J.string_at(result, p) for c, p in PROFILE_PATHS.items()}


def _missing(fields: dict[str, Column]) -> Column:
    missing = F.lit(False)
    for col in fields.values():
        missing = missing | col.isNull()
    return missing


def checked_responses(payloads: DataFrame, *keep: str) -> DataFrame:
    """Responses with their results array and response-level reason, and the columns to ``keep``.

    Reasons, first failing wins: 'http_status' (not 200), 'malformed' (null,
    empty or not a JSON object), 'no_result' (results absent or empty).
    """
    v = J.parse(F.col("body"))
    results = F.try_variant_get(v, "$.results", "array<variant>")
    reason = (F.when(F.col("status") != 200, F.lit("http_status"))
              .when(F.col("body").isNull() | (F.col("body") == "") | ~J.is_object(v), F.lit("malformed"))
              .when(F.coalesce(F.size(results), F.lit(0)) <= 0, F.lit("no_result")))
    return payloads.select("request_id", *keep, results.alias("results"), reason.alias("reason"))


def first_result_profiles(payloads: DataFrame, *keep: str) -> DataFrame:
    """One row per response: request_id, the columns to ``keep``, the six fields of its first result, and
    reason (null when it passes; 'missing_field' when a field is absent, null or not text)."""
    checked = checked_responses(payloads, *keep)
    fields = _profile(F.get(F.col("results"), 0))
    reason = F.coalesce(F.col("reason"), F.when(_missing(fields), F.lit("missing_field")))
    return checked.select("request_id", *keep, *[c.alias(n) for n, c in fields.items()], reason.alias("reason"))


def all_result_profiles(payloads: DataFrame) -> DataFrame:
    """One row per candidate result of the usable responses, plus one row per
    rejected response (null pos): request_id, pos, the six fields and reason
    (null when the candidate passes). The body is parsed once."""
    checked = checked_responses(payloads)
    each = checked.select(
        "request_id", "reason",
        F.posexplode_outer(F.when(F.col("reason").isNull(), F.col("results"))).alias("pos", "_r"))
    fields = _profile(F.col("_r"))
    reason = F.coalesce(F.col("reason"), F.when(_missing(fields), F.lit("missing_field")))
    return each.select("request_id", F.col("pos").cast("int"), *[c.alias(n) for n, c in fields.items()],
                       reason.alias("reason"))


def user_profile_load(spark: SparkSession, base_dir: str, table: str = "users",
                      location: str | None = None, hash_columns: Sequence[str] = ()) -> DataFrame:
    """Load profiles from the first result of each passing response into a users
    table with six required text columns.

    Creates the table if absent, quarantines rejected responses with their
    reason next to it, appends the passing rows (the same person in several
    responses gives several rows) and returns this load's rows. Columns named
    in ``hash_columns`` (the password, say) are stored as SHA-256 hex digests
    instead of as given. A new table lies at ``location``, by default in the shared
    checkpoint folder.
    """
    loc = location or f"{checkpoint_root(spark)}/sparkworks/tables/{table}"
    ensure_table(spark, table, USERS_SCHEMA, f"{loc}/table")
    checked = first_result_profiles(read_table(spark, base_dir, "user_payloads", spread=True))
    batch = f"{loc}/batch-{uuid.uuid4().hex[:8]}"
    write_table(checked, batch)
    staged = spark.read.parquet(batch)
    write_table(staged.filter(F.col("reason").isNotNull()).select("request_id", "reason"), f"{loc}/rejects",
                mode="append")
    passed = staged.filter(F.col("reason").isNull()).select("request_id", *PROFILE_COLUMNS)
    if hash_columns:
        passed = passed.withColumns({c: F.sha2(F.col(c), 256) for c in hash_columns})
    bulk_append(passed, table)
    return passed


def user_profiles_all_results(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profiles from every result of each usable response; rejected responses and
    results are quarantined with their reasons."""
    out = out_dir or scratch_dir(spark, "user_results")
    rows = all_result_profiles(read_table(spark, base_dir, "user_payloads", spread=True))
    # One pass writes both outputs: outcome=valid (profiles) and outcome=rejected (with reasons).
    write_table(rows.withColumn("outcome", outcome(F.col("reason"))), out, partition_by=["outcome"])
    passed, _ = read_outcomes(spark, out)
    return passed.select("request_id", "pos", *PROFILE_COLUMNS)


def user_profiles_csv_export(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Overwrite a headerless CSV file with the loaded profiles (no index column)
    and return it read back as six text columns."""
    out = target or scratch_dir(spark, "users_csv")
    rows = first_result_profiles(read_table(spark, base_dir, "user_payloads", spread=True))
    sink_csv(rows.filter(F.col("reason").isNull()).select(*PROFILE_COLUMNS), out, header=False)
    return scan_csv_schema(spark, out, USERS_SCHEMA)


# What a landed response file holds, and what a day's responses say about a username.
LANDED_SCHEMA = "request_id long, fetched_at timestamp, status int, body string"
SIGHTINGS_SCHEMA = ("username string, latest struct<fetched_at:timestamp,request_id:bigint,firstname:string,lastname:string,"
                    "country:string,email:string>, first_seen timestamp, responses long")


def land_responses(payloads: DataFrame, landing: str) -> None:
    """Write API responses as JSON lines, one folder (``day=``) per UTC date of ``fetched_at``."""
    rows = payloads.select("request_id", "fetched_at", "status", "body", utc_day(F.col("fetched_at")).alias("day"))
    rows.repartitionByRange("day", "request_id").write.partitionBy("day").option(
        "timestampFormat", MICROS_FORMAT).json(landing)


def load_day(spark: SparkSession, folder: str, out: str) -> None:
    """Take the responses of one landed folder into the directory at ``out``.

    Each folder leaves its own sightings, one row per username, and its own rejects.
    Loading it again replaces them, so the order and number of loads make no difference.
    """
    name = folder.rstrip("/").rsplit("/", 1)[-1]
    landed = scan_json(spark, folder, LANDED_SCHEMA, timestampFormat=MICROS_FORMAT)
    staged = scratch_dir(spark, "responses")
    write_table(first_result_profiles(landed, "fetched_at").drop("password"), staged)
    checked = spark.read.parquet(staged)
    write_table(checked.where("reason IS NOT NULL").select("request_id", "reason"), f"{out}/rejects/{name}")
    latest = F.max(F.struct("fetched_at", "request_id", "firstname", "lastname", "country", "email"))
    write_table(checked.where("reason IS NULL").groupBy("username").agg(
        latest.alias("latest"), F.min("fetched_at").alias("first_seen"), F.count(F.lit(1)).alias("responses")),
        f"{out}/sightings/{name}")


def read_directory(spark: SparkSession, out: str) -> DataFrame:
    """The current profile of every username over all folders loaded so far."""
    sightings = spark.read.schema(SIGHTINGS_SCHEMA).parquet(f"{out}/sightings")
    merged = sightings.groupBy("username").agg(F.max("latest").alias("latest"), F.min("first_seen").alias("first_seen"),
                                               F.sum("responses").alias("responses"))
    return merged.select("username", *[f"latest.{c}" for c in ("firstname", "lastname", "country", "email")], "first_seen",
                         F.col("latest.fetched_at").alias("last_seen"), "responses")


def user_directory(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the API responses by day, load day after day, and return the directory with
    one current profile per username. Passwords are not kept."""
    out = out_dir or scratch_dir(spark, "user_directory")
    landing = scratch_dir(spark, "landed_responses")
    land_responses(read_table(spark, base_dir, "user_payloads"), landing)
    for folder in matching(spark, f"{landing}/day=*"):
        load_day(spark, folder, out)
    return read_directory(spark, out)
