"""Landed JSON vendor responses: verdicts, daily series as bars, coverage.

A response body looks like ``{"Meta Data": {...}, "Time Series (Daily)":
{"YYYY-MM-DD": {"1. open": "..", ..., "5. volume": ".."}, ...}}``. It is
parsed inside the JVM into the days of the series, and a day's values are parsed
only where they are read. A body that is not JSON, not an object, or lacks an
object-valued series member has a null series.
Every step is per row except the explode, so responses spread over tasks
however many belong to one symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.functions.dates import nan_to_null
from tickwork.functions.numbers import whole_number
from tickwork.schema import PRICE_COLUMNS

SERIES_MEMBER = "Time Series (Daily)"
# Inner member names of one day's values, as the vendor sends them.
VENDOR_FIELDS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "volume": "5. volume",
}
BODY_SCHEMA = f"array<struct<`{SERIES_MEMBER}`: map<string, string>>>"
DAY_SCHEMA = "map<string, string>"
STRICT_JSON = {"allowSingleQuotes": "false"}
META_SCHEMA = "struct<`Meta Data`: map<string, string>>"
# Member of the vendor's meta data object that names the ticker.
META_SYMBOL = "2. Symbol"
DAY_KEY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

ACCEPTED, BAD_STATUS, NO_SERIES = "accepted", "bad_status", "no_series"


def with_verdicts(responses: DataFrame) -> DataFrame:
    """Responses plus ``series``, ``accepted`` and ``reject_reason``.

    ``series`` holds a ``key`` (date text) and a ``value`` (JSON text) per day.
    A parser that reads one object ignores text after it, so the body is read as
    an array that must have it as its only element.
    """
    wrapped = F.concat(F.lit("["), F.col("body"), F.lit("]"))
    parsed = responses.withColumn("_parsed", F.when(F.col("status") == 200, F.from_json(wrapped, BODY_SCHEMA, STRICT_JSON)))
    only = F.when(F.size("_parsed") == 1, F.get("_parsed", F.lit(0)).getField(SERIES_MEMBER))
    staged = parsed.withColumn("series", F.map_entries(only)).drop("_parsed")
    reason = F.when(F.col("status") != 200, F.lit(BAD_STATUS)).when(F.col("series").isNull(), F.lit(NO_SERIES))
    return staged.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull())


def each_day_once(series: Column) -> Column:
    """The entries of a series; where a body repeats a date key, its last entry counts."""
    keys = F.transform(series, lambda day: day["key"])
    backwards = F.reverse(keys)
    last = F.filter(F.reverse(series), lambda day, i: F.array_position(backwards, day["key"]) == i + 1)
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), last).otherwise(series)


def payload_validate(responses: DataFrame) -> DataFrame:
    """One verdict per response: response_id, symbol, fetched_at, status, accepted, reject_reason."""
    return with_verdicts(responses).select(
        "response_id", "symbol", "fetched_at", "status", "accepted", "reject_reason"
    )


def rejected_responses(responses: DataFrame) -> DataFrame:
    """The quarantine: rejected responses with their reason and raw body."""
    return with_verdicts(responses).where(~F.col("accepted")).select(
        "response_id", "symbol", "fetched_at", "status", "reject_reason", "body"
    )


def strict_day(text: Column) -> Column:
    """``YYYY-MM-DD`` text to a date; any other text fails the query."""
    return F.when(text.rlike(DAY_KEY_PATTERN), F.to_date(text, "yyyy-MM-dd")).otherwise(
        F.raise_error(F.concat(F.lit("not a YYYY-MM-DD day: "), F.coalesce(text, F.lit("null"))))
    )


def payload_bars(responses: DataFrame) -> DataFrame:
    """Typed bars of accepted responses: one row per (response, date key)."""
    accepted = with_verdicts(responses).where(F.col("accepted"))
    days = accepted.select("response_id", "symbol", "fetched_at", F.explode(each_day_once(F.col("series"))).alias("_day"))
    exploded = days.withColumn("_values", F.from_json("_day.value", DAY_SCHEMA, STRICT_JSON))
    values = F.col("_values")
    return exploded.select(
        "response_id",
        "symbol",
        "fetched_at",
        strict_day(F.col("_day.key")).alias("date"),
        *[nan_to_null(values.getItem(VENDOR_FIELDS[c]).try_cast("double")).alias(c) for c in PRICE_COLUMNS],
        whole_number(values.getItem(VENDOR_FIELDS["volume"])).alias("volume"),
    )


def _coverage(responses: DataFrame) -> DataFrame:
    accepted = with_verdicts(responses).where(F.col("accepted"))
    days = F.transform("series", lambda day: strict_day(day["key"]))
    return accepted.select(
        "response_id",
        "symbol",
        "fetched_at",
        F.size(F.array_distinct(days)).cast("bigint").alias("bars"),
        F.array_min(days).alias("first_date"),
        F.array_max(days).alias("last_date"),
    )


def payload_row_count(responses: DataFrame) -> DataFrame:
    """Bars per accepted response and the first and last day covered, without exploding."""
    return _coverage(responses).drop("fetched_at")


def latest_snapshot_per_symbol(responses: DataFrame) -> DataFrame:
    """Each symbol's newest accepted response by (fetched_at, response_id), and how many it has."""
    counts = _coverage(responses)
    newest = F.struct("response_id", "fetched_at", "bars", "last_date")
    return (
        counts.groupBy("symbol")
        .agg(
            F.max_by(newest, F.struct("fetched_at", "response_id")).alias("_n"),
            F.count(F.lit(1)).alias("accepted_count"),
        )
        .select("symbol", "_n.response_id", "_n.fetched_at", "_n.bars", "_n.last_date", "accepted_count")
    )


def response_outcomes_by_day(responses: DataFrame) -> DataFrame:
    """Responses and distinct symbols per (fetch day, outcome)."""
    verdicts = payload_validate(responses)
    outcome = F.coalesce(F.col("reject_reason"), F.lit(ACCEPTED))
    return verdicts.groupBy(F.to_date("fetched_at").alias("fetched_day"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("responses"), F.count_distinct("symbol").alias("symbols")
    )


def read_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed bare response bodies, one file per response, as response rows.

    Each file is read whole as one text value, so a body of any size stays
    one row, and files spread over tasks. The columns match the responses
    table: ``response_id`` is a 64-bit hash of the file path, ``symbol`` the
    ticker the body's meta data names (null when it names none),
    ``fetched_at`` the file's
    modification time and ``status`` 200, since only completed requests leave
    a body behind.
    """
    files = spark.read.text(path, wholetext=True)
    meta = F.from_json(F.col("value"), META_SCHEMA).getField("Meta Data")
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("response_id"),
        F.upper(F.trim(meta.getItem(META_SYMBOL))).alias("symbol"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.lit(200).alias("status"),
        F.col("value").alias("body"),
    )
