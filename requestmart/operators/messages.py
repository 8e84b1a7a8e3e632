"""Stream message encoding, decoding and quarantine.

The same functions serve batch and streaming DataFrames. Decoding is built
from Spark's JSON functions, so it runs on the executors with no Python.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestmart import schema as S
from requestmart.functions.timecalc import iso_utc_literal, iso_utc_text, partition_day_text

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in S.BUSINESS_COLUMNS]
    + [T.StructField("streamed_at_utc", T.StringType(), True)]
)

_PAYLOAD = "__payload"
_OK = "__decodable"


def encode_messages(records: DataFrame, dataset_id: str, streamed_at: datetime) -> DataFrame:
    """One JSON payload per record: its non-NULL fields, dataset id and stream time.

    Nested fields stay nested; NULL fields are left out; non-ASCII text is
    written as is.
    """
    payload = F.struct(
        *[F.col(c) for c in records.columns],
        F.lit(dataset_id).alias("source_dataset_id"),
        F.lit(iso_utc_literal(streamed_at)).alias("streamed_at_utc"),
    )
    return records.select(F.to_json(payload, {"ignoreNullFields": "true"}).alias("value"))


def payload_text(data: Column) -> Column:
    """UTF-8 text of the payload, NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))


def parse_payload(text: Column) -> Column:
    """The fields of a text that is exactly one valid JSON object (``{}`` included), else NULL.

    Spark's parser stops at the end of the first value. Read as the only
    element of an array and as a field of an object, the text fails if
    anything else follows, or if it holds what JSON doesn't allow.
    """
    strict = {"allowSingleQuotes": "false"}
    one = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(PAYLOAD_SCHEMA), strict)
    alone = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when((F.size(one) == 1) & alone, F.get(one, F.lit(0)))


def with_decode_flag(messages: DataFrame) -> DataFrame:
    parsed = messages.withColumn(_PAYLOAD, parse_payload(payload_text(F.col("data"))))
    return parsed.withColumn(_OK, F.col(_PAYLOAD).isNotNull())


def decode_messages(messages: DataFrame, dataset_id: str, received_at: datetime | None = None) -> DataFrame:
    """The 22 staging text columns of every decodable delivery.

    Business fields keep the text as sent; missing fields and JSON nulls are
    NULL. The dataset id is the configured one whatever the payload says; the
    partition day is the first ten characters of the creation text; the
    extract time is the payload's stream time, or the receipt time when it is
    missing or empty.
    """
    return with_decode_flag(messages).where(F.col(_OK)).select(*staging_columns(dataset_id, received_at))


def staging_columns(dataset_id: str, received_at: datetime | None) -> list[Column]:
    """The 22 staging text columns from a parsed payload, all NULL where nothing could be decoded."""
    receipt = (
        F.lit(iso_utc_literal(received_at)) if received_at is not None else iso_utc_text(F.current_timestamp())
    )
    p = F.col(_PAYLOAD)
    cols = {c: p[c] for c in S.BUSINESS_COLUMNS}
    cols["source_dataset_id"] = F.when(F.col(_OK), F.lit(dataset_id))
    cols["source_partition_date"] = partition_day_text(p["created_date"])
    cols["etl_extracted_at_utc"] = F.when(F.col(_OK), F.coalesce(F.nullif(p["streamed_at_utc"], F.lit("")), receipt))
    return [cols[c].alias(c) for c in S.RAW_COLUMNS]


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Deliveries whose payload cannot be decoded, copied unchanged."""
    flagged = with_decode_flag(messages)
    return flagged.where(~F.col(_OK)).select("message_id", "publish_time", "data")


# A JSON string that isn't a field's name, with all names before it.
_NAME_OR_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_TEXT_VALUE = rf'\G([^"]*+(?:{_NAME_OR_TEXT}\s*+:[^"]*+)*+){_NAME_OR_TEXT}'
_LANDED_FIELDS = [*S.BUSINESS_COLUMNS, "streamed_at_utc"]


def payload_fields(text: Column) -> Column:
    """The top-level fields of a JSON object, whatever they are called: an array of ``name`` and ``kind``.

    ``kind`` is ``text``, ``other`` (numbers, truth values, nested ones) or NULL for a JSON null. Of a name that
    is repeated, the last value counts.
    """
    # Read as a map of texts, strings and numbers look alike; so every string is first replaced by one letter.
    values = F.from_json(F.regexp_replace(text, _TEXT_VALUE, '$1"s"'), "map<string, string>")
    kind = lambda v: F.when(v == "s", "text").when(v.isNotNull(), "other")
    in_order = F.array_sort(F.transform(F.map_entries(values), lambda e, i: F.struct(e["key"].alias("name"), i.alias("i"), kind(e["value"]).alias("kind"))))
    last_of_name = lambda fields: F.filter(fields, lambda e, i: ~F.get(fields, i + 1)["name"].eqNullSafe(e["name"]))
    # Inside the array, the sorted fields have a name; otherwise they would be made again for each of them.
    return F.get(F.transform(F.array(in_order), last_of_name), F.lit(0))


def payload_field_profile(messages: DataFrame) -> DataFrame:
    """Which fields the payloads of decodable messages have, and how often they are null or no text.

    Copies of a message count once. The fields that landing uses are listed even if no message has them.
    """
    fields = with_decode_flag(messages).where(F.col(_OK)).select("message_id", "publish_time", payload_fields(payload_text(F.col("data"))).alias("fields"))
    single = fields.groupBy("message_id").agg(F.first("publish_time").alias("publish_time"), F.first("fields").alias("fields"))
    seen = single.select("publish_time", F.inline("fields")).select(F.col("name").alias("field_name"), "kind", "publish_time", F.lit(1).alias("n"))
    landed = messages.sparkSession.createDataFrame([(c, None, None, 0) for c in _LANDED_FIELDS], seen.schema)
    return seen.union(landed).groupBy("field_name").agg(
        F.sum("n").alias("messages"), F.count_if((F.col("n") == 1) & F.col("kind").isNull()).alias("null_values"),
        F.count_if(F.col("kind") == "other").alias("non_text_values"), F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
    ).withColumn("is_landed", F.col("field_name").isin(_LANDED_FIELDS))
