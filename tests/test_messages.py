"""Payload decoding, quarantine and encoding."""

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from requestmart import schema as S
from requestmart.operators.messages import decode_messages, encode_messages, quarantine_messages

R = datetime(2024, 1, 2, 5, 0, tzinfo=timezone.utc)

# Payloads made up for the test.
GOOD = {"unique_key": "1", "created_date": "2024-01-01T10:59:00.000", "agency": "AG1", "incident_zip": "00083",
        "latitude": "40.7", "extra": {"a": 1}, "source_dataset_id": "events",
        "streamed_at_utc": "2024-01-02T05:00:00+00:00"}
PAYLOADS = [
    ("m1", json.dumps(GOOD).encode()),
    ("m1", json.dumps(GOOD).encode()),
    ("m2", json.dumps({"unique_key": "2", "created_date": ""}).encode()),
    ("m3", json.dumps({"unique_key": "3", "streamed_at_utc": ""}).encode()),
    ("m4", b"{}"),
    ("m5", "{\"unique_key\": \"é中\", \"city\": null, \"location\": {\"x\": 1}}".encode("utf-8")),
    ("b1", b"{bad"),
    ("b2", b"[1]"),
    ("b3", b"null"),
    ("b4", b""),
    ("b5", b"   "),
    ("b6", b"\xff\xfe{\"unique_key\": \"1\"}"),
    ("b7", b"{\"unique_key\": \"4"),
    ("b8", b"\"text\""),
    ("b9", b"{\"a\": 1} trailing"),
]


def messages(spark):
    rows = [(mid, datetime(2024, 1, 2, tzinfo=timezone.utc), data) for mid, data in PAYLOADS]
    return spark.createDataFrame(rows, S.MESSAGE_SCHEMA)


def test_decode_and_quarantine_split_every_delivery(spark):
    msgs = messages(spark)
    good = decode_messages(msgs, "sr7k-q2vd", R)
    bad = quarantine_messages(msgs)
    assert good.columns == list(S.RAW_COLUMNS)
    assert good.count() + bad.count() == len(PAYLOADS)
    assert sorted(r.message_id for r in bad.collect()) == [f"b{i}" for i in range(1, 10)]
    rows = {r.unique_key: r for r in good.collect()}
    one = rows["1"]
    assert (one.incident_zip, one.source_partition_date, one.source_dataset_id) == ("00083", "2024-01-01", "sr7k-q2vd")
    assert one.etl_extracted_at_utc == "2024-01-02T05:00:00+00:00"
    assert rows["2"].source_partition_date is None
    assert rows["3"].etl_extracted_at_utc == "2024-01-02T05:00:00.000000+00:00"
    assert rows[None].created_date is None and rows[None].source_dataset_id == "sr7k-q2vd"
    assert rows["é中"].city is None
    assert good.where(F.col("unique_key") == "1").count() == 2


def test_quarantine_keeps_bytes(spark):
    bad = {r.message_id: bytes(r.data) for r in quarantine_messages(messages(spark)).collect()}
    assert bad["b6"] == b"\xff\xfe{\"unique_key\": \"1\"}"


def test_encode_round_trip(spark):
    rows = [("1", "2024-01-01T10:59:00.000", None, "São Paulo 中", ("40.7", None, '{"a": 1}'))]
    schema = "unique_key string, created_date string, closed_date string, city string, " \
             "location struct<latitude:string,longitude:string,human_address:string>"
    src = spark.createDataFrame(rows, schema)
    value = encode_messages(src, "sr7k-q2vd", datetime(2024, 7, 1, tzinfo=timezone.utc)).first().value
    assert "São Paulo 中" in value
    assert json.loads(value) == {
        "unique_key": "1", "created_date": "2024-01-01T10:59:00.000", "city": "São Paulo 中",
        "location": {"latitude": "40.7", "human_address": '{"a": 1}'},
        "source_dataset_id": "sr7k-q2vd", "streamed_at_utc": "2024-07-01T00:00:00.000000+00:00",
    }
    msgs = spark.createDataFrame([("x", None, value.encode("utf-8"))], S.MESSAGE_SCHEMA)
    back = decode_messages(msgs, "other", R).first()
    assert (back.unique_key, back.city, back.closed_date, back.source_dataset_id) == ("1", "São Paulo 中", None, "other")


def test_table_round_trip(spark, data_root):
    """Encoding every upstream row and decoding it again gives back its fields exactly."""
    from requestmart import queries

    data_dir = f"{data_root}/odd"
    source = queries.source(spark, data_dir)
    encoded = queries.encode_messages(spark, data_dir)
    msgs = encoded.select(
        F.lit("m").alias("message_id"), F.lit(None).cast("timestamp").alias("publish_time"),
        F.col("value").cast("binary").alias("data"),
    )
    decoded = decode_messages(msgs, "sr7k-q2vd", R)
    assert quarantine_messages(msgs).count() == 0
    want = source.select(
        *S.BUSINESS_COLUMNS,
        F.lit("sr7k-q2vd").alias("source_dataset_id"),
        F.substring(F.nullif(F.col("created_date"), F.lit("")), 1, 10).alias("source_partition_date"),
        F.lit("2024-07-01T00:00:00.000000+00:00").alias("etl_extracted_at_utc"),
    )
    assert decoded.exceptAll(want).count() == 0 and want.exceptAll(decoded).count() == 0


def test_only_one_valid_object_is_decodable(spark):
    from requestmart.operators.messages import quarantine_messages

    # Made up: payloads damaged in ways that lenient parsers accept.
    good = ['{"unique_key": "1"}', ' {} ', '{"unique_key": "a}{b"}', '{"extra": {"n": [1, 2]}}']
    bad = ["{'unique_key': '1'}", '{"a": 1}{"b": 2}', '{"a": 1}}', '{"a": 1} oops }', '{"unique_key": "a\tb"}', "[1]", "null", "", "{"]
    df = spark.createDataFrame([(str(i), None, bytearray(x.encode())) for i, x in enumerate(good + bad)],
                               "message_id string, publish_time timestamp, data binary")
    kept = sorted(int(r.message_id) for r in quarantine_messages(df).collect())
    assert kept == list(range(len(good), len(good) + len(bad)))


def test_messages_stream_reads_a_folder_of_part_files(spark, scratch, data_root):
    from requestmart import queries

    table = queries.messages_table(spark, f"{data_root}/sf0.001")
    table.repartition(3).write.parquet(f"{scratch}/request_messages.parquet")
    queries.stream_staging_table(spark, f"{data_root}/sf0.001").write.parquet(f"{scratch}/stream_staging.parquet")
    landed = queries.stream_land_messages(spark, scratch)
    assert landed.count() == queries.decode_request_messages(spark, scratch).count() > 0


def test_payload_field_profile(spark):
    from requestmart.operators.messages import payload_field_profile

    # Made-up payloads with fields that landing doesn't know.
    payloads = ['{"unique_key": "1", "city": null, "n": 1, "new:\\"x": "a:b"}', '{"unique_key": 7, "n": "1", "t": true}',
                '{"d": "first", "d": null, "e": null, "e": {"f": 1, "f": "s"}}', '{"location": {"x": "s", "y": []}, "": "s", "é": "\\u0073"}',
                '{"long": "' + 'x\\n' * 20_000 + '"}', "{}", "[1]", '{"bad"']
    rows = [(str(i), datetime(2024, 1, i + 1, tzinfo=timezone.utc), bytearray(p.encode())) for i, p in enumerate(payloads)]
    found = payload_field_profile(spark.createDataFrame(rows + rows[:3], S.MESSAGE_SCHEMA).repartition(4))
    assert found.columns == ["field_name", "messages", "null_values", "non_text_values", "first_seen", "last_seen", "is_landed"]
    got = {r["field_name"]: tuple(r)[1:4] for r in found.collect() if r["messages"]}
    want = {}
    for payload in payloads[:6]:
        for name, value in json.loads(payload).items():
            n, nulls, others = want.get(name, (0, 0, 0))
            want[name] = (n + 1, nulls + (value is None), others + (value is not None and not isinstance(value, str)))
    assert got == want
    landed = {r["field_name"]: r for r in found.where("is_landed").collect()}
    assert len(landed) == 20 and landed["agency"]["messages"] == 0 and landed["agency"]["first_seen"] is None
    assert (landed["unique_key"]["first_seen"].day, landed["unique_key"]["last_seen"].day) == (1, 2)
