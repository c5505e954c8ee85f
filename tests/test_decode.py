import json

from hypothesis import given, settings as hsettings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pointerflow.functions import codec
from pointerflow.operators import positions
from tests.helpers import BASE_MS, position, topic

# Message values below are made up for the test: valid, partly bad and broken JSON.
CASES = [
    ('{"timestamp":1,"x":2,"y":3,"z":9}', (1, 2, 3), None),
    ('{"timestamp":1,"x":2}', (1, 2, None), "bad_y"),
    ('{"timestamp":1,"x":2.5,"y":3}', (1, None, 3), "bad_x"),
    ('{"timestamp":1,"x":"2","y":3}', (1, None, 3), "bad_x"),
    ('{"timestamp":1,"x":3000000000,"y":3}', (1, None, 3), "bad_x"),
    ('{"timestamp":1,"x":null,"y":3}', (1, None, 3), "bad_x"),
    ('{"timestamp":1,"x":1e3,"y":3}', (1, None, 3), "bad_x"),
    ('{"timestamp":1772413381.5,"x":2,"y":3}', (None, 2, 3), "bad_timestamp"),
    ('{"timestamp":"1772413381000","x":2,"y":3}', (None, 2, 3), "bad_timestamp"),
    ('{"timestamp":9223372036854775808,"x":2,"y":3}', (None, 2, 3), "bad_timestamp"),
    ('{"y":3,"x":-2147483648, "timestamp" : 9223372036854775807}', (9223372036854775807, -2147483648, 3), None),
    ('{"timestamp": 17729543727', (None, None, None), "not_json"),
    ("{'timestamp':1,'x':2,'y':3}", (None, None, None), "not_json"),
    ('{"timestamp":1,"x":NaN,"y":3}', (None, None, None), "not_json"),
    ("nope", (None, None, None), "not_json"),
    ("", (None, None, None), "not_json"),
    ("[1, 2]", (None, None, None), "not_json"),
    ("5", (None, None, None), "not_json"),
    (None, (None, None, None), "null_value"),
]


def test_decode_and_quarantine_cases(spark):
    rows = [("k", v, 0, i, 1000 + i) for i, (v, _, _) in enumerate(CASES)]
    raw = topic(spark, rows)
    dec = {r["offset"]: (r["timestamp"], r["x"], r["y"]) for r in positions.decode_positions(raw).collect()}
    why = {r["offset"]: r["reason"] for r in positions.quarantine(raw).collect()}
    for i, (v, expected, reason) in enumerate(CASES):
        assert dec[i] == expected, v
        assert why[i] == reason, v


def test_stream_name_keeps_key_text_or_uses_partition(spark):
    raw = topic(spark, [("PTR-Ab ", '{"timestamp":1,"x":1,"y":1}', 3, 0, 0),
                        (None, '{"timestamp":1,"x":1,"y":1}', 7, 1, 0)])
    names = sorted(r["stream"] for r in positions.decode_positions(raw).collect())
    assert names == ["PTR-Ab ", "p7"]


def test_valid_and_quarantine_partition_the_input(spark):
    rows = [("k", v, 0, i, i) for i, (v, _, _) in enumerate(CASES)]
    raw = topic(spark, rows)
    valid = {r["offset"] for r in positions.valid_positions(positions.decode_positions(raw)).collect()}
    rejected = {r["offset"] for r in positions.quarantine(raw).where("reason is not null").collect()}
    assert valid.isdisjoint(rejected)
    assert valid | rejected == set(range(len(CASES)))


ints32 = st.integers(-(2**31), 2**31 - 1)


@hsettings(max_examples=25, deadline=None)
@given(ts=st.integers(-(2**63), 2**63 - 1), x=ints32, y=ints32, spaces=st.sampled_from(["", " ", "  "]),
       order=st.permutations(["timestamp", "x", "y"]))
def test_decoding_ignores_spacing_and_order_and_undoes_encoding(spark, ts, x, y, spaces, order):
    vals = {"timestamp": ts, "x": x, "y": y}
    text = "{" + ("," + spaces).join(f'"{k}":{spaces}{vals[k]}' for k in order) + "}"
    df = spark.createDataFrame([(text,)], "v string")
    out = df.select(codec.decode_position_value(F.col("v").cast("binary")).alias("j")).first()["j"]
    assert (out["timestamp"], out["x"], out["y"]) == (ts, x, y)
    enc = df.select(codec.encode_position_value(F.lit(ts), F.lit(x), F.lit(y)).alias("b")).first()["b"]
    assert json.loads(bytes(enc)) == vals
    assert bytes(enc).decode() == '{"timestamp": %d, "x": %d, "y": %d}' % (ts, x, y)


def test_gesture_values_keep_only_json_strings(spark):
    # Gesture messages made up for the test.
    vals = ['{"type": "gesture", "gesture": "Circle ", "timestamp": 5}',
            '{"type": "gesture", "gesture": 5, "timestamp": 5}',
            '{"type": "heartbeat", "timestamp": 5}',
            '{"type": "gesture", "gesture": "zigzag\\t", "timestamp": 5.5}',
            '{"type": "gesture"']
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [tuple(r["g"]) for r in df.select(codec.decode_gesture_value(F.col("v").cast("binary")).alias("g")).collect()]
    assert got == [("gesture", "Circle ", 5), ("gesture", None, 5), ("heartbeat", None, 5),
                   ("gesture", "zigzag\t", None), (None, None, None)]


def test_gesture_encoding_escapes_names(spark):
    df = spark.createDataFrame([('say "hi"\\', 7)], "g string, t bigint")
    b = df.select(codec.encode_gesture_value(F.col("g"), F.col("t")).alias("b")).first()["b"]
    assert json.loads(bytes(b)) == {"type": "gesture", "gesture": 'say "hi"\\', "timestamp": 7}


def test_each_message_is_parsed_once(spark):
    valid = positions.valid_positions(positions.decode_positions(topic(spark, [("d", position(1, 2, 3), 0, 0, 0)])))
    assert valid._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    assert [(r["timestamp"], r["x"], r["y"]) for r in valid.collect()] == [(1, 2, 3)]


def test_copies_are_equal_in_every_byte_and_keep_their_values(spark):
    usual, spaced, more = position(BASE_MS, 1, 2), '{"timestamp":%d,"x":1,"y":2}' % BASE_MS, position(BASE_MS, 1, '2, "z": 3')
    sent = [("a", usual, 0, 3, 5), ("a", usual, 1, 0, 4), ("a", spaced, 0, 4, 6), ("a", spaced, 0, 5, 7), ("a", more, 0, 6, 8),
            (None, usual, 1, 7, 9), (None, usual, 2, 1, 9), ("b", usual, 0, 8, 9)]
    valid = positions.valid_positions(positions.decode_positions(topic(spark, sent)))
    kept = positions.dedupe_positions(valid)
    assert sorted(kept.columns) == sorted(valid.columns)
    assert sorted((r["stream"], bytes(r["value"]).decode(), r["partition"], r["offset"], r["x"], r["y"]) for r in kept.collect()) == sorted([
        ("a", usual, 1, 0, 1, 2), ("a", spaced, 0, 4, 1, 2), ("a", more, 0, 6, 1, 2), ("p1", usual, 1, 7, 1, 2), ("b", usual, 0, 8, 1, 2)])
