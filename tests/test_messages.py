import contextlib
import io

import pytest

from ledgerline.plans import messages as M

CASES = [
    (M.run_rating_message_decoding, M.RATING_MESSAGE_DECODING_SQL),
    (M.run_sales_message_quarantine, M.SALES_MESSAGE_QUARANTINE_SQL),
    (M.run_message_routing, M.MESSAGE_ROUTING_SQL),
    (M.run_message_consolidation, M.MESSAGE_CONSOLIDATION_SQL),
    (M.run_message_word_total, M.MESSAGE_WORD_TOTAL_SQL),
    (M.run_message_word_frequency, M.MESSAGE_WORD_FREQUENCY_SQL),
    (M.run_transactions_user_join, M.TRANSACTIONS_USER_JOIN_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, check_sql, request, run, sql, folder):
    base = request.getfixturevalue(folder)
    check_sql(run(spark, base), sql, base)


def _messages(spark, rows):
    import datetime as dt
    ts = dt.datetime(2024, 3, 4)
    data = [(topic, 0, i, ts, None, value) for i, (topic, value) in enumerate(rows)]
    return spark.createDataFrame(
        data, "topic string, partition int, offset long, timestamp timestamp, key string, value string")


def test_quarantine_reasons(spark):
    # Broker records made up for this test, some deliberately truncated or mistyped.
    rows = [("weekly_sales", '{"Store":1,"Dept":2,"Date":"2021-01-04","Weekly_Sales":5,"IsHoliday":false}'),
            ("weekly_sales", '{"Store":1,"Dept":2,"Date":"2021'),
            ("weekly_sales", '{"Store":"1","Dept":2,"Date":"d","Weekly_Sales":5,"IsHoliday":false}'),
            ("weekly_sales", '{"Store":1,"Dept":2.5,"Date":"d","Weekly_Sales":5,"IsHoliday":false}'),
            ("weekly_sales", '{"Store":1,"Dept":2,"Date":null,"Weekly_Sales":5,"IsHoliday":false}'),
            ("weekly_sales", '{"Store":1,"Dept":2,"Date":"d","Weekly_Sales":-5.25,"IsHoliday":"no"}')]
    got = {r.offset: (r.status, r.reason, r.Weekly_Sales)
           for r in M.quarantine_sales(_messages(spark, rows)).collect()}
    assert got == {0: ("valid", None, 5.0), 1: ("invalid", "malformed", None),
                   2: ("invalid", "missing Store", None), 3: ("invalid", "missing Dept", None),
                   4: ("invalid", "missing Date", None), 5: ("invalid", "missing IsHoliday", None)}


def test_routing_drops_type_and_rejects(spark):
    # Messages made up for this test, including malformed ones.
    rows = [("inbound-messages", '{"messageType":"AppMessage","message":"hi there","messageKey":"k1"}'),
            ("inbound-messages", '{"messageType":"appmessage","message":"x","messageKey":"k2"}'),
            ("inbound-messages", '[1, 2]'),
            ("inbound-messages", '{"message":"no type"}')]
    routed = M.route_messages(_messages(spark, rows))
    got = {r.offset: (r.target_topic, r.reject_reason) for r in routed.collect()}
    assert got == {0: ("app-message", None), 1: (None, "unknown type"),
                   2: (None, "malformed"), 3: (None, "unknown type")}
    out = M.routed_topic_rows(routed).collect()
    assert [(r.topic, r.key, r.value) for r in out] == [
        ("app-message", None, '{"message":"hi there","messageKey":"k1"}')]


def test_word_frequency_keeps_inner_and_leading_empty_tokens(spark):
    texts = spark.createDataFrame([(" a  b ",), ("",), ("   ",), ("River river",)], "message string")
    got = {r.token: r.n for r in M.word_frequency(texts).collect()}
    assert got == {"": 2, "a": 1, "b": 1, "River": 1, "river": 1}
    assert M.word_total(texts).first().word_total == 4


def test_consolidated_records_keyed_by_message_key(spark):
    import json
    # Messages made up for this test.
    rows = [("inbound-messages", '{"messageType":"CloudMessage","message":"a b","messageKey":"k9"}'),
            ("inbound-messages", '{"messageType":"NetworkMessage","message":"c","messageKey":"k9"}')]
    routed = M.routed_topic_rows(M.route_messages(_messages(spark, rows)))
    merged = M.consolidated_topic_rows(M.consolidate_topics(routed)).collect()
    assert sorted(r.topic for r in merged) == ["consolidated-messages"] * 2
    assert all(r.key == "k9" for r in merged)
    assert sorted(json.loads(r.value)["message"] for r in merged) == ["a b", "c"]


def test_quarantine_table_holds_only_invalid_records(spark, tmp_path):
    # Broker records made up for this test, one deliberately truncated.
    rows = [("weekly_sales", '{"Store":1,"Dept":2,"Date":"2021-01-04","Weekly_Sales":5,"IsHoliday":false}'),
            ("weekly_sales", '{"Store":1,"Dept"')]
    for _ in range(2):                       # a rerun replaces the table
        M.quarantine_job(_messages(spark, rows), str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/status=invalid").collect()
    assert [(r.offset, r.reason) for r in stored] == [(1, "malformed")]


def test_routing_and_consolidation_publish(spark, tmp_path):
    # Messages made up for this test.
    rows = [("inbound-messages", '{"messageType":"CloudMessage","message":"a","messageKey":"k1"}'),
            ("inbound-messages", '{"messageType":"Other","message":"b","messageKey":"k2"}')]
    sent = []
    publish = lambda rows: sent.append([tuple(r) for r in rows.collect()])
    routed = M.routing_job(_messages(spark, rows), str(tmp_path), publish)
    assert sorted((r.offset, r.reject_reason) for r in routed.collect()) == [(0, None), (1, "unknown type")]
    body = '{"message":"a","messageKey":"k1"}'
    M.consolidation_job(M.routed_topic_rows(routed), str(tmp_path), publish)
    assert sent == [[("cloud-message", None, body)], [("consolidated-messages", "k1", body)]]


def test_only_whole_json_texts_decode(spark):
    # Broken texts made up for this test.
    texts = ['{"a":1}', "{'a':1}", '{"a":NaN}', '{"a":1} more', '{"a":1},{"a":2}', "", None,
             '{"a":1}]', '{"a":1}] more', '{"a":1}],[2', '{"a":1}, "x"', ' {"a": 2} ']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("a", T.DoubleType())])
    decoded = M.decode_messages(rows, schema, ["i"]).orderBy("i").collect()
    assert [r.a for r in decoded] == [1.0] + [None] * 10 + [2.0]


def test_messages_are_parsed_once_for_all_checks(spark):
    from pyspark.sql import types as T
    # Messages made up for this test.
    rows = spark.createDataFrame([('{"a":1,"b":"x"}',), ('{"a":-1,"b":"y"}',), ('{"a":2}',), ("{",), (None,)],
                                 "value string")
    decoded = M.decode_messages(rows, T.StructType.fromDDL("a long, b string"))
    assert decoded.count() == 5
    valid = decoded.where("a >= 0 AND b IS NOT NULL")
    assert valid.collect() == [(1, "x")]
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        valid.explain()
    assert plan.getvalue().count("from_json(") == 1
