"""Broker records: decoding, quarantine, routing, consolidation and text counts.

Records arrive as rows of (topic, partition, offset, timestamp, key, value) with a
JSON ``value``, as a Kafka source delivers them.  A replayed fetch may deliver a
record twice; (topic, partition, offset) identifies it.

Decoding keeps Spark's ``from_json`` semantics: a missing field or a field of
the wrong JSON type becomes null, and text that is not JSON gives a row of
nulls.  Where a job must tell *why* a record is bad, the value is also parsed
to a VARIANT and the JSON type of each field is inspected, all in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.text import WORD, split_drop_trailing_empty
from ledgerline.session import fresh_folder
from ledgerline.sources import files
from ledgerline.sources.tables import read_table
from ledgerline.sources.topics import Publish, topic_folder

RECORD_ID = ["topic", "partition", "offset"]

SALES_RECORD = T.StructType([
    T.StructField("Store", T.LongType()), T.StructField("Dept", T.IntegerType()),
    T.StructField("Date", T.StringType()), T.StructField("Weekly_Sales", T.DoubleType()),
    T.StructField("IsHoliday", T.BooleanType())])
RATING_RECORD = T.StructType([
    T.StructField("userId", T.LongType()), T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()), T.StructField("timestamp", T.LongType())])
TRANSACTION_RECORD = T.StructType([
    T.StructField("userId", T.StringType()), T.StructField("transactionId", T.StringType()),
    T.StructField("amount", T.DoubleType())])
ORDER_RECORD = T.StructType([
    T.StructField("orderId", T.StringType()), T.StructField("userId", T.StringType()),
    T.StructField("amount", T.DoubleType())])
TYPED_MESSAGE = T.StructType([
    T.StructField("messageType", T.StringType()), T.StructField("message", T.StringType()),
    T.StructField("messageKey", T.StringType())])

# Message types and the topic each is routed to.
MESSAGE_ROUTES = {
    "NetworkMessage": "network-message",
    "AppMessage": "app-message",
    "CloudMessage": "cloud-message",
}
CONSOLIDATED_TOPIC = "consolidated-messages"

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def topic_records(messages: DataFrame, topic: str) -> DataFrame:
    """One row per record of ``topic``: copies delivered by a replayed fetch
    (equal partition and offset) are dropped."""
    return messages.where(F.col("topic") == topic).dropDuplicates(["partition", "offset"])


def decode_messages(records: DataFrame, schema: T.StructType, keep: list[str] | None = None
                    ) -> DataFrame:
    """JSON ``value`` to typed columns, with the ``keep`` columns of the record in front.

    ``inline`` keeps later filters on the columns from being moved below the parser, where
    each use of a column would parse the value again.
    """
    return records.select(*(keep or []), F.inline(F.array(record_body(schema))))


def encode_messages(df: DataFrame, key: Column | None, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """Rows to broker form: a string ``key`` (or null) and a JSON object ``value``, with the
    ``keep`` columns in front."""
    key_col = key.cast("string") if key is not None else F.lit(None).cast("string")
    return df.select(*(keep or []), key_col.alias("key"), F.to_json(F.struct(*cols)).alias("value"))


def parsed_json(value: Column) -> Column:
    """The value as a VARIANT; null when the whole text is not one valid JSON value.

    The parser ignores what follows the first value, so the text is read as the first of
    two list items, the second being its own hash.  Text after the value, a second value or
    a closing bracket too many would take the hash's place.
    """
    mark = F.sha2(value, 256)
    listed = F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"'), mark, F.lit('"]')))
    return F.when(F.try_variant_get(listed, "$[1]", "string") == mark, F.try_variant_get(listed, "$[0]", "variant"))


def valid_json(value: Column) -> Column:
    """The text itself when it is valid JSON, else null."""
    return F.when(parsed_json(value).isNotNull(), value)


def record_body(schema: T.StructType) -> Column:
    """The record's JSON ``value`` as a struct; null fields when it is not valid JSON."""
    return F.from_json(valid_json(F.col("value")), schema)


def json_type(variant: Column, path: str) -> Column:
    """JSON type name at ``path`` ('BIGINT', 'STRING', 'VOID' for null ...), null if absent."""
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))


def is_json_object(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


# --- decoding and quarantine ---------------------------------------------------

def decode_ratings(messages: DataFrame) -> DataFrame:
    """Every 'movie-ratings' row decoded; broker time kept, repeats kept."""
    rows = messages.where(F.col("topic") == "movie-ratings")
    return decode_messages(rows, RATING_RECORD,
                           ["partition", "offset", F.col("timestamp").alias("broker_time")])


def quarantine_sales(messages: DataFrame, *keep: str) -> DataFrame:
    """Each 'weekly_sales' record as 'valid' with its fields, or 'invalid' with the
    first failing reason: 'malformed' for text that is not JSON, else 'missing '
    and the first absent, null or mistyped field.  ``keep`` names further columns of
    the record to keep."""
    records = topic_records(messages, "weekly_sales")
    v = parsed_json(F.col("value"))
    checks = [
        ("Store", json_type(v, "$.Store").isin(_INTEGER_TYPES)),
        ("Dept", json_type(v, "$.Dept").isin(_INTEGER_TYPES)
         & F.try_variant_get(v, "$.Dept", "int").isNotNull()),
        ("Date", json_type(v, "$.Date") == "STRING"),
        ("Weekly_Sales", json_type(v, "$.Weekly_Sales").isin(_INTEGER_TYPES + ["DOUBLE", "FLOAT"])
         | json_type(v, "$.Weekly_Sales").startswith("DECIMAL")),
        ("IsHoliday", json_type(v, "$.IsHoliday") == "BOOLEAN"),
    ]
    reason = F.when(v.isNull(), F.lit("malformed"))
    for name, ok in checks:
        reason = reason.when(~F.coalesce(ok, F.lit(False)), F.lit(f"missing {name}"))
    valid = reason.isNull()
    fields = [F.when(valid, F.try_variant_get(v, f"$.{f.name}", f.dataType.simpleString()))
              .alias(f.name) for f in SALES_RECORD.fields]
    return records.select("partition", "offset",
                          F.when(valid, "valid").otherwise("invalid").alias("status"),
                          reason.alias("reason"), *fields, *keep)


def quarantine_job(messages: DataFrame, out_dir: str) -> DataFrame:
    """Store good and bad sales records apart; returns all of them as stored.

    ``<out_dir>/status=invalid`` is the quarantine table.  A rerun replaces both parts.
    """
    split = quarantine_sales(messages)
    split.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    return files.read_parquet(messages.sparkSession, out_dir, split.schema).select(split.columns)


# --- routing and consolidation ---------------------------------------------------

def route_messages(messages: DataFrame) -> DataFrame:
    """Per 'inbound-messages' record: its target topic, or a reject reason."""
    records = topic_records(messages, "inbound-messages")
    v = parsed_json(F.col("value"))
    is_object = is_json_object(v)
    message_type = F.try_variant_get(v, "$.messageType", "string")
    target = F.lit(None).cast("string")
    for kind, topic in MESSAGE_ROUTES.items():
        target = F.when(message_type == kind, F.lit(topic)).otherwise(target)
    target = F.when(is_object, target)
    reason = (F.when(~is_object, F.lit("malformed"))
              .when(target.isNull(), F.lit("unknown type")))

    def text(path: str) -> Column:
        return F.when(is_object, F.try_variant_get(v, path, "string"))

    return records.select("partition", "offset", target.alias("target_topic"),
                          text("$.message").alias("message"),
                          text("$.messageKey").alias("messageKey"),
                          reason.alias("reject_reason"))


def routed_topic_rows(routed: DataFrame) -> DataFrame:
    """Routed records in broker form: target topic, no key, JSON of message and messageKey."""
    ok = routed.where(F.col("reject_reason").isNull())
    return ok.select(F.col("target_topic").alias("topic"), F.lit(None).cast("string").alias("key"),
                     F.to_json(F.struct("message", "messageKey")).alias("value"))


def consolidate_topics(topic_rows: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Records of the routed topics merged into one stream keyed by messageKey;
    no deduplication."""
    topics = topics or list(MESSAGE_ROUTES.values())
    rows = topic_rows.where(F.col("topic").isin(topics))
    body = record_body(TYPED_MESSAGE)
    return rows.select(F.col("topic").alias("source_topic"),
                       body["messageKey"].alias("key"), body["message"].alias("message"))


def consolidated_topic_rows(consolidated: DataFrame) -> DataFrame:
    """Consolidated records in broker form for topic 'consolidated-messages'."""
    return consolidated.select(F.lit(CONSOLIDATED_TOPIC).alias("topic"), F.col("key"),
                               F.to_json(F.struct(F.col("message"),
                                                  F.col("key").alias("messageKey"))).alias("value"))


def routing_job(messages: DataFrame, out_dir: str, publish: Publish | None = None) -> DataFrame:
    """Store every routing decision, rejects with their reason, and publish the routed records.

    Without a publisher the records are left in ``<out_dir>/published``.  Returns the decisions.
    """
    routed = files.store(route_messages(messages), f"{out_dir}/routed")
    (publish or topic_folder(f"{out_dir}/published"))(routed_topic_rows(routed))
    return routed


def consolidation_job(topic_rows: DataFrame, out_dir: str, publish: Publish | None = None) -> DataFrame:
    """Merge the routed topics and publish the result; returns the merged records."""
    merged = files.store(consolidate_topics(topic_rows), f"{out_dir}/consolidated")
    (publish or topic_folder(f"{out_dir}/consolidated_messages"))(consolidated_topic_rows(merged))
    return merged


# --- message text ------------------------------------------------------------------

def inbound_texts(messages: DataFrame) -> DataFrame:
    """Non-null message texts of valid-JSON 'inbound-messages' records."""
    records = topic_records(messages, "inbound-messages")
    body = record_body(TYPED_MESSAGE)
    return records.select(body["message"].alias("message")).where(F.col("message").isNotNull())


def word_total(texts: DataFrame, column: str = "message") -> DataFrame:
    """Number of maximal non-white-space runs over all texts."""
    return texts.agg(F.coalesce(F.sum(F.regexp_count(F.col(column), F.lit(WORD))), F.lit(0))
                     .cast("long").alias("word_total"))


def word_frequency(texts: DataFrame, column: str = "message") -> DataFrame:
    """Count per token split on single spaces; trailing empty tokens dropped,
    leading and inner ones counted as the empty token; case kept."""
    tokens = F.explode(split_drop_trailing_empty(F.col(column), " ")).alias("token")
    return texts.select(tokens).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


# --- transactions ----------------------------------------------------------------

def transactions_with_users(messages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Transaction records joined to every profile of their (text) user id."""
    records = decode_messages(topic_records(messages, "transactions"), TRANSACTION_RECORD)
    typed = records.select(F.col("userId").try_cast("bigint").alias("userId"),
                           "transactionId", "amount").where(F.col("userId").isNotNull())
    users = profiles.select("userId", "firstName", "lastName")
    return typed.join(users, "userId").select("userId", "transactionId", "amount",
                                              "firstName", "lastName")


# --- jobs over the named tables -----------------------------------------------------

def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_messages")


def run_rating_message_decoding(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode_ratings(_messages(spark, base_dir))


def run_sales_message_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return quarantine_job(_messages(spark, base_dir), fresh_folder(spark, "sales-records"))


def run_message_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    return routing_job(_messages(spark, base_dir), fresh_folder(spark, "routing"))


def run_message_consolidation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route the inbound records, then merge what was published to the routed topics."""
    out = fresh_folder(spark, "consolidation")
    routing_job(_messages(spark, base_dir), out)
    return consolidation_job(spark.read.parquet(f"{out}/published"), out)


def run_message_word_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_total(inbound_texts(_messages(spark, base_dir)))


def run_message_word_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_frequency(inbound_texts(_messages(spark, base_dir)))


def run_transactions_user_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Join transactions to profiles, write headed CSV, return what was written."""
    path = fresh_folder(spark, "transactions-users")
    joined = transactions_with_users(_messages(spark, base_dir),
                                     read_table(spark, base_dir, "viewer_profiles"))
    files.write_csv(joined, path)
    return files.read_csv(spark, path, joined.schema)


# Reference SQL (DuckDB dialect) over the raw tables, used to test the plans above.
_INT_JSON = "('BIGINT', 'UBIGINT')"
_NUM_JSON = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _records_sql(topic: str) -> str:
    """One row per record of a topic, invalid JSON replaced by NULL in ``j``."""
    return (f"SELECT DISTINCT ON (\"partition\", \"offset\") \"partition\", \"offset\", \"timestamp\", "
            f"CASE WHEN json_valid(value) THEN value END AS j FROM topic_messages "
            f"WHERE topic = '{topic}'")


def _typed_sql(path: str, kinds: str, sql_type: str) -> str:
    return (f"CASE WHEN json_type(j, '{path}') IN {kinds} "
            f"THEN TRY_CAST(json_extract_string(j, '{path}') AS {sql_type}) END")


RATING_MESSAGE_DECODING_SQL = f"""
WITH r AS (SELECT "partition", "offset", "timestamp",
                  CASE WHEN json_valid(value) THEN value END AS j
           FROM topic_messages WHERE topic = 'movie-ratings')
SELECT "partition", "offset", "timestamp" AS broker_time,
       {_typed_sql('$.userId', _INT_JSON, 'BIGINT')} AS userId,
       {_typed_sql('$.movieId', _INT_JSON, 'BIGINT')} AS movieId,
       {_typed_sql('$.rating', _NUM_JSON, 'DOUBLE')} AS rating,
       {_typed_sql('$.timestamp', _INT_JSON, 'BIGINT')} AS "timestamp"
FROM r"""

SALES_MESSAGE_QUARANTINE_SQL = f"""
WITH r AS ({_records_sql('weekly_sales')}),
c AS (SELECT "partition", "offset", j,
        CASE WHEN j IS NULL THEN 'malformed'
             WHEN {_typed_sql('$.Store', _INT_JSON, 'BIGINT')} IS NULL THEN 'missing Store'
             WHEN {_typed_sql('$.Dept', _INT_JSON, 'INTEGER')} IS NULL THEN 'missing Dept'
             WHEN json_type(j, '$.Date') IS DISTINCT FROM 'VARCHAR' THEN 'missing Date'
             WHEN {_typed_sql('$.Weekly_Sales', _NUM_JSON, 'DOUBLE')} IS NULL THEN 'missing Weekly_Sales'
             WHEN json_type(j, '$.IsHoliday') IS DISTINCT FROM 'BOOLEAN' THEN 'missing IsHoliday'
        END AS reason
      FROM r)
SELECT "partition", "offset", CASE WHEN reason IS NULL THEN 'valid' ELSE 'invalid' END AS status,
       reason,
       CASE WHEN reason IS NULL THEN CAST(json_extract_string(j, '$.Store') AS BIGINT) END AS Store,
       CASE WHEN reason IS NULL THEN CAST(json_extract_string(j, '$.Dept') AS INTEGER) END AS Dept,
       CASE WHEN reason IS NULL THEN json_extract_string(j, '$.Date') END AS Date,
       CASE WHEN reason IS NULL THEN CAST(json_extract_string(j, '$.Weekly_Sales') AS DOUBLE) END
         AS Weekly_Sales,
       CASE WHEN reason IS NULL THEN CAST(json_extract_string(j, '$.IsHoliday') AS BOOLEAN) END
         AS IsHoliday
FROM c"""

MESSAGE_ROUTING_SQL = f"""
WITH r AS ({_records_sql('inbound-messages')}),
o AS (SELECT "partition", "offset", CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j FROM r),
t AS (SELECT "partition", "offset", j,
             CASE json_extract_string(j, '$.messageType')
               WHEN 'NetworkMessage' THEN 'network-message'
               WHEN 'AppMessage' THEN 'app-message'
               WHEN 'CloudMessage' THEN 'cloud-message' END AS target_topic
      FROM o)
SELECT "partition", "offset", target_topic,
       json_extract_string(j, '$.message') AS message,
       json_extract_string(j, '$.messageKey') AS messageKey,
       CASE WHEN j IS NULL THEN 'malformed' WHEN target_topic IS NULL THEN 'unknown type' END
         AS reject_reason
FROM t"""

MESSAGE_CONSOLIDATION_SQL = f"""
WITH m AS ({MESSAGE_ROUTING_SQL})
SELECT target_topic AS source_topic, messageKey AS key, message FROM m
WHERE reject_reason IS NULL"""

_INBOUND_TEXT_SQL = f"""
SELECT json_extract_string(j, '$.message') AS message
FROM ({_records_sql('inbound-messages')})
WHERE j IS NOT NULL AND json_extract_string(j, '$.message') IS NOT NULL"""

# Characters with the Unicode White_Space property.
_WHITE_SPACE_CLASS = (r"\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}"
                      r"\x{2029}\x{202F}\x{205F}\x{3000}")

MESSAGE_WORD_TOTAL_SQL = f"""
SELECT CAST(coalesce(sum(len(regexp_extract_all(message, '[^{_WHITE_SPACE_CLASS}]+'))), 0) AS BIGINT)
       AS word_total
FROM ({_INBOUND_TEXT_SQL})"""

MESSAGE_WORD_FREQUENCY_SQL = f"""
WITH t AS (SELECT CASE WHEN rtrim(message, ' ') = '' THEN []
                       ELSE string_split(rtrim(message, ' '), ' ') END AS tokens
           FROM ({_INBOUND_TEXT_SQL}))
SELECT token, count(*) AS n FROM (SELECT unnest(tokens) AS token FROM t) GROUP BY token"""

TRANSACTIONS_USER_JOIN_SQL = f"""
WITH r AS ({_records_sql('transactions')}),
t AS (SELECT TRY_CAST(json_extract_string(j, '$.userId') AS BIGINT) AS userId,
             json_extract_string(j, '$.transactionId') AS transactionId,
             {_typed_sql('$.amount', _NUM_JSON, 'DOUBLE')} AS amount
      FROM r WHERE json_type(j, '$.userId') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'))
SELECT t.userId, t.transactionId, t.amount, p.firstName, p.lastName
FROM t JOIN viewer_profiles p ON t.userId = p.userId"""
