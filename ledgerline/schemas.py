"""Declared schemas of the domain tables.

Tables are always read with these schemas rather than inferred ones, so a
missing column or a type drift fails at the scan instead of deep in a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


WEEKLY_SALES = _struct(
    ("Store", T.LongType()),
    ("Dept", T.IntegerType()),
    ("Date", T.StringType()),
    ("Weekly_Sales", T.DoubleType()),
    ("IsHoliday", T.BooleanType()),
)
STORE_FEATURES = _struct(
    ("Store", T.LongType()),
    ("Date", T.StringType()),
    ("Temperature", T.DoubleType()),
    ("Fuel_Price", T.DoubleType()),
    ("CPI", T.DoubleType()),
    ("Unemployment", T.DoubleType()),
)
STORE_DIRECTORY = _struct(
    ("Store", T.LongType()),
    ("Type", T.StringType()),
    ("Size", T.IntegerType()),
)
MOVIE_CATALOG = _struct(
    ("movieId", T.LongType()),
    ("title", T.StringType()),
    ("genres", T.StringType()),
)
MOVIE_RATINGS = _struct(
    ("userId", T.LongType()),
    ("movieId", T.LongType()),
    ("rating", T.DoubleType()),
    ("timestamp", T.LongType()),
)
VIEWER_PROFILES = _struct(
    ("userId", T.LongType()),
    ("firstName", T.StringType()),
    ("lastName", T.StringType()),
    ("age", T.StringType()),
    ("location", T.StringType()),
    ("gender", T.StringType()),
)
MOVIE_METADATA = _struct(
    ("movieId", T.StringType()),
    ("title", T.StringType()),
    ("releaseYear", T.StringType()),
)
TOPIC_MESSAGES = _struct(
    ("topic", T.StringType()),
    ("partition", T.IntegerType()),
    ("offset", T.LongType()),
    ("timestamp", T.TimestampType()),
    ("key", T.StringType()),
    ("value", T.StringType()),
)
HOTEL_ROOMS = _struct(
    ("roomID", T.LongType()),
    ("roomNo", T.IntegerType()),
    ("floorNo", T.IntegerType()),
    ("roomType", T.StringType()),
    ("roomStatus", T.StringType()),
    ("price", T.DoubleType()),
)
HOTEL_GUESTS = _struct(
    ("guestId", T.LongType()),
    ("name", T.StringType()),
    ("email", T.StringType()),
    ("address", T.StringType()),
    ("roomNo", T.IntegerType()),
    ("idProof", T.BinaryType()),
    ("guestStatus", T.StringType()),
)
STAFF_ACCOUNTS = _struct(
    ("id", T.LongType()),
    ("username", T.StringType()),
    ("role", T.StringType()),
    ("email", T.StringType()),
    ("createdBy", T.LongType()),
    ("department", T.StringType()),
    ("city", T.StringType()),
    ("salary", T.IntegerType()),
)
ROOM_RESERVATIONS = _struct(
    ("id", T.LongType()),
    ("roomId", T.LongType()),
    ("employeeId", T.LongType()),
    ("purpose", T.StringType()),
    ("startTime", T.StringType()),
    ("endTime", T.StringType()),
    ("createdBy", T.LongType()),
    ("requestedAt", T.TimestampType()),
)
NATION = _struct(
    ("n_nationkey", T.IntegerType()),
    ("n_name", T.StringType()),
    ("n_regionkey", T.IntegerType()),
)
REGION = _struct(
    ("r_regionkey", T.IntegerType()),
    ("r_name", T.StringType()),
)
CUSTOMER = _struct(
    ("c_custkey", T.LongType()),
    ("c_name", T.StringType()),
    ("c_nationkey", T.IntegerType()),
    ("c_acctbal", T.DoubleType()),
    ("c_mktsegment", T.StringType()),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "weekly_sales": WEEKLY_SALES,
    "store_features": STORE_FEATURES,
    "store_directory": STORE_DIRECTORY,
    "movie_catalog": MOVIE_CATALOG,
    "movie_ratings": MOVIE_RATINGS,
    "viewer_profiles": VIEWER_PROFILES,
    "movie_metadata": MOVIE_METADATA,
    "topic_messages": TOPIC_MESSAGES,
    "hotel_rooms": HOTEL_ROOMS,
    "hotel_guests": HOTEL_GUESTS,
    "staff_accounts": STAFF_ACCOUNTS,
    "room_reservations": ROOM_RESERVATIONS,
    "nation": NATION,
    "region": REGION,
    "customer": CUSTOMER,
}
