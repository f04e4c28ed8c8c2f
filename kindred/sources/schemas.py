"""Declared schemas of the raw feed record and the tables derived from it.

One explicit union schema serves batch dumps, archive lines and stream
messages: absent fields read as null and unknown fields are ignored, and no
job pays for a schema-inference pass. Schemas are built with the Python type
API so importing them needs no running session.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, I, L, B, D = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.DoubleType()

RETWEETED_STATUS = _s(("text", S), ("user", _s(("screen_name", S), ("name", S))), ("retweet_count", I))
ENTITIES = _s(
    ("urls", T.ArrayType(_s(("expanded_url", S)))),
    ("user_mentions", T.ArrayType(_s(("screen_name", S), ("name", S)))),
    ("hashtags", T.ArrayType(_s(("text", S)))),
)
AUTHOR = _s(
    ("id_str", S), ("screen_name", S), ("name", S), ("description", S), ("friends_count", I),
    ("followers_count", I), ("statuses_count", I), ("verified", B), ("utc_offset", I), ("time_zone", S),
)

# The fields of a raw post record from ``id`` to ``user``: what a message or
# an archive line carries.
RECORD_SCHEMA = _s(
    ("id", L), ("id_str", S), ("created_at", S), ("timestamp_ms", S), ("lang", S), ("source", S),
    ("favorited", B), ("text", S), ("in_reply_to_screen_name", S), ("retweeted_status", RETWEETED_STATUS),
    ("entities", ENTITIES), ("user", AUTHOR),
)
RECORD_FIELDS = RECORD_SCHEMA.fieldNames()

# The raw post of a batch dump: the record plus an optional point location.
RAW_POST_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("lon", D), T.StructField("lat", D)])

# The typed daily post table of the SQL job: the record without the fields
# that table never declared.
TYPED_AUTHOR = _s(
    ("screen_name", S), ("name", S), ("friends_count", I), ("followers_count", I),
    ("statuses_count", I), ("verified", B), ("utc_offset", I), ("time_zone", S),
)
TYPED_POST_SCHEMA = _s(
    ("id", L), ("created_at", S), ("source", S), ("favorited", B), ("retweeted_status", RETWEETED_STATUS),
    ("entities", ENTITIES), ("text", S), ("user", TYPED_AUTHOR), ("in_reply_to_screen_name", S),
)

# A live-feed message as a broker connector delivers it.
MESSAGE_SCHEMA = _s(("topic", S), ("partition", I), ("offset", L), ("timestamp", T.TimestampType()), ("value", S))

# Archive files as a binary file listing.
ARCHIVE_FILE_SCHEMA = _s(
    ("path", S), ("modification_time", T.TimestampType()), ("length", L), ("content", T.BinaryType())
)
