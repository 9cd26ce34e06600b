"""Declared schemas of every input and stored table.

Nothing is inferred: raw files, warehouse layers and payloads are all read
with these types.  Times are zone-free wall-clock values (TIMESTAMP_NTZ).
"""

from pyspark.sql import types as T

L, I, D, S, TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The seven behaviour fields, in the order the clean layer stores them.
BEHAVIOR_FIELDS = ["user_id", "video_id", "video_category", "like_type", "relay_type",
                   "viewing_time", "behavior_time"]

# Raw event file as landed: time is still text and comes before viewing time.
RAW_FIELDS = ["user_id", "video_id", "video_category", "like_type", "relay_type",
              "behavior_time", "viewing_time"]

RAW_TEXT = _struct(("user_id", L), ("video_id", L), ("video_category", S), ("like_type", I),
                   ("relay_type", I), ("behavior_time", S), ("viewing_time", D))

# Raw file with a header, as the first model run reads it (column ``time``).
RAW_FILE_TEXT = _struct(("user_id", L), ("video_id", L), ("video_category", S),
                        ("like_type", I), ("relay_type", I), ("time", S), ("viewing_time", D))

WATCH_LOG = _struct(*[(f.name, f.dataType) for f in RAW_TEXT.fields], ("dt", S))

BEHAVIOR = _struct(("user_id", L), ("video_id", L), ("video_category", S), ("like_type", I),
                   ("relay_type", I), ("viewing_time", D), ("behavior_time", TS))

CLEAN_LAYER = _struct(*[(f.name, f.dataType) for f in BEHAVIOR.fields], ("dt", S))

FACT_TABLE = _struct(("id", L), *[(f.name, f.dataType) for f in BEHAVIOR.fields],
                     ("created_at", TS))

VIDEOS = _struct(("id", L), ("category", S), ("tags", S), ("duration", I), ("view_count", I))

USERS = _struct(("id", L), ("username", S))

EVENT_MESSAGES = _struct(("arrival_id", L), ("topic_partition", I), ("topic_offset", L),
                         ("broker_time", TS), ("payload", S))

# Posted behaviour body.  Every field is read as text and typed afterwards so
# that quoted numbers ("123") and malformed values can be told apart.
PAYLOAD_TEXT = _struct(("userId", S), ("videoId", S), ("videoCategory", S), ("likeType", S),
                       ("relayType", S), ("viewingTime", S), ("timestamp", S))

EXPORT_TEXT = _struct(*[(name, S) for name in BEHAVIOR_FIELDS])
