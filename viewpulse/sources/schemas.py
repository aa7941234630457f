"""Declared schemas of the service's tables.

Ids are 64-bit, times are wall-clock timestamps without zone. ``NOT_NULL``,
``WIDTHS``, ``DOMAINS``, ``PRIMARY_KEYS`` and ``FOREIGN_KEYS`` are the declared
constraints that Parquet does not enforce; the quality checks test them.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("signup_datetime", T.TimestampNTZType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("current_plan", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
])

TITLES = T.StructType([
    T.StructField("content_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("duration_minutes", T.IntegerType()),
])

SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("session_duration_seconds", T.IntegerType()),
])

# The event log as stored: the nine log columns plus the arrival time.
LOG_COLUMNS = ["event_id", "user_id", "session_id", "event_time", "event_type",
               "content_id", "watch_time_seconds", "percent_watched", "search_query"]

USER_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("content_id", T.LongType()),
    T.StructField("watch_time_seconds", T.IntegerType()),
    T.StructField("percent_watched", T.DecimalType(5, 2)),
    T.StructField("search_query", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

EVENT_LOG = T.StructType([f for f in USER_EVENTS.fields if f.name in LOG_COLUMNS])

PLAN_HISTORY = T.StructType([
    T.StructField("plan_change_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("change_time", T.TimestampNTZType()),
    T.StructField("from_plan", T.StringType()),
    T.StructField("to_plan", T.StringType()),
    T.StructField("change_reason", T.StringType()),
])

GENRE_WEIGHTS = T.StructType([
    T.StructField("genre", T.StringType()),
    T.StructField("weight", T.IntegerType()),
])

YEAR_BANDS = T.StructType([
    T.StructField("y_start", T.IntegerType()),
    T.StructField("y_end", T.IntegerType()),
    T.StructField("weight", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "titles": TITLES,
    "sessions": SESSIONS,
    "user_events": USER_EVENTS,
    "plan_history": PLAN_HISTORY,
    "genre_weights": GENRE_WEIGHTS,
    "year_bands": YEAR_BANDS,
}

# The five core tables, parents before children.
CORE_TABLES = ["users", "titles", "sessions", "plan_history", "user_events"]

PRIMARY_KEYS = {
    "users": "user_id",
    "titles": "content_id",
    "sessions": "session_id",
    "plan_history": "plan_change_id",
    "user_events": "event_id",
}

# Required (NOT NULL) columns per table, in declared order.
NOT_NULL = {
    "users": ["user_id", "signup_datetime", "age_group", "region", "current_plan", "is_active"],
    "titles": ["content_id", "title", "genre", "release_year", "duration_minutes"],
    "sessions": ["session_id", "user_id", "session_start", "session_end", "device_type",
                 "session_duration_seconds"],
    "plan_history": ["plan_change_id", "user_id", "change_time", "from_plan", "to_plan"],
    "user_events": ["event_id", "user_id", "session_id", "event_time", "event_type"],
}

# Declared VARCHAR widths in characters: (table, column, width).
WIDTHS = [
    ("users", "age_group", 20),
    ("users", "region", 50),
    ("users", "current_plan", 10),
    ("titles", "title", 200),
    ("titles", "genre", 50),
    ("sessions", "device_type", 10),
    ("plan_history", "from_plan", 10),
    ("plan_history", "to_plan", 10),
    ("plan_history", "change_reason", 50),
    ("user_events", "event_type", 30),
    ("user_events", "search_query", 200),
]

PLANS = ["Free", "Premium"]
DEVICES = ["Mobile", "Web", "TV"]
AGE_GROUPS = ["18-24", "25-34", "35-44", "45-54", "55+"]
REGIONS = ["Midwest", "South", "Northeast", "West", "International"]
GENRES = ["Drama", "Comedy", "Action", "Thriller", "Sci-Fi", "Romance", "Horror",
          "Documentary", "Animation", "Crime"]
CHANGE_REASONS = ["Engagement Upgrade", "Recovered From Event Log"]
EVENT_TYPES = ["app_open", "browse", "search", "content_view", "play_start",
               "play_complete", "ad_start", "add_watchlist", "subscription_upgrade"]

# Allowed values per column, compared exactly: (table, column, values).
DOMAINS = [
    ("users", "age_group", AGE_GROUPS),
    ("users", "region", REGIONS),
    ("users", "current_plan", PLANS),
    ("sessions", "device_type", DEVICES),
    ("titles", "genre", GENRES),
    ("plan_history", "from_plan", PLANS),
    ("plan_history", "to_plan", PLANS),
    ("plan_history", "change_reason", CHANGE_REASONS),
    ("user_events", "event_type", EVENT_TYPES),
]

# Declared foreign keys: (child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("sessions", "user_id", "users", "user_id"),
    ("plan_history", "user_id", "users", "user_id"),
    ("user_events", "user_id", "users", "user_id"),
    ("user_events", "session_id", "sessions", "session_id"),
    ("user_events", "content_id", "titles", "content_id"),
]
