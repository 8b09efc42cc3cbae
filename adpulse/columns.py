"""Column names and declared schemas shared by every module."""

from pyspark.sql import types as T

# The twelve fields of a training log line, in delivered order.
LOG_COLUMNS = [
    "click", "impression", "display_url", "ad_id", "advertiser_id", "depth",
    "position", "query_id", "keyword_id", "title_id", "description_id", "user_id",
]
# The ten fields of an unlabelled (test feed) line: the log without its outcomes.
UNLABELLED_COLUMNS = LOG_COLUMNS[2:]
# Fields that hold whole numbers; every other field is opaque text.
NUMBER_FIELDS = ("click", "impression", "depth", "position")
# The eight identifiers that get a click-rate feature and a one-hot block.
IDENTIFIERS = [
    "display_url", "ad_id", "advertiser_id", "query_id", "keyword_id",
    "title_id", "description_id", "user_id",
]
PAIR_KEYS = ("ad_id", "query_id")
# Columns indexed and one-hot encoded: the identifiers plus gender.
CATEGORICAL_COLUMNS = IDENTIFIERS + ["gender"]
# One-hot blocks concatenated into the model's feature vector, in this order.
ASSEMBLED_BLOCKS = [
    "user_id", "gender", "title_id", "query_id", "description_id",
    "keyword_id", "advertiser_id", "ad_id",
]
TOKEN_COLUMNS = ["query_tokens", "keyword_tokens", "title_tokens", "description_tokens"]
PROFILE_COLUMNS = ["gender", "age"]

# Lookup table -> (key column, payload columns).
LOOKUPS = {
    "query_tokens": ("query_id", ["query_tokens"]),
    "keyword_tokens": ("keyword_id", ["keyword_tokens"]),
    "title_tokens": ("title_id", ["title_tokens"]),
    "description_tokens": ("description_id", ["description_tokens"]),
    "user_profile": ("user_id", ["gender", "age"]),
}
LOOKUP_ORDER = list(LOOKUPS)

RATE_COLUMNS = [f"{x}_rate_norm" for x in IDENTIFIERS]
LABEL_SOURCE = "pair_rate_norm"

ENRICHED_COLUMNS = LOG_COLUMNS + ["pair_count"] + TOKEN_COLUMNS + PROFILE_COLUMNS
RATED_COLUMNS = ENRICHED_COLUMNS + RATE_COLUMNS + [LABEL_SOURCE]


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_INT_FIELDS = set(NUMBER_FIELDS) | {"age"}

# Raw text layout of a training line: twelve nullable strings bound by position.
LOG_TEXT_SCHEMA = _struct([(c, T.StringType()) for c in LOG_COLUMNS])
# Typed training log.
LOG_SCHEMA = _struct([(c, T.IntegerType() if c in _INT_FIELDS else T.StringType())
                      for c in LOG_COLUMNS])
UNLABELLED_SCHEMA = _struct([(c, T.IntegerType() if c in _INT_FIELDS else T.StringType())
                             for c in UNLABELLED_COLUMNS])

LOOKUP_SCHEMAS = {
    "query_tokens": _struct([("query_id", T.StringType()), ("query_tokens", T.StringType())]),
    "keyword_tokens": _struct([("keyword_id", T.StringType()), ("keyword_tokens", T.StringType())]),
    "title_tokens": _struct([("title_id", T.StringType()), ("title_tokens", T.StringType())]),
    "description_tokens": _struct([("description_id", T.StringType()),
                                   ("description_tokens", T.StringType())]),
    "user_profile": _struct([("user_id", T.StringType()), ("gender", T.StringType()),
                             ("age", T.IntegerType())]),
}

ENRICHED_SCHEMA = _struct(
    [(c, T.IntegerType() if c in _INT_FIELDS else T.StringType()) for c in LOG_COLUMNS]
    + [("pair_count", T.LongType())]
    + [(c, T.StringType()) for c in TOKEN_COLUMNS]
    + [("gender", T.StringType()), ("age", T.IntegerType())]
)
RATED_SCHEMA = T.StructType(
    ENRICHED_SCHEMA.fields
    + [T.StructField(c, T.DoubleType(), True) for c in RATE_COLUMNS + [LABEL_SOURCE]]
)

# Delivered raw lines of the two feeds.
LINES_SCHEMA = _struct([("source_file", T.StringType()), ("line_no", T.LongType()),
                        ("line", T.StringType()), ("arrived_at", T.TimestampType())])
