"""How closely the texts of an ad match the search query, rare tokens weighing more."""

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from adpulse.columns import LOOKUPS
from adpulse.operators.attach import attach_values, value_table
from adpulse.plans.materialize import materialize

#: Field of an ad -> the lookup that holds its texts.
FIELDS = {"keyword": "keyword_tokens", "title": "title_tokens", "description": "description_tokens"}


def _tokens(text: str) -> Column:
    return F.filter(F.split(text, r"\|"), lambda t: t != "")


def token_rarity(lookups: dict) -> DataFrame:
    """A value table with ``ln((texts + 1) / (texts with it + 1))`` of each token as ``rarity``.

    Every lookup row is a text; its tokens are the non-empty parts between ``|``.
    """
    texts = reduce(DataFrame.unionByName, [table.select(F.array_distinct(_tokens(name)).alias("tokens")) for name, table in lookups.items()])
    total = texts.where(F.size("tokens") > 0).count()
    rarity = texts.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.log(F.lit(total + 1.0) / (F.count(F.lit(1)) + 1)).alias("value"))
    return value_table([("rarity", ["token"], rarity)])


def weighted_texts(table: DataFrame, name: str, rarity: DataFrame) -> DataFrame:
    """``key, words, weights, norm`` for every row of the lookup ``name``.

    A token weighs its occurrences times its rarity, and ``norm`` is the length of that vector,
    NULL without tokens.  ``weights`` has each token's weight times its rarity once more, so the
    product with another text is their sum over that text's ``words``.  Texts are moved whole
    before they are taken apart, as their tokens would take more room.
    """
    texts = table.select(F.col(LOOKUPS[name][0]).alias("key"), F.col(name).alias("words"), F.monotonically_increasing_id().alias("text"))
    tokens = texts.repartition("text").select("text", "key", F.explode_outer(_tokens("words")).alias("token"))
    counts = (attach_values(tokens, rarity, [("rarity", ["token"])]).groupBy("text", "key", "token")
              .agg(F.count(F.lit(1)).cast("int").alias("times"), F.max("rarity").alias("rarity")))
    weight = F.col("times") * F.col("rarity")
    entry = F.when(F.col("token").isNotNull(), F.struct("token", weight * F.col("rarity")))
    return counts.groupBy("text", "key").agg(
        F.array_join(F.flatten(F.collect_list(F.array_repeat("token", F.col("times")))), "|").alias("words"),
        F.map_from_entries(F.collect_list(entry)).alias("weights"), F.sqrt(F.sum(weight * weight)).alias("norm")).drop("text")


def query_ad_similarity(log: DataFrame, lookups: dict) -> DataFrame:
    """``field, query_id, text_id, similarity`` for each distinct query and text of the log.

    The similarity is the cosine of the two weight vectors, NULL when either text has no
    weight.  Keys match NULL-safely and repeated lookup rows multiply; pairs without a lookup
    row are dropped.  Texts are compared pair by pair, so common tokens gather nowhere; a pair
    takes the query's words along, which are much smaller than its weights.
    """
    rarity = token_rarity({n: lookups[n] for n in ["query_tokens", *FIELDS.values()]})
    side = lambda table, columns, name: table.select(*[F.col(c).alias(f"{name}_{c}") for c in columns])
    queries = side(weighted_texts(lookups["query_tokens"], "query_tokens", rarity), ["key", "words", "norm"], "query")
    queries, out = materialize(log.sparkSession, queries, "weighted_queries"), None
    shared = F.aggregate(F.split("query_words", r"\|"), F.lit(0.0), lambda total, token: total + F.coalesce(F.col("text_weights")[token], F.lit(0.0)))
    for field, name in FIELDS.items():
        pairs = log.select("query_id", F.col(LOOKUPS[name][0]).alias("text_id")).distinct()
        texts = side(weighted_texts(lookups[name], name, rarity), ["key", "weights", "norm"], "text")
        found = (pairs.join(queries, F.col("query_id").eqNullSafe(F.col("query_key"))).drop("query_key")
                 .join(texts, F.col("text_id").eqNullSafe(F.col("text_key"))))
        cosine = F.when((F.col("query_norm") > 0) & (F.col("text_norm") > 0),
                        F.least(F.lit(1.0), shared / (F.col("query_norm") * F.col("text_norm"))))
        found = found.select(F.lit(field).alias("field"), "query_id", "text_id", cosine.alias("similarity"))
        out = found if out is None else out.unionByName(found)
    return out
