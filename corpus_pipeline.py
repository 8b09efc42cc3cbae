"""Clean a corpus and pack it into training sequences, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written as
Parquet and read again as the next stage's ``docs``.  All but the last keep the columns of
the documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.decontamination import find_benchmark_passages
from adpulse.llm.filters import small_side, without
from adpulse.llm.near_duplicates import near_duplicate_components
from adpulse.llm.packing import pack_documents, read_added_tokens, read_tokenizer
from adpulse.llm.secret_scan import find_secrets
from adpulse.llm.toxicity import score_toxicity
from adpulse.plans.materialize import materialize
from adpulse.sources.tables import read_table

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches 0.3.

    Null and empty texts score like texts without any toxic word.  Without toxic labels
    nothing is dropped unless the labelled share itself reaches 0.3.
    """
    return without(docs, score_toxicity(docs, read_table(spark, data_dir, "labels")).where(F.col("score") >= TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (five words, 80 %).

    Null texts and texts without words have no duplicates and stay.
    """
    return without(docs, near_duplicate_components(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null texts hold none and stay."""
    return without(docs, find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by ``[SECRET]`` and keep the documents.

    A null text stays null; ``n_chars``, where there is one, follows a changed text.
    """
    secrets = find_secrets(docs).groupBy("doc_id").agg(F.collect_set("value").alias("found"))
    values = F.transform(F.col("secrets.found"), lambda v: F.struct(F.length(v).alias("n"), v.alias("v")))
    longest_first = F.transform(F.sort_array(values, asc=False), lambda x: x["v"])
    masked = F.aggregate(longest_first, F.col("docs.text"), lambda text, value: F.replace(text, value, F.lit("[SECRET]")))
    new = {"text": masked, "n_chars": F.length(masked)}
    joined = docs.alias("docs").join(small_side(secrets).alias("secrets"), F.col("docs.doc_id") == F.col("secrets.doc_id"), "left")
    old = {c: F.col(f"docs.`{c}`") for c in docs.columns}
    return joined.select(*[F.when(F.col("secrets.doc_id").isNull(), old[c]).otherwise(new.get(c, old[c])).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens; a null text is a single end token."""
    return pack_documents(docs, read_tokenizer(), added=read_added_tokens())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), name)
    return docs
