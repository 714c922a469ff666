"""One function per training-data query over the tables in ``root``.

Each applies an operator of this package to whole tables and derives the
columns that readers of the result ask for.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroframe.llm import bpe, decontamination, near_duplicates, nearest, ordinal_quality, phrases, queued_bpe, secret_scan, token_counts, warc
from macroframe.llm.shared import shared_path
from macroframe.llm.url_filter import Rule, judge

#: Texts of more tokens don't fit a short context.
SHORT_CONTEXT = 512
URL_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a short context."""
    counts = token_counts.count_tokens(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json").decode())
    return counts.withColumn("over_limit", F.col("n_tokens") > SHORT_CONTEXT)


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    return bpe.round_trip_digests(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in every document."""
    return secret_scan.scan(table(spark, root, "documents"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document, and whether they contaminate it."""
    docs, benchmark = table(spark, root, "documents"), table(spark, root, "benchmark")
    found = decontamination.find_matches(docs.select("doc_id", "text"), benchmark)
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        decontamination.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "matches",
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's record, from archives written with equal pages stored once."""
    path = shared_path(spark, "archives")
    warc.write_archives(warc.with_revisits(table(spark, root, "pages")), path)
    records = warc.read_archives(spark, path, payloads=False)
    return records.select(
        warc.page_id_of(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_id_of(F.col("refers_to")).alias("refers_to"),
        "error",
    )


def document_grades(labels: DataFrame) -> DataFrame:
    """Labels as grades: a point for good quality and one for not being toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def quality_model(spark: SparkSession, root: str) -> ordinal_quality.OrdinalModel:
    return ordinal_quality.fit(table(spark, root, "documents"), document_grades(table(spark, root, "labels")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to train on."""
    graded = ordinal_quality.predict(table(spark, root, "documents").select("doc_id", "text"), quality_model(spark, root))
    return graded.select("doc_id", "expected_grade", "top_grade_probability", ordinal_quality.good_enough().alias("keep"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow or block every page's URL."""
    return judge(table(spark, root, "pages"), URL_RULES)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector id."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest.search(vectors.where("vec_id % 20 = 0"), vectors)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, root, "documents"))


def document_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them, by merges from a queue."""
    return queued_bpe.round_trip_digests(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json").decode())
