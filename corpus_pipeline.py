"""Documents to training data: select, deduplicate, decontaminate, redact and encode.

Every stage reads what its predecessor wrote, so a stopped run loses one
stage at most.  ``run`` applies all of them to the documents below a folder.
"""

from pyspark.sql import DataFrame, SparkSession

from macroframe.llm import bpe, decontamination, near_duplicates, ordinal_quality, secret_scan
from macroframe.llm.queries import document_grades, table, tokenizer_file
from macroframe.llm.shared import written


def select_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only texts that likely have the top grade, by a model fitted on the labelled ones."""
    model = ordinal_quality.fit(docs, document_grades(table(spark, sf_dir, "labels")))
    return ordinal_quality.select_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents without a notable share of benchmark passages."""
    return decontamination.remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a marker in place of each secret."""
    return secret_scan.redact(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids."""
    return bpe.encode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", select_good),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents below ``sf_dir`` after all stages."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
