"""Export the panel to a document store collection.

Each panel row becomes one document whose ``_id`` is the unique key
``country_code|year|indicator_type``, so the store's unique index can never
be violated and re-running the export replaces documents instead of adding
copies.  The key is checked before anything is written.  A collection is
replaced as a whole; files go to a new folder each time.  Any Spark data source can be the
target: ``mongodb`` with the MongoDB Spark connector on the classpath, or a
file format such as ``json`` for a folder of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroframe.plans.build import check_unique


def document_id():
    """``country_code|year|indicator_type``, the panel's unique key as text."""
    return F.concat_ws("|", "country_code", F.col("year").cast("string"), "indicator_type")


def panel_documents(panel: DataFrame) -> DataFrame:
    """Panel rows shaped as documents with a unique ``_id``."""
    return panel.select(document_id().alias("_id"), *panel.columns)


def export_panel_documents(panel: DataFrame, fmt: str = "mongodb", options: dict | None = None) -> DataFrame:
    """Replace the target collection with the panel's documents, or write them to the new folder ``path``.

    Returns the documents as read back from a file target, or the written
    frame for other sources.
    """
    check_unique(panel)
    docs = panel_documents(panel)
    options = dict(options or {})
    writer = docs.write.format(fmt)
    if fmt == "mongodb":
        options.setdefault("operationType", "replace")
        options.setdefault("idFieldList", "_id")
    path = options.pop("path", None)
    writer = writer.options(**options)
    if path is not None:
        writer.save(path)
        return docs.sparkSession.read.format(fmt).schema(docs.schema).load(path)
    writer.mode("overwrite").save()
    return docs
