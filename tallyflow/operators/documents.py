"""Store records as documents and back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Document field names and the store columns they hold.
DOCUMENT_FIELDS = (("lineId", "line_id"), ("productId", "product_id"), ("count", "total"))
DOCUMENT_DDL = "lineId STRING, productId STRING, count BIGINT"


def to_documents(store: DataFrame, extra: dict[str, object] | None = None) -> DataFrame:
    """doc_id and a JSON document holding every field by name, nulls written as null."""
    fields = [F.col(col).alias(name) for name, col in DOCUMENT_FIELDS]
    fields += [F.lit(v).alias(k) for k, v in (extra or {}).items()]
    doc = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return store.select("doc_id", doc.alias("document"))


def from_documents(docs: DataFrame, column: str = "document") -> DataFrame:
    """Typed store records read from documents by field name.

    Unknown fields are ignored; a missing or null field gives null.
    """
    parsed = F.from_json(F.col(column), DOCUMENT_DDL)
    return docs.select("doc_id", parsed.alias("_d")).select(
        "doc_id", *[F.col("_d." + name).alias(col) for name, col in DOCUMENT_FIELDS])
