"""Keep one document of each near-duplicate group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.simhash import near_duplicates
from textloom.session import materialize


def one_of_each_group(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one document left of each near-duplicate group: the smallest id, then the smallest content hash.

    A null id comes last. Of a row repeated whole, one stays.
    """
    hashed = docs.withColumns({"_content": F.xxhash64(F.struct("*")), "_doc": F.col(id_col)})
    groups = near_duplicates(hashed, text, ["_doc", "_content"], "_doc")
    place = F.struct(F.col("_doc").isNull().alias("last"), "_doc", "_content")
    groups = materialize(groups, "document_groups")
    best = materialize(groups.groupBy("group").agg(F.min(place).alias("best")).select("best._doc", "best._content"), "kept_documents")
    packed = docs.select(F.struct("*").alias("row"), F.xxhash64(F.struct("*")).alias("hash"), F.col(id_col).alias("id"))
    kept = packed.join(best, packed.id.eqNullSafe(best._doc) & (packed.hash == best._content), "left_semi").select("row.*")
    repeated = groups.join(best, ["_content"], "left_semi").count() > best.count()
    return kept.dropDuplicates() if repeated else kept
