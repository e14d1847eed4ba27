"""Reshaping of JSON-LD documents from a document collection.

Input documents have ``_id`` (the source key) and ``doc`` (the whole
document as JSON text). The ``jsonld`` member is parsed with ``from_json``
into the two fields used here; other members are skipped by the parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING_JSONLD = "missing_jsonld"
MISSING_ID = "missing_id"

# A number as the value of @id or @type. It is quoted before parsing, so that its digits stay as written (1.10). In a
# text that quotes JSON, a backslash stands before the second quote, so no text matches.
_NUMBER = r'("@(?:id|type)"\s*:\s*)(-?[0-9][0-9.eE+-]*)(?=\s*[,}])'
_JSONLD_SCHEMA = "jsonld STRUCT<`@id`: STRING, `@type`: STRING>"


def project_jsonld(docs: DataFrame) -> DataFrame:
    """``_id, id, type, reason`` per document.

    ``id`` is ``@id`` as text (a string as is, another value as compact
    JSON); ``type`` likewise for ``@type``. ``reason`` is ``missing_jsonld``
    when ``jsonld`` is absent, null or not an object, ``missing_id`` when
    ``@id`` is absent or null, else null; rejected documents get null id and
    type.
    """
    parsed = F.from_json(F.regexp_replace("doc", _NUMBER, '$1"$2"'), _JSONLD_SCHEMA, {"mode": "PERMISSIVE"})
    jsonld = parsed["jsonld"]
    reason = (F.when(jsonld.isNull(), F.lit(MISSING_JSONLD))
               .when(jsonld["@id"].isNull(), F.lit(MISSING_ID)))
    ok = reason.isNull()
    return docs.select("_id", F.when(ok, jsonld["@id"]).alias("id"),
                       F.when(ok, jsonld["@type"]).alias("type"),
                       reason.alias("reason"))


def enforce_keyed(projected: DataFrame, on_error: str = "fail") -> DataFrame:
    """Keep documents that can be keyed; ``fail`` stops the job at the first
    one that cannot, ``quarantine`` leaves them out."""
    reason = F.col("reason")
    if on_error == "fail":
        return projected.where(F.when(reason.isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("document "), F.col("_id"),
                                   F.lit(" cannot be keyed: "), reason))))
    if on_error == "quarantine":
        return projected.where(reason.isNull())
    raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")


def keyed_documents(projected: DataFrame) -> DataFrame:
    """One ``{_id: id, id, type}`` document per distinct id; among documents
    sharing an id, the one with the greatest source ``_id`` wins. Map-side
    partial aggregation keeps one candidate per id and task."""
    best = F.max(F.struct(F.col("_id").alias("src"), F.col("type")))
    return (projected.groupBy("id").agg(best.alias("b"))
                     .select(F.col("id").alias("_id"), "id", F.col("b.type").alias("type")))
