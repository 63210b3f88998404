"""Current state of records from repeated pulls and tombstones.

Every resource is pulled again and again: unchanged, changed, landed twice,
deleted, pulled again after a delete.  A record is identified by tenant,
school year, resource name and the document's ``id``; its current version is
the one pulled last (ties: greater file name, then greater row number), and it
is gone when a tombstone for the same key was pulled at or after that version.

The newest version is found with a grouped ``max_by`` rather than a window:
the aggregate combines map-side, so a key with very many versions never lands
whole in one task, and only the fields a model needs travel through the
shuffle because they are extracted from the document before it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.documents import jget, parse_document, quote_numbers

KEY = ["tenant_code", "api_year", "name", "record_id"]
ORDER_COLUMNS = ["pull_timestamp", "filename", "file_row_number"]

# A field spec maps an output column to (JSON path, Spark type); the type
# ``raw`` gives a value's JSON text, and ``number text`` one whose numbers are
# strings, exactly as written (e.g. ``24.00``).
FieldSpec = Mapping[str, tuple[str, str]]


def _field(path: str, type_: str):
    """A typed field of the parsed document, or its text."""
    if type_ == "raw":
        return F.get_json_object("v", path)
    if type_ == "number text":
        return F.get_json_object(quote_numbers("v"), path)
    return jget("doc", path, type_)


def _documents(raw: DataFrame) -> DataFrame:
    """Envelope rows with the document parsed once; null text is skipped at the scan."""
    return raw.where(F.col("v").isNotNull()).select(
        "tenant_code", "api_year", "name", *ORDER_COLUMNS, "v", parse_document("v").alias("doc")
    )


def latest_versions(
    raw: DataFrame,
    fields: FieldSpec | None = None,
    *,
    keep_text: bool = False,
    count_versions: bool = False,
) -> DataFrame:
    """Newest valid version of each record, tombstones not applied.

    Output: the key, ``pull_timestamp``, ``filename``, ``file_row_number``,
    the requested fields, ``v`` when ``keep_text``, and with ``count_versions``
    also ``versions`` (distinct landed rows of the key) and ``changed``
    (whether the key's document texts differ).
    """
    fields = dict(fields or {})
    docs = _documents(raw)
    docs = docs.select(
        "tenant_code", "api_year", "name", *ORDER_COLUMNS, "v",
        jget("doc", "$.id").alias("record_id"),
        *[_field(path, type_).alias(col) for col, (path, type_) in fields.items()],
    )
    winner = F.struct(
        F.col("record_id").alias("_rid"),
        *ORDER_COLUMNS,
        *fields.keys(),
        *(["v"] if keep_text else []),
    )
    aggs = [F.max_by(winner, F.struct(*ORDER_COLUMNS)).alias("_w")]
    if count_versions:
        aggs += [
            F.count_distinct("filename", "file_row_number").alias("versions"),
            (F.min("v") != F.max("v")).alias("changed"),
        ]
    out = docs.groupBy(*KEY).agg(*aggs)
    # Invalid documents have no id and form a null-id group per resource; the
    # filter reads the aggregate's output so the parse is not repeated below it.
    out = out.where(F.col("_w._rid").isNotNull())
    cols = [*KEY, *[F.col(f"_w.{c}").alias(c) for c in ORDER_COLUMNS]]
    cols += [F.col(f"_w.`{c}`").alias(c) for c in fields]
    if keep_text:
        cols.append(F.col("_w.v").alias("v"))
    if count_versions:
        cols += ["versions", "changed"]
    return out.select(*cols)


def tombstones(deletes: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Latest tombstone per record key: ``deleted_at`` is its pull time.

    Repeated tombstones collapse map-side; tombstones without an id never
    match a record, because a join key that is null matches nothing.
    """
    d = deletes
    if names is not None:
        d = d.where(F.col("name").isin(list(names)))
    d = d.where(F.col("v").isNotNull()).select(
        "tenant_code", "api_year", "name", "pull_timestamp",
        jget(parse_document("v"), "$.id").alias("record_id"),
    )
    return d.groupBy(*KEY).agg(F.max("pull_timestamp").alias("deleted_at"))


def drop_deleted(latest: DataFrame, tombs: DataFrame) -> DataFrame:
    """Remove versions that a tombstone pulled at or after them deletes.

    The join key equals the grouping key of ``latest``, so the record side
    keeps its partitioning and only the tombstones are shuffled (or broadcast
    by adaptive execution when they turn out small).
    """
    t = tombs.select(*KEY, "deleted_at")
    cond = [latest[k] == t[k] for k in KEY] + [t["deleted_at"] >= latest["pull_timestamp"]]
    return latest.join(t, cond, "left_anti")


def current_records(
    raw: DataFrame,
    deletes: DataFrame,
    fields: FieldSpec | None = None,
    *,
    names: Iterable[str] | None = None,
    keep_text: bool = False,
    count_versions: bool = False,
) -> DataFrame:
    """Current records: newest valid version per key, less deleted ones."""
    if names is not None:
        names = list(names)
        raw = raw.where(F.col("name").isin(names))
    latest = latest_versions(raw, fields, keep_text=keep_text, count_versions=count_versions)
    return drop_deleted(latest, tombstones(deletes, names))


def last_per(df: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """One row per ``by`` group: the row greatest in ``order`` (a pre-aggregated pick)."""
    rest = [c for c in df.columns if c not in by]
    w = F.max_by(F.struct(*rest), F.struct(*order)).alias("_w")
    return df.groupBy(*by).agg(w).select(*by, *[F.col(f"_w.`{c}`").alias(c) for c in rest])


def staged_fields(staged: DataFrame, fields: FieldSpec | None = None, *, keep_text: bool = False) -> DataFrame:
    """Typed fields of stored current records (key, order columns and ``v``), whose documents are known to be valid."""
    fields = dict(fields or {})
    docs = staged.select(*KEY, *ORDER_COLUMNS, "v", F.try_parse_json("v").alias("doc"))
    return docs.select(
        *KEY, *ORDER_COLUMNS,
        *[_field(path, type_).alias(col) for col, (path, type_) in fields.items()],
        *(["v"] if keep_text else []),
    )
