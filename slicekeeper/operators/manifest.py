"""The archive manifest: one row per archived slice, kept as a Parquet table.

Each change (new slices, restore stamps, tombstones) produces a new manifest version in a new
location; nothing is updated in place.  Key: ``(schema_name, table_name, content_date)``
with table names stored without surrounding double quotes.

A slice may be archived by several runs, and by another tool before them.  Its ``parts`` tell them
apart: one entry per run with its own row count and its own archive, restore and delete times.  A part
is *held* while it is neither restored nor deleted.  The slice's own columns follow from its parts, so
returning what one run archived leaves the others restorable.  A manifest without ``parts`` comes from
another tool: each of its slices is one part without a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicekeeper.functions.dates import lit_ts, unquote
from slicekeeper.operators import SLICE_KEY

MANIFEST_COLUMNS = [
    "policy_id", "schema_name", "table_name", "content_date", "whole_table", "path", "content_rows",
    "archived_at", "restored_at", "deleted_at", "template", "schema_json", "run_ids", "parts",
]
PART_TYPES = {
    "run_id": "string", "source": "string", "path": "string", "content_rows": "bigint", "archived_at": "timestamp",
    "restored_at": "timestamp", "deleted_at": "timestamp", "schema_json": "string", "policy_id": "int",
}


def one_row_per_slice(manifest: DataFrame) -> DataFrame:
    """Unquote table names and keep one row per key: latest ``archived_at``, then most rows.

    Runs as a grouped ``max_by`` so a key repeated many times is resolved by partial
    aggregation instead of a window over all its copies.
    """
    cols = [c for c in MANIFEST_COLUMNS if c in manifest.columns]
    m = manifest.withColumn("table_name", unquote(F.col("table_name")))
    row = F.struct(*[F.col(c) for c in cols if c not in SLICE_KEY])
    rank = F.struct(F.col("archived_at"), F.col("content_rows"))
    best = m.groupBy(*SLICE_KEY).agg(F.max_by(row, rank).alias("r"))
    return best.select(*[F.col(c) if c in SLICE_KEY else F.col("r")[c].alias(c) for c in cols])


def normalize_manifest(manifest: DataFrame) -> DataFrame:
    """Clean an inherited manifest: unquoted names, stale tombstones cleared, one row per slice."""
    m = manifest.withColumn(
        "deleted_at",
        F.when(F.col("archived_at") > F.col("deleted_at"), F.lit(None).cast("timestamp")).otherwise(F.col("deleted_at")),
    )
    return one_row_per_slice(m)


def _part(values: dict[str, Column]) -> Column:
    return F.struct(*[values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in PART_TYPES.items()])


def with_parts(manifest: DataFrame) -> DataFrame:
    """One row per slice, each with its ``parts``."""
    slices = one_row_per_slice(manifest)
    if "parts" in slices.columns:
        return slices
    known = {name: F.col(name) for name in ("path", "content_rows", "archived_at", "deleted_at", "schema_json", "policy_id") if name in slices.columns}
    known["restored_at"] = F.when(F.col("restored_at") >= F.col("archived_at"), F.col("restored_at"))
    return slices.withColumn("parts", F.array(_part(known)))


def is_held(part: Column) -> Column:
    return part["restored_at"].isNull() & part["deleted_at"].isNull()


def slice_parts(manifest: DataFrame) -> DataFrame:
    """The manifest as a table of parts: one row per slice and run; ``run_id`` is NULL for another tool's archive."""
    parts = with_parts(manifest).select(*SLICE_KEY, "whole_table", "template", F.explode("parts").alias("part"))
    return parts.select(*SLICE_KEY, "whole_table", "template", "part.*", is_held(F.col("part")).alias("held"))


def other_tools_slices(manifest: DataFrame) -> DataFrame:
    """The manifest as if this library had archived nothing: counts, times and paths of the other tool's archives."""
    if "parts" not in manifest.columns:
        return manifest
    names = [name for name in PART_TYPES if name not in ("run_id", "source", "policy_id") and name in manifest.columns]
    other = F.get(F.filter("parts", lambda part: part["run_id"].isNull()), F.lit(0))
    return manifest.filter(F.exists("parts", lambda part: part["run_id"].isNull())).withColumn("_other", other).withColumns(
        {name: F.col("_other")[name] for name in names}).drop("_other", "parts")


def rows_in(parts: Column) -> Column:
    """A slice's row count: what is held, else what was restored since it was last archived, else what was deleted."""
    last = F.array_max(F.transform(parts, lambda part: part["archived_at"]))
    total = lambda chosen: F.aggregate(chosen, F.lit(0).cast("bigint"), lambda sum_, part: sum_ + part["content_rows"])
    held = F.filter(parts, is_held)
    back = F.filter(parts, lambda part: part["deleted_at"].isNull() & (part["restored_at"] >= last))
    gone = F.filter(parts, lambda part: part["deleted_at"].isNotNull())
    return F.when(F.size(held) > 0, total(held)).when(F.size(back) > 0, total(back)).otherwise(total(gone))


def upsert_manifest(manifest: DataFrame, new: DataFrame, run_id: str | None = None) -> DataFrame:
    """Add newly archived parts to the manifest.

    ``new`` has one row per slice, all archived by ``run_id``, or one per slice and run with a ``run_id``
    column.  New slices are inserted.  A known slice gets a further part: its count becomes what all held
    parts hold together, so rows that are live again or deleted no longer count; archive time and template
    are taken from the new row, the tombstone is cleared and the run is appended to ``run_ids``.  A run the
    slice already lists changes nothing.  Slices without a new row pass unchanged.
    """
    if "run_id" not in new.columns:
        new = new.withColumn("run_id", F.lit(run_id))
    carried = [c for c in ("policy_id", "whole_table", "path", "template", "schema_json") if c in new.columns]
    part = _part({name: F.col(name) for name in PART_TYPES if name in new.columns and name not in ("restored_at", "deleted_at")})
    n = new.groupBy(*SLICE_KEY).agg(
        F.max_by(F.struct(*carried), "archived_at").alias("n"), F.max("archived_at").alias("n_archived_at"),
        F.array_sort(F.collect_list(part)).alias("n_parts"))
    old = with_parts(manifest)
    o = old.select(*SLICE_KEY, F.struct(*[c for c in old.columns if c not in SLICE_KEY]).alias("o"))
    j = o.join(n, SLICE_KEY, "full_outer")
    known = F.coalesce(F.col("o.run_ids"), F.array().cast("array<string>"))
    j = j.withColumn("_fresh", F.filter("n_parts", lambda p: ~F.array_contains(known, p["run_id"])))
    j = j.withColumn("_parts", F.when(F.col("o").isNull(), F.col("n_parts")).when(
        F.size("_fresh") > 0, F.concat("o.parts", "_fresh")).otherwise(F.col("o.parts")))
    is_new, grown = F.col("o").isNull(), F.coalesce(F.size("_fresh") > 0, F.lit(False))

    def old_or_new(name: str) -> Column:
        return F.when(is_new, F.col("n")[name] if name in carried else F.lit(None)).otherwise(F.col("o")[name]).alias(name)

    runs = F.transform("_fresh", lambda p: p["run_id"])
    return j.select(
        old_or_new("policy_id"), *SLICE_KEY, old_or_new("whole_table"), old_or_new("path"),
        F.when(is_new | grown, rows_in(F.col("_parts"))).otherwise(F.col("o.content_rows")).alias("content_rows"),
        F.when(is_new | grown, F.col("n_archived_at")).otherwise(F.col("o.archived_at")).alias("archived_at"),
        F.col("o.restored_at").alias("restored_at"),
        F.when(~grown, F.col("o.deleted_at")).alias("deleted_at"),
        F.when(is_new | grown, F.col("n.template")).otherwise(F.col("o.template")).alias("template"),
        old_or_new("schema_json"),
        F.when(grown, F.concat(known, runs)).otherwise(F.col("o.run_ids")).alias("run_ids"),
        F.col("_parts").alias("parts"),
    )


def stamp(manifest: DataFrame, keys: DataFrame, column: str, at) -> DataFrame:
    """Set ``column`` (``restored_at`` or ``deleted_at``) to ``at`` on the slices whose key is in ``keys``.

    Restoring concerns the parts that are held, deleting those not yet deleted.  With a ``run_id`` in
    ``keys`` (NULL for another tool's archive) only the parts of those runs are concerned.  A slice is
    deleted once all its parts are.
    """
    manifest = manifest.withColumn("table_name", unquote(F.col("table_name")))
    order = [c for c in MANIFEST_COLUMNS if c in manifest.columns]
    if "parts" not in manifest.columns:
        flagged = keys.select(*SLICE_KEY).distinct().withColumn("_hit", F.lit(True))
        hit = F.when(F.col("_hit"), lit_ts(at)).otherwise(F.col(column))
        return manifest.join(flagged, SLICE_KEY, "left").withColumn(column, hit).select(*order)
    run = F.coalesce("run_id", F.lit("")) if "run_id" in keys.columns else F.lit(None).cast("string")
    flagged = keys.select(*SLICE_KEY, run.alias("_run")).groupBy(*SLICE_KEY).agg(F.collect_set("_run").alias("_runs"))

    def stamped(part: Column) -> Column:
        named = F.array_contains("_runs", F.coalesce(part["run_id"], F.lit(""))) | (F.size("_runs") == 0)
        concerned = is_held(part) if column == "restored_at" else part["deleted_at"].isNull()
        return F.when(named & concerned, part.withField(column, lit_ts(at))).otherwise(part)

    j = manifest.join(flagged, SLICE_KEY, "left").withColumn("_parts", F.transform("parts", stamped))
    hit = F.col("_runs").isNotNull()
    if column == "deleted_at":
        hit = hit & F.forall("_parts", lambda part: part["deleted_at"].isNotNull())
    return j.withColumns({
        column: F.when(hit, lit_ts(at)).otherwise(F.col(column)),
        "content_rows": F.when(F.col("_runs").isNotNull(), rows_in(F.col("_parts"))).otherwise(F.col("content_rows")),
        "parts": F.when(F.col("_runs").isNotNull(), F.col("_parts")).otherwise(F.col("parts")),
    }).select(*order)


def replace_parts(manifest: DataFrame, run_id: str, new: DataFrame, new_run_id: str, at) -> DataFrame:
    """Let ``new_run_id`` stand for what ``run_id`` archived of the slices in ``new``, with their ``content_rows`` left.

    A part without rows is deleted at ``at``, and so is its slice if nothing else is left of it.
    """
    left = new.select(*SLICE_KEY, F.col("content_rows").alias("_left"))

    def replaced(part: Column) -> Column:
        emptied = F.when(F.col("_left") == 0, lit_ts(at)).otherwise(part["deleted_at"])
        changed = part.withField("run_id", F.lit(new_run_id)).withField("content_rows", F.col("_left")).withField("deleted_at", emptied)
        return F.when(part["run_id"] == run_id, changed).otherwise(part)

    hit, runs = F.col("_left").isNotNull(), F.transform("run_ids", lambda run: F.when(run == run_id, new_run_id).otherwise(run))
    j = with_parts(manifest).join(left, SLICE_KEY, "left").withColumn("_parts", F.transform("parts", replaced))
    gone = hit & F.forall("_parts", lambda part: part["deleted_at"].isNotNull())
    return j.withColumns({
        "content_rows": F.when(hit, rows_in(F.col("_parts"))).otherwise(F.col("content_rows")),
        "deleted_at": F.when(gone, lit_ts(at)).otherwise(F.col("deleted_at")),
        "run_ids": F.when(hit, runs).otherwise(F.col("run_ids")),
        "parts": F.when(hit, F.col("_parts")).otherwise(F.col("parts")),
    }).select(*[c for c in MANIFEST_COLUMNS if c in j.columns])


def move_parts(manifest: DataFrame, moved: DataFrame) -> DataFrame:
    """Record that the parts in ``moved`` (slice key and ``run_id``) now lie at its ``path``.

    The slice's own path follows its last part.
    """
    places = moved.groupBy(*SLICE_KEY).agg(F.map_from_entries(F.collect_list(F.struct("run_id", "path"))).alias("_places"))
    place = lambda part: F.coalesce(F.try_element_at("_places", F.coalesce(part["run_id"], F.lit(""))), part["path"])
    j = with_parts(manifest).join(places, SLICE_KEY, "left")
    parts = F.when(F.col("_places").isNull(), F.col("parts")).otherwise(
        F.transform("parts", lambda part: part.withField("path", place(part))))
    return j.withColumn("parts", parts).withColumn(
        "path", F.when(F.col("_places").isNull(), F.col("path")).otherwise(F.element_at("parts", -1)["path"])
    ).select(*[c for c in MANIFEST_COLUMNS if c in j.columns])
