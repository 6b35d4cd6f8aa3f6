"""The inputs of one retention run and the DataFrames derived from them, built once."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicekeeper.operators import selection as sel
from slicekeeper.sources.tables import Tables


class RetentionScope:
    """Policies, inventory, parents, payload and manifest as of one date.

    Derived frames are lazy and built at most once per scope, so a job that needs the
    worklist, the slice counts and the unheld slices plans each of them a single time.
    """

    def __init__(self, spark: SparkSession, tables: Tables, as_of, policy_id: int | list[int] | None = None,
                 manifest: DataFrame | None = None, inventory: DataFrame | None = None,
                 payload: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.t = tables
        self.as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
        self.policy_id = policy_id
        self._manifest = manifest
        self._inventory = inventory
        self._payload = payload

    @property
    def policies(self) -> DataFrame:
        return self.t.policies

    @property
    def manifest(self) -> DataFrame:
        return self._manifest if self._manifest is not None else self.t.manifest

    @property
    def inventory(self) -> DataFrame:
        return self._inventory if self._inventory is not None else self.t.table_inventory

    @cached_property
    def payload(self) -> dict[str, DataFrame]:
        return self._payload if self._payload is not None else self.t.payload()

    @cached_property
    def parents(self) -> dict[str, DataFrame]:
        return {"invoices": self.t.invoices}

    @cached_property
    def policy_rows(self) -> list:
        """The policy table brought to the driver once (a small configuration table)."""
        return self.policies.collect()

    @cached_property
    def date_cols(self) -> list[str]:
        return sel.policy_date_columns(self.policies, self.policy_rows)

    @cached_property
    def row_bound(self):
        """A day no due slice reaches: rows on or after it are never read by the row scans."""
        return sel.max_cutoff(self.policies, self.as_of, self.policy_rows)

    @cached_property
    def worklist(self) -> DataFrame:
        return sel.worklist(self.spark, self.inventory, self.policies, self.parents, self.as_of, self.policy_id,
                            self.policy_rows)

    @cached_property
    def counts(self) -> DataFrame:
        return sel.slice_counts(self.payload, self.date_cols)

    @cached_property
    def due(self) -> DataFrame:
        pinned = self.__dict__.get("counts")
        counts = sel.slice_counts(self.payload, self.date_cols, self.row_bound) if pinned is None else pinned
        return sel.due_slices(self.worklist, counts)

    @cached_property
    def unheld(self) -> DataFrame:
        return sel.apply_restore_hold(self.due, self.manifest, self.policies, self.as_of)

    def pin_counts(self, counts: DataFrame) -> None:
        """Use ``counts`` (the slice counts, written out by the job) from now on."""
        self.__dict__["counts"] = counts
        for derived in ("due", "unheld"):
            self.__dict__.pop(derived, None)

    def archiving(self) -> DataFrame:
        """Unheld due slices of policies that archive (``keep_days >= 0``)."""
        return self.unheld.filter(F.col("keep_days") >= 0)

    def deleting(self) -> DataFrame:
        """Due slices of delete-only policies (``keep_days < 0``)."""
        return self.due.filter(F.col("keep_days") < 0)
