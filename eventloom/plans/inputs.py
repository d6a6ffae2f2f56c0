"""Derived inputs shared by the query plans of one data folder.

``Inputs`` reads each table once per plan and builds the derived frames
(current IDLs, registry, catalog, usable and successful transactions, the
archive's event rows) lazily, so a plan only pays for what it uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import catalog as cat
from ..operators.decode import with_decode_errors
from ..operators.indexing import decode_identified, identified_events, index_transactions, payload_transactions
from ..shipping import ship_package
from ..sources import idls, transactions
from ..sources.tables import read_table


class Inputs:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # -- schemas ------------------------------------------------------------
    @cached_property
    def idl_files(self) -> DataFrame:
        return self.table("idl_files")

    @cached_property
    def current_idls(self) -> DataFrame:
        return idls.current_idls(self.idl_files)

    @cached_property
    def registry_rows(self) -> list:
        """The program registry, collected once (bounded by schemas plus override arguments)."""
        reg = cat.program_registry(self.current_idls, self.table("prefix_args"))
        return sorted(reg.collect(), key=lambda r: r.program_id)

    @cached_property
    def registry(self) -> DataFrame:
        return self.spark.createDataFrame(self.registry_rows, "program_id string, prefix string, has_idl boolean")

    @cached_property
    def entries(self) -> list[cat.CatalogEntry]:
        ship_package(self.spark)
        return cat.collect_catalog(cat.event_catalog(self.current_idls, self.registry))

    @cached_property
    def catalog(self) -> DataFrame:
        """The event catalog as a small local frame built from the collected entries."""
        return cat.catalog_frame(self.spark, self.entries)

    @cached_property
    def registry_ids(self) -> list[str]:
        return [r.program_id for r in self.registry_rows]

    # -- transactions -------------------------------------------------------
    @cached_property
    def txns(self) -> DataFrame:
        return transactions.read_transactions(self.table("txn_archive"))

    @cached_property
    def usable(self) -> DataFrame:
        return transactions.usable(self.txns)

    @cached_property
    def successful(self) -> DataFrame:
        return transactions.successful_transactions(self.txns)

    @cached_property
    def listing(self) -> DataFrame:
        return self.table("sig_listing")

    # -- events -------------------------------------------------------------
    def index(self, txns: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
        return index_transactions(txns, self.entries, extra)

    def checked_catalog(self) -> DataFrame:
        """The catalog; its size was checked when it was collected."""
        return self.catalog

    @cached_property
    def archive_matches(self) -> DataFrame:
        """Identified, undecoded event rows of the archive's successful transactions (one per id)."""
        return identified_events(payload_transactions(self.txns, self.entries), self.entries)

    @cached_property
    def archive_events(self) -> DataFrame:
        """Decoded event rows of the archive's successful transactions (one per id)."""
        return decode_identified(self.archive_matches, self.entries)

    @cached_property
    def archive_checked(self) -> DataFrame:
        """Undecoded event rows with ``decode_error`` only, for counts of events and fallbacks."""
        return with_decode_errors(self.archive_matches, self.entries)

    def archive_events_where(self, condition) -> DataFrame:
        """Decoded event rows that satisfy ``condition`` on undecoded columns, filtered before decoding."""
        return decode_identified(self.archive_matches.filter(condition), self.entries)

    @cached_property
    def notices(self) -> DataFrame:
        return self.table("log_notices")
