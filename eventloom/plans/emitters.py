"""Reports that charge each payload to the program that wrote it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import emitters as em
from ..operators import failures, statements, versions
from ..shipping import ship_package
from ..sources.idls import parsed_files
from ..sources.transactions import read_transactions
from .inputs import Inputs


def _responses(inp: Inputs) -> DataFrame:
    return read_transactions(inp.table("txn_archive").unionByName(inp.table("nested_txns")))


def _emitted(inp: Inputs) -> DataFrame:
    return em.payload_emitters(_responses(inp))


def _versions(inp: Inputs) -> list[versions.SchemaVersion]:
    ship_package(inp.spark)
    return versions.schema_versions(parsed_files(inp.idl_files), inp.registry)


def payload_emitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The program executing at each payload line, and its call depth."""
    return _emitted(Inputs(spark, data_dir)).select("signature", "log_index", "program_id", "depth", "discriminator")


def schema_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each program's payloads its current schema decodes, worst first."""
    inp = Inputs(spark, data_dir)
    return em.schema_coverage(_emitted(inp), inp.entries)


def schema_version_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many payloads each version of a program's schema decodes, and over which slots, to match
    schema files to the versions of the program that were deployed."""
    inp = Inputs(spark, data_dir)
    return versions.version_fit(_emitted(inp), _versions(inp))


def recover_old_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events from before a program's upgrade, read by the older schema that fits them."""
    inp = Inputs(spark, data_dir)
    return versions.recovered_events(_emitted(inp), _versions(inp))


def misattributed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed events that are credited to a program that did not write them."""
    inp = Inputs(spark, data_dir)
    return em.misattributed_events(_responses(inp), inp.entries)


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The programs and errors that brought transactions down, with their number and slots."""
    return failures.failure_causes(_responses(Inputs(spark, data_dir)))


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every account received and sent per day, and its running balance, for each program."""
    inp = Inputs(spark, data_dir)
    return statements.account_statements(_emitted(inp), inp.entries)
