"""Jobs over the contract table: typed read schemas, empty typed tables and version changes."""

from __future__ import annotations

from strata import tables
from strata.operators import contracts


def scan_with_contract(spark, root):
    """Every contract field with its engine type: the typed read schemas."""
    return contracts.read_schemas(tables.contract_fields(spark, root))


def empty_typed_table(spark, root):
    """The empty typed table each contract gives a gate's unused side."""
    return contracts.empty_typed_tables(spark, tables.contract_fields(spark, root))


def contract_version_diff(spark, root):
    """Field changes between consecutive versions of each contract."""
    return contracts.version_changes(tables.contract_fields(spark, root))
