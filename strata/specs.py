"""Dataset specifications and contracts: the declarative description each load runs from.

Contracts and specs are configuration: a handful of rows per dataset.  They are read from their tables
once per run and held as small immutable values; no record data ever passes through them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import types as ftypes
from strata.functions.rules import TRANSACTION_RULES, Rule

SUPPORTED_FORMATS = ("jsonl", "json", "csv")


@dataclass(frozen=True)
class ContractField:
    name: str
    label: str
    pos: int
    required: bool = False
    value_format: str | None = None

    @property
    def spark_type(self) -> str:
        return ftypes.spark_type_name(self.label)


@dataclass(frozen=True)
class Contract:
    dataset_name: str
    version: int
    fields: tuple[ContractField, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def schema(self) -> T.StructType:
        """The typed read schema: fields in contract order, engine types, all nullable."""
        return T.StructType([T.StructField(f.name, ftypes.spark_type(f.label), True) for f in self.fields])


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    input_format: str
    input_path: str
    contract_version: int
    reader_options: dict = field(default_factory=dict)
    dedup_key: str = "txn_id"
    order_column: str | None = None
    bronze_mode: str = "append"
    silver_mode: str = "overwrite"
    environment: str | None = None
    # How the batch schema is found: the contract as read schema ("declared"), inference then the gate
    # ("infer_then_check"), or inference alone ("infer").
    schema_mode: str = "declared"
    # Row rules in the order they are checked, and the condition a key's latest version meets to be published.
    rules: tuple[Rule, ...] = TRANSACTION_RULES
    publish_when: str = "amount > 0"
    # Typed fields the producer lands with each JSON record beside those of the contract, such as ``landed_at``.
    lineage_fields: dict = field(default_factory=dict)


def contracts_from_table(contract_fields: DataFrame) -> dict[tuple[str, int], Contract]:
    """All contracts in a contract table, keyed by (dataset_name, version).

    Rows equal in (dataset, version, position) are copies of one field and are kept once.
    """
    rows = (contract_fields
            .dropDuplicates(["dataset_name", "contract_version", "field_pos"])
            .select("dataset_name", "contract_version", "field_pos", "field_name", "type_label",
                    "required", "value_format")
            .collect())
    grouped: dict[tuple[str, int], list[ContractField]] = {}
    for r in rows:
        grouped.setdefault((r.dataset_name, r.contract_version), []).append(
            ContractField(r.field_name, r.type_label, r.field_pos, bool(r.required), r.value_format))
    return {k: Contract(k[0], k[1], tuple(sorted(v, key=lambda f: f.pos))) for k, v in grouped.items()}


def load_contract(contract_fields: DataFrame, dataset_name: str, version: int) -> Contract:
    """One contract, by dataset and version; refused when absent."""
    table = contract_fields.filter((F.col("dataset_name") == dataset_name) & (F.col("contract_version") == version))
    found = contracts_from_table(table)
    if (dataset_name, version) not in found:
        raise ValueError(f"No contract {dataset_name} version {version}")
    return found[(dataset_name, version)]


def parse_options(text: str | None) -> dict:
    """Reader options stored as a JSON object; NULL means none."""
    if not text:
        return {}
    value = json.loads(text)
    return {str(k): str(v) for k, v in (value or {}).items()}


def parse_rules(text: str | None) -> tuple[Rule, ...]:
    """Row rules stored as a JSON array of ``{"reason": ..., "predicate": ...}``; NULL means the transaction rules."""
    if not text:
        return TRANSACTION_RULES
    return tuple(Rule(r["reason"], r["predicate"]) for r in json.loads(text))


def specs_from_table(dataset_specs: DataFrame, input_root: str | None = None) -> list[DatasetSpec]:
    """Dataset specs from their table.  ``input_root`` re-homes landing folders below another root.

    The columns ``rules`` (see :func:`parse_rules`), ``publish_when`` and ``schema_mode`` are optional.
    """
    out = []
    for r in dataset_specs.orderBy("dataset_name").collect():
        path, more = r.input_path, r.asDict()
        if input_root is not None:
            path = f"{input_root.rstrip('/')}/{path.lstrip('/')}"
        out.append(DatasetSpec(
            name=r.dataset_name, input_format=r.input_format, input_path=path,
            contract_version=r.contract_version, reader_options=parse_options(r.reader_options),
            dedup_key=r.dedup_key or "txn_id", order_column=r.order_column,
            bronze_mode=r.bronze_mode or "append", silver_mode=r.silver_mode or "overwrite",
            environment=r.environment, schema_mode=more.get("schema_mode") or "declared",
            rules=parse_rules(more.get("rules")), publish_when=more.get("publish_when") or "amount > 0"))
    return out
