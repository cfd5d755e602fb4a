"""Run an ingestion from the command line (for example under ``spark-submit``).

    python -m strata --config /data/config --lake /mnt/lake [--input-root /mnt] \
        [--layer bronze|silver|both] [--dataset NAME|all] [--run-id ID] [--environment prod]

``--config`` is the folder holding ``dataset_specs.parquet`` and ``contract_fields.parquet``.  Landing
folders named by the specs are read below ``--input-root`` when given.  The run's audit rows are appended
to ``<lake>/audit`` and printed.  The exit status is 0 when no step ended in CRITICAL_ERROR.
"""

from __future__ import annotations

import argparse
import sys
import uuid

from strata import specs, tables
from strata.plans import ingest
from strata.session import build_session


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the selected steps and print their audit rows."""
    parser = argparse.ArgumentParser(prog="python -m strata", description="Load datasets into bronze and silver.")
    parser.add_argument("--config", required=True, help="folder with dataset_specs.parquet and contract_fields.parquet")
    parser.add_argument("--lake", required=True, help="root folder of the bronze, silver and audit tables")
    parser.add_argument("--input-root", default=None, help="folder the specs' landing paths are relative to")
    parser.add_argument("--layer", default="both", help="bronze, silver or both (any case)")
    parser.add_argument("--dataset", default="all", help="an exact dataset name, or all")
    parser.add_argument("--run-id", default=None)
    parser.add_argument("--environment", default=None)
    parser.add_argument("--max-parallel", type=int, default=4, help="dataset steps run at once per layer")
    args = parser.parse_args(argv)

    spark = build_session(app_name="strata-ingest")
    dataset_specs = specs.specs_from_table(tables.dataset_specs(spark, args.config), args.input_root)
    ingest.validate_selection(dataset_specs, args.layer, args.dataset)
    contracts = specs.contracts_from_table(tables.contract_fields(spark, args.config))
    params = ingest.RunParams(run_id=args.run_id or str(uuid.uuid4()), environment=args.environment)
    results = ingest.run(spark, dataset_specs, contracts, ingest.Layout(args.lake.rstrip("/")), params,
                         layer=args.layer, dataset=args.dataset, max_parallel=args.max_parallel)
    for r in results:
        print(f"{r.layer:6} {r.dataset_name or '-':24} {r.status:14} read={r.records_read} good={r.records_good} "
              f"bad={r.records_bad} {r.error_message or ''}")
    return 1 if any(r.status == "CRITICAL_ERROR" for r in results) else 0


if __name__ == "__main__":
    sys.exit(main())
