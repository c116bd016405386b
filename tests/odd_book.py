"""Add edge-case rows to a customer dataset. All names and values are synthetic test data."""

from datetime import datetime, timedelta
from itertools import cycle
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortwise.columns import FEATURES, NUMERIC_COLUMNS
from cohortwise.sources.book import SCHEMAS

NAMES = (
    None,
    "",
    "  spaced  ",
    'The "Quoted", Ltd',
    "two\nlines",
    "carriage\rreturn and\r\nboth",
    "back\\slash\\",
    "#hash",
    "CAFÉ ROYAL",
    "cafe\u0301 decomposed",
    '""',
    "long " * 5000 + "café",
)

# Includes the int64 limits and IDs above 2**53, where doubles lose integer precision.
IDS = (-(2**63), -5, 0, 2**53 + 1, 2**53 + 2, 2**63 - 1, *range(1, 55))


def _make_features(*values: float | None) -> dict:
    return dict(zip(FEATURES, values, strict=True))


def _make_customers() -> list[dict]:
    edge_cases = [
        _make_features(None, None, None, None, None, None),
        _make_features(nan, inf, -inf, nan, None, 0)
        | dict.fromkeys(NUMERIC_COLUMNS[:-1], inf),
        _make_features(-0.0, 0.0, -0.0, 0.0, 0, 0)
        | {"gep_fin_full": 0.0, "clm_inc_full": 5.0},
        _make_features(3e9, 4e7, 2e9, 60.0, 14, 16)
        | {"customer_segment": "A+", "actual_loss_ratio": 1e60},
        _make_features(-8e8, 12.5, -3.0, 0.25, 2, 9)
        | {"customer_segment": "a", "customer_portfolio": "mid"},
        _make_features(5e-324, 1.0, 1.0, 1.0, 2, 0)
        | {"customer_segment": "", "active_customer": "", "insp_flag": "Y "},
    ]
    duplicate_row = _make_features(750.0, 0.0, 0.0, 1.0, 2, 0) | {
        "customer_portfolio": "MID",
        "active_customer": "y",
    }
    rows = edge_cases + [duplicate_row] * (len(IDS) - len(edge_cases))
    return [
        row | {"customer_id": customer_id, "client_name": name}
        for row, customer_id, name in zip(rows, IDS, cycle(NAMES))
    ]


def _make_assignments() -> list[dict]:
    """Build two degenerate runs, plus a singleton cluster, noise and a cluster with no centre for the active run."""
    main_run = [
        (customer_id, "main", {3: 11, 4: -1, 5: 77}.get(i, i % 2))
        for i, customer_id in enumerate(IDS)
    ]
    degenerate_runs = [(customer_id, "all noise", -1) for customer_id in IDS[:9]] + [
        (customer_id, "departed", customer_id % 2) for customer_id in range(900, 904)
    ]
    return [
        dict(zip(("customer_id", "run_name", "cluster"), row))
        for row in main_run + degenerate_runs
    ]


def _make_updates() -> list[dict]:
    """Build updates, mostly for one customer, with tied, null and period-end timestamps and some duplicates."""
    timestamps = [
        datetime(2025, 3, 31, 23, 59, 59, 999999),
        datetime(2025, 4, 1),
        datetime(2025, 3, 30, 1, 30),
        None,
    ]
    rows = [
        {
            "update_id": -i,
            "customer_id": 1 if i % 7 else IDS[i % 6],
            "as_of": timestamps[i % 4],
        }
        | {"exported_at": datetime(2025, 4, 2) + timedelta(days=i)}
        | {name: row[name] for name in FEATURES}
        for i, row in enumerate(_make_customers()[:7] * 30 + _make_customers()[:5], 1)
    ]
    return rows + rows[::9]


def write_edge_case_dataset(source_dir: Path, target_dir: Path) -> None:
    """Copy a dataset and add edge-case rows, including a singleton's centre and its duplicate in the active model."""
    dims = ("x1", "x2", "x3", "x4", "x5", "x6")
    extra_rows = {
        "customer_export": _make_customers(),
        "saved_assignments": _make_assignments(),
        "customer_updates": _make_updates(),
        "model_centers": [
            {"run_name": "main", "cluster": cluster} | dict.fromkeys(dims, 6.0)
            for cluster in (11, 15)
        ],
        "cluster_names": [{"run_name": "main", "cluster": 11, "cluster_label": ""}],
    }
    for name in ("customer_export", *SCHEMAS):
        table = pq.read_table(source_dir / f"{name}.parquet")
        extended = pa.concat_tables(
            [pa.Table.from_pylist(extra_rows.get(name, []), table.schema), table]
        )
        pq.write_table(extended, target_dir / f"{name}.parquet")
