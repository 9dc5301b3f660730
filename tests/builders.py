"""Builders for small test tables. All people, addresses and salaries are synthetic."""

import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from movemerit.policy import CYCLE, Run
from movemerit.sources.schemas import SCHEMAS

NOW = datetime(2026, 2, 28, 2)
RUN = Run.starting(NOW)
HOME_ADDRESS = "1 rue des Essais, 34970 Testville"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (8, 10, 12)
    },
}

# A valid default for every column that a test may omit.
_COLUMN_DEFAULTS = {
    "employee_id": "E1",
    "last_name": "Essai",
    "first_name": "Camille",
    "birth_date": date(1990, 5, 17),
    "hire_date": date(2020, 1, 1),
    "address": HOME_ADDRESS,
    "contract_type": "CDI",
    "business_unit": "Commerce",
    "gross_salary": Decimal(50_000),
    "transport_mode": CYCLE,
    "declared_sport": "Running",
    "source_file": "a.xlsx",
    "id_salarie": "E1",
    "nom": "Essai",
    "prenom": "Camille",
    "date_naissance": "1990-05-17",
    "date_embauche": "01/01/2020",
    "adresse": HOME_ADDRESS,
    "type_contrat": "CDI",
    "bu": "Commerce",
    "salaire_brut": "50000",
    "moyen_deplacement": CYCLE,
    "pratique_sport": "Running",
    "start_date": datetime(2025, 6, 1, 8),
    "end_date": datetime(2025, 6, 1, 8, 30),
    "loaded_at": datetime(2025, 6, 1, 9),
    "sport_type": "Running",
    "distance_m": 5000,
    "elapsed_seconds": 1800,
    "lat": 43.6,
    "lon": 3.9,
    "run_id": "20260101020000",
    "run_date": datetime(2026, 1, 1, 2),
    "created_at": datetime(2026, 1, 1, 2),
    "job_version": "3.0.0",
    "requested_at": datetime(2026, 2, 1),
    "emoji": "🏃",
    "lead_in": "Foulées :",
    "has_distance": True,
    "min_speed": 2.0,
    "usual_speed": 3.0,
    "max_speed": 5.0,
    "sheet_kind": "hr",
    "delivered_at": datetime(2026, 2, 1),
}
_AUTO_INCREMENT_COLUMNS = ("activity_id", "source_row", "request_id")


def build_arrow_table(name, rows):
    """Build an Arrow table with the declared schema. Omitted ids and row numbers auto-increment."""
    fields = re.findall(r"(\w+) (\S+?)(?:,\s|$)", SCHEMAS[name])
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    filled_rows = [
        _COLUMN_DEFAULTS | dict.fromkeys(_AUTO_INCREMENT_COLUMNS, n) | row
        for n, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(filled_rows, schema)


def frame(spark, name, *rows):
    return spark.createDataFrame(build_arrow_table(name, rows), SCHEMAS[name])


def write_tables(directory, **rows_by_table):
    """Write every declared table, empty unless rows are given, and return the directory."""
    Path(directory).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, rows_by_table.get(name, [])),
            f"{directory}/{name}.parquet",
        )
    return str(directory)


def collect_by_key(rows, key, *columns):
    """Collect a DataFrame into a dict mapping a unique key to a value or a tuple of values."""
    collected = rows.select(key, *columns).collect()
    result = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in collected
    }
    assert len(result) == len(collected), f"{key} repeats"
    return result


def collect_sorted(rows):
    return sorted(rows.collect(), key=repr)
