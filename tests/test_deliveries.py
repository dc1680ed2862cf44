"""Tests for incremental loads of academy deliveries. All rows built here are synthetic."""

import re
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest

from dialmart.academy.queries import academy_incremental_load
from dialmart.academy.tables import ACADEMY, PAYMENTS
from dialmart.constraints.declarations import Field
from dialmart.constraints.loads import ConstrainedTables
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    data_dir,
    create_df,
    seen_from_a_new_catalog,
    write_data_dir,
)


def is_storable(field: Field, value) -> bool:
    if value is None:
        return not field.required
    if field.name == "monto":
        if not re.fullmatch(r"[+-]?[0-9]+([.][0-9]+)?", value.strip(" ")):
            return False
        return (
            0
            < Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(9999))
            < 10**8
        )
    if field.check:
        return value > 0 or (value == 0 and field.check == ">= 0")
    return not field.max_length or len(value.rstrip(" ")) <= field.max_length


def reference_verdicts(deliveries: list[list[dict]]) -> list[tuple]:
    """Compute the expected verdicts row by row, tracking stored primary and unique keys in a set."""
    specs, stored_keys, verdicts = {spec.name: spec for spec in ACADEMY}, set(), []
    for delivery_number, rows in enumerate(deliveries, start=1):
        rows = sorted(rows, key=lambda row: row["stage_id"])
        rows_with_spec = [
            (specs[row["table_name"]], row)
            for row in rows
            if row["table_name"] in specs
        ]
        max_ids = Counter()
        primary_keys = [key for key in stored_keys if len(key) == 2]
        for name, key in primary_keys + [
            (spec.name, row[spec.key]) for spec, row in rows_with_spec
        ]:
            max_ids[name] = max(max_ids[name], key or 0)
        for spec, row in rows_with_spec:
            if row[spec.key] is None and spec.key in row["omitted"]:
                max_ids[spec.name] = row[spec.key] = max_ids[spec.name] + 1
            unique_fields = [
                f for f in spec.fields if f.unique and row[f.name] is not None
            ]
            row["row_id"] = row[spec.key]
            row["claims"] = {(spec.name, f.name, cut(f, row)) for f in unique_fields}
            row["claims"].add((spec.name, row[spec.key]))
            row["needs"] = {(f.parent, row[f.name]) for f in spec.fields if f.parent}

        key_counts = Counter(key for _, row in rows_with_spec for key in row["claims"])
        for spec, row in rows_with_spec:
            has_valid_keys = row[spec.key] is not None and all(
                key_counts[k] == 1 for k in row["claims"]
            )
            if has_valid_keys and all(
                is_storable(field, row[field.name]) for field in spec.fields
            ):
                row["verdict"] = "taken" if row["claims"] & stored_keys else "loaded"
        while True:
            valid_rows = [row for row in rows if row.get("verdict") == "loaded"]
            available_keys = stored_keys.union(*(row["claims"] for row in valid_rows))
            orphans = [
                r
                for r in valid_rows
                if any(key is not None for _, key in r["needs"] - available_keys)
            ]
            if not orphans:
                break
            for row in orphans:
                row["verdict"] = "orphan"
        stored_keys = available_keys
        verdicts += [
            (
                delivery_number,
                r["table_name"],
                r["stage_id"],
                r.get("row_id"),
                r.get("verdict", "invalid"),
            )
            for r in rows
        ]
    return verdicts


def cut(field: Field, row: dict) -> str:
    value = row[field.name]
    return value[: field.max_length] if is_storable(field, value) else value


def read_deliveries(folder: str) -> list[list[dict]]:
    def read_table(name: str) -> list[dict]:
        return pq.read_table(f"{folder}/{name}.parquet").to_pylist()

    first_delivery = [
        row | {"table_name": spec.name}
        for spec in ACADEMY
        for row in read_table(spec.name)
    ]
    return [first_delivery, read_table("academy_next")]


@pytest.mark.parametrize("data", ["sample", "sent again"])
def test_verdicts_match_reference_implementation(spark, warehouse, tmp_path, data):
    folder = data_dir("sf0.001")
    if data == "sent again":
        tables = generate_edge_case_tables()
        replayed_rows = [
            row | {"table_name": s.name} for s in ACADEMY for row in tables[s.name][::2]
        ]
        unknown_table_row = {
            "table_name": "Pagos",
            "stage_id": 1,
            "id_pago": 1,
            "omitted": [],
        }
        folder = write_data_dir(
            tmp_path, tables | {"academy_next": [*replayed_rows, unknown_table_row]}
        )

    expected = reference_verdicts(read_deliveries(folder))
    verdicts_df = academy_incremental_load(spark, folder, warehouse)
    assert_same_rows(verdicts_df, expected)
    rejected = [row for row in expected if row[-1] != "loaded"]
    assert_same_rows(
        warehouse.read("academy_quarantine").select(verdicts_df.columns), rejected
    )
    for spec in ACADEMY:
        keys = [
            (row[3],) for row in expected if (row[1], row[-1]) == (spec.name, "loaded")
        ]
        assert_same_rows(warehouse.read(spec.name).select(spec.key), keys)


def payments(spark, *amounts: str):
    defaults = dict(
        omitted=["id_pago"], fecha_pago=date(2024, 1, 1), tipo_pago="", metodo_pago=""
    )
    rows = [
        defaults | {"stage_id": n, "monto": amount} for n, amount in enumerate(amounts)
    ]
    return {PAYMENTS: create_df(spark, "pagos", rows)}


def test_rerunning_interrupted_or_completed_delivery_is_idempotent(
    spark, warehouse, stops
):
    def load(target, *amounts):
        return ConstrainedTables(target, "academy", ACADEMY).load_what_is_sound(
            payments(spark, *amounts)
        )

    for max_writes in (2, 3, 4):
        assert stops.run(warehouse, max_writes, partial(load, warehouse, "5", "-1"))
    warehouse = seen_from_a_new_catalog(warehouse)
    assert_same_rows(
        load(warehouse, "5", "-1"), [("pagos", 0, None, True), ("pagos", 1, 0, False)]
    )
    assert not stops.run(warehouse, 1, partial(load, warehouse, "5", "-1"))

    load(warehouse, "7", "-2")
    assert_same_rows(
        warehouse.read("pagos").select("id_pago", "monto"), [(1, 5), (2, 7)]
    )
    quarantine_df = warehouse.read("academy_quarantine").select(
        "delivery", "stage_id", "verdict"
    )
    assert_same_rows(quarantine_df, [(1, 1, "invalid"), (2, 1, "invalid")])


def test_replayed_all_or_nothing_load_does_not_conflict_with_itself(spark, warehouse):
    tables = ConstrainedTables(warehouse, "academy", ACADEMY)
    for _ in range(2):
        report_df = tables.load_all_or_nothing(payments(spark, "5", "6"))
        assert report_df.filter("violations > 0 OR NOT loaded").isEmpty()
    assert warehouse.read("pagos").count() == 2
    with pytest.raises(ValueError, match="other rows"):
        tables.load_delivery(payments(spark, "9"), number=1)
