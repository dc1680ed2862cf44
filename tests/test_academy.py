"""Tests for academy table loads and record linkage. All personal data is synthetic."""

import json
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from dialmart.academy import queries, sql
from dialmart.academy.students import StudentStore
from dialmart.academy.tables import ACADEMY, COURSES, STUDENTS, read_staged
from dialmart.constraints.loads import ConstraintViolationError, ConstrainedTables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_rows,
    write_data_dir,
)

DAY = date(2024, 1, 15)


def row(stage_id, omitted=(), **values):
    return {"stage_id": stage_id, "omitted": list(omitted), **values}


def person(stage_id, omitted=(), **overrides):
    defaults = {
        "nombres": "Ana",
        "apellidos": "Ruiz",
        "pais": "ES",
        "email": f"{stage_id}@a.test",
    }
    return row(stage_id, omitted, **defaults | overrides)


def staged(spark, tables):
    return {
        s: create_df(spark, s.name, tables[s.name]) for s in ACADEMY if s.name in tables
    }


# Valid rows with circular foreign keys. One row references an ID that has yet to be generated.
VALID_DELIVERY = {
    "estudiantes": [
        person(1, id_estudiante=7, id_pago=1, id_bootcamp=1),
        person(2, ["id_estudiante"], telefono="6" * 20 + "   "),
    ],
    "profesores": [person(1, id_profesor=1, id_curso=1)],
    "cursos": [
        row(1, ["requiere_entrega"], id_curso=1, nombre="SQL", id_profesor=1),
        row(2, id_curso=2, nombre=""),
    ],
    "bootcamps": [row(1, id_bootcamp=1, nombre="Datos", id_estudiante=8)],
    "certificados": [
        row(1, ["id_certificado"], nombre="C", fecha_emision=DAY, codigo_validacion="V")
    ],
    "empleados": [
        person(1, id_empleado=-4, cargo="tutor", fecha_contrat=DAY, salario_base=1.0)
    ],
    "pagos": [
        row(1, id_pago=1, id_estudiante=7, monto="0.005", fecha_pago=DAY)
        | {"tipo_pago": "", "metodo_pago": ""}
    ],
}


def get_row_counts(tables):
    return {spec.name: df.count() for spec, df in tables.read().items()}


def test_all_constraints_are_declared():
    rule_counts = Counter(rule for spec in ACADEMY for rule, _ in spec.rules)
    assert rule_counts == dict(
        primary_key=7,
        not_null=22,
        unique=4,
        foreign_key=13,
        check=3,
        length=35,
        decimal=1,
    )


def test_valid_load_is_stored_and_later_loads_are_validated_against_it(
    spark, warehouse
):
    tables = ConstrainedTables(warehouse, "academy", ACADEMY)
    report_df = tables.load_all_or_nothing(staged(spark, VALID_DELIVERY))
    assert [result[3:] for result in collect_rows(report_df)] == [(0, True)] * 85
    students_df = warehouse.read("estudiantes").select("id_estudiante", "telefono")
    assert_same_rows(students_df, [(7, None), (8, "6" * 20)])
    assert_same_rows(
        warehouse.read("cursos").select("requiere_entrega"), [(False,), (None,)]
    )
    assert warehouse.read("pagos").first().monto == Decimal("0.01")

    new_row = person(3, ["id_estudiante"], id_bootcamp=1)
    conflicting_row = person(4, id_estudiante=7, email="2@a.test")
    report_df = tables.load_all_or_nothing(
        staged(spark, {"estudiantes": [new_row, conflicting_row]})
    )
    violations_df = report_df.filter("violations > 0").select(
        "rule", "violations", "loaded"
    )
    assert_same_rows(violations_df, [("primary_key", 1, False), ("unique", 1, False)])
    assert get_row_counts(tables) == {
        name: len(rows) for name, rows in VALID_DELIVERY.items()
    }

    verdicts_df = tables.load_what_is_sound(
        staged(spark, {"estudiantes": [new_row, conflicting_row]})
    )
    assert_same_rows(
        verdicts_df, [("estudiantes", 3, None, True), ("estudiantes", 4, 0, False)]
    )
    assert_same_rows(
        warehouse.read("estudiantes").select("id_estudiante"), [(7,), (8,), (9,)]
    )


@pytest.mark.parametrize("writes", [1, 3])
def test_interrupted_load_is_completed_on_restart(spark, warehouse, stops, writes):
    tables = ConstrainedTables(warehouse, "academy", ACADEMY)
    assert stops.run(
        warehouse,
        writes,
        lambda: tables.load_all_or_nothing(staged(spark, VALID_DELIVERY)),
    )
    restarted = ConstrainedTables(warehouse, "academy", ACADEMY)
    assert get_row_counts(restarted) == {
        name: len(rows) for name, rows in VALID_DELIVERY.items()
    }


def test_cascade_load_drops_and_quarantines_orphans_iteratively(
    spark, warehouse, tmp_path
):
    null_name_row = person(2, ["id_estudiante"], nombres=None)
    folder = write_data_dir(
        tmp_path,
        VALID_DELIVERY
        | {"estudiantes": [VALID_DELIVERY["estudiantes"][0], null_name_row]},
    )
    verdicts_df = queries.academy_cascade_load(spark, folder, warehouse)

    dropped = [
        ("estudiantes", 2, 0),
        ("bootcamps", 1, 1),
        ("estudiantes", 1, 2),
        ("pagos", 1, 3),
    ]
    quarantine_df = warehouse.read("academy_quarantine")
    assert_same_rows(verdicts_df.filter("NOT loaded").drop("loaded"), dropped)
    assert_same_rows(
        quarantine_df.select("table_name", "stage_id", "dropped_round"), dropped
    )
    payment = quarantine_df.filter("table_name = 'pagos'").first()
    assert json.loads(payment.staged_row)["monto"] == "0.005"
    assert get_row_counts(ConstrainedTables(warehouse, "academy", ACADEMY)) == dict(
        estudiantes=0,
        profesores=1,
        cursos=2,
        bootcamps=0,
        certificados=1,
        empleados=1,
        pagos=0,
    )


def test_confirm_detects_row_that_bypassed_validation(warehouse):
    tables = ConstrainedTables(warehouse, "academy", ACADEMY)
    warehouse.table("cursos", COURSES.schema).insert_values(1, "SQL", 1, True, 1, 99)
    with pytest.raises(ConstraintViolationError, match="foreign_key"):
        tables.confirm()


def test_student_upsert_matches_sql_across_batches_and_replays(
    spark, warehouse, awkward_dir
):
    staged_df = read_staged(spark, awkward_dir, STUDENTS)
    store = StudentStore(warehouse, 16)
    for batch_filter in ("< 400000", "< 400000", ">= 400000", "< 700000"):
        store.upsert(staged_df.filter(f"stage_id {batch_filter}"))
    assert_matches_sql(store.students.read(), sql.STUDENT_UPSERT, awkward_dir)
    null_id_df = staged_df.filter("id_estudiante IS NULL")
    assert_same_rows(
        store.without_id.read().drop("omitted"), null_id_df.drop("omitted")
    )


def test_linkage_matches_duplicates_but_not_relatives_or_namesakes(spark, tmp_path):
    def make_record(stage_id, given_names, surnames, email, phone=None, **extra_fields):
        contact = {"email": email, "telefono": phone, **extra_fields}
        return row(stage_id, nombres=given_names, apellidos=surnames, **contact)

    home_phone = "+34 600 111 222"
    office_phone = "900000000"
    tables = {
        "estudiantes": [
            make_record(
                1,
                "María José",
                "Ibáñez Soto",
                "mj@a.test",
                home_phone,
                direccion="C/ Sol, 1",
            ),
            make_record(2, "MARIA", "IBANEZ", "other@b.test", "600111222"),
            make_record(3, "Maria", "Ibañes Soto", "third@c.test", direccion="c sol 1"),
            make_record(
                4,
                "Mario",
                "Ibáñez Soto",
                "mj@a.test",
                home_phone,
                direccion="C/ Sol, 1",
            ),
            make_record(
                5, "María José", "Ibáñez Soto", "namesake@d.test", "+34 699 999 999"
            ),
            make_record(6, "Lucas", "Prieto", "lp@a.test", office_phone),
            make_record(7, None, "Prieto", " LP@a.test", office_phone),
            make_record(8, None, None, "", office_phone),
            make_record(9, "", "", "", office_phone),
        ],
        "profesores": [
            make_record(1, "maría", "Ibáñez", "MJ@a.test "),
            make_record(2, "María", "Quiroga", "mj@a.test"),
        ],
        "empleados": [make_record(1, "Nuria", "Prieto", "np@a.test", office_phone)],
    }
    linked_df = queries.student_record_linkage(spark, write_data_dir(tmp_path, tables))
    clusters = {}
    for record in linked_df.collect():
        clusters.setdefault(record.person, set()).add(
            f"{record.table_name[:3]}{record.stage_id}"
        )
    assert linked_df.count() == 12
    assert sorted(
        sorted(members) for members in clusters.values() if len(members) > 1
    ) == [
        ["est1", "est2", "est3", "pro1"],
        ["est6", "est7"],
    ]
