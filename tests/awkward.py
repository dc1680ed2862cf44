"""Small edge-case tables with frequent nulls, ties, duplicates and boundary values.

All values, including names, addresses and malformed lines, are synthetic test data.
"""

import random
from datetime import date, timedelta

from dialmart.academy.tables import ACADEMY
from dialmart.constraints.declarations import Field, TableSpec
from dialmart.sources.schemas import SOURCE_SCHEMAS
from tests.support import at

NAN, INFINITY = float("nan"), float("inf")
MISSING_VALUE_VARIANTS = [None, "UNKNOWN", "DESCONOCIDO", "unknown", "UNKNOWN ", ""]
# The last two sort in opposite orders by code point and by UTF-16 code unit.
MODULE_NAMES = [
    "MENU",
    "AVERIA_MASIVA",
    "AVERIA MASIVA",
    "A>B",
    "A",
    "B",
    "",
    None,
    "～",
    "😀",
]
STEP_NAMES = ["CUSTOMERINFOBYPHONE.TX"] * 3 + ["CUSTOMERINFOBYDNI.TX", "X", None]
# Includes values on both sides of the slice boundaries (slice size 16,384).
SEQUENCE_NUMBERS = [
    1,
    1,
    1,
    2,
    2,
    3,
    5,
    63,
    64,
    16383,
    16384,
    16385,
    40000,
    0,
    -999999,
    None,
]
AMOUNTS = [
    "10",
    "10.00",
    " 10.004 ",
    "+9.995",
    "1200.5",
    "1200.50",
    "0.005",
    "99999999.994",
]
INVALID_AMOUNTS = [
    "0.004",
    "-5",
    "99999999.995",
    "9" * 45,
    "1e3",
    "1,5",
    ".5",
    "5.",
    "\t5",
    "5\n",
    "",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    ids = [float(n) for n in range(1, 120)] + [
        12345678.0,
        1672531200.25,
        1709510400.001,
        -3.5,
    ]
    tables = {
        "ivr_calls": [_make_call(rng, ivr_id) for ivr_id in ids[8:]],
        "ivr_modules": [
            _make_module(rng, _pick_skewed_id(rng, ids)) for _ in range(420)
        ],
        "ivr_steps": [_make_step(rng, _pick_skewed_id(rng, ids)) for _ in range(1200)],
    }
    _set_routes_from_modules(tables["ivr_calls"][::2], tables["ivr_modules"])
    lines = _make_file_lines(rng, tables)
    for rows in tables.values():
        for row in rows:
            row["exported_at"] = at(days=rng.choice([1, 6.5, 27.9, 27.9, 27.9, 28, 30]))
        rows += rng.choices(rows, k=len(rows) // 10)
    fixes = [
        _make_fix(rng, n, rng.choice(ids[:40]), tables["ivr_calls"]) for n in range(90)
    ]
    academy = {spec.name: _make_staged_rows(rng, spec) for spec in ACADEMY}
    return {
        **tables,
        "ivr_call_fixes": fixes + fixes[::9],
        "ivr_file_lines": lines,
        **academy,
    }


def _pick_skewed_id(rng: random.Random, ids: list[float]) -> float | None:
    return rng.choices([ids[20], rng.choice(ids), None], [30, 67, 3])[0]


def _make_call(rng: random.Random, ivr_id: float) -> dict:
    start = at(
        days=rng.choice([0, 1, 2, 5, 6, 7, 7, 14, 27]),
        minutes=rng.choice([0, 0, 30, 60, 75, 330, 1410]),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )
    end = start + timedelta(minutes=rng.choice([30, 30, 60, 1, 0, -5, 4 * 1440]))
    return {
        "ivr_id": ivr_id,
        "phone_number": rng.choice(
            ["600"] * 6 + ["601", "601", "602", *MISSING_VALUE_VARIANTS]
        ),
        "ivr_result": rng.choice(["RESOLVED", "HANGUP", "TRANSFER", "hangup", None]),
        "vdn_label": rng.choice(
            ["ATC_X", "ATC", "TECH", "ABSORPTION", "ABSORPTION ", "atc", None]
        ),
        "start_date": start if rng.random() > 0.08 else None,
        "end_date": end if rng.random() > 0.08 else None,
        "total_duration": rng.choice(
            [2.5, -2.5, 0.0, 61.4, 86400.0, 2.0**63, NAN, INFINITY, None]
        ),
        "customer_segment": rng.choice(["HOGAR", 'say "a,b"', "UNKNOWN", None]),
        "ivr_language": rng.choice(["ES", "", None]),
        "steps_module": rng.choice([0, 1, 2, -999999, None]),
        "module_aggregation": rng.choice(["MENU", "A,B", "B", "", None]),
    }


def _make_module(rng: random.Random, ivr_id: float | None) -> dict:
    return {
        "ivr_id": ivr_id,
        "module_sequece": rng.choice(SEQUENCE_NUMBERS),
        "module_name": rng.choice(MODULE_NAMES + ["AVERIA_MASIVA"]),
        "module_duration": rng.choice([0, 1, 5, 5, 90, 2**40, -1, -999999, None]),
        "module_result": rng.choice(["OK", "NOK", "HANGUP", None]),
    }


def _make_step(rng: random.Random, ivr_id: float | None) -> dict:
    def pick_value_or_missing(*values: str) -> str | None:
        return rng.choice(
            values if rng.random() < 0.3 else MISSING_VALUE_VARIANTS + ["UNKNOWN"] * 9
        )

    return {
        "ivr_id": ivr_id,
        "module_sequece": rng.choice(SEQUENCE_NUMBERS),
        "step_sequence": rng.choice(SEQUENCE_NUMBERS),
        "step_name": rng.choice(STEP_NAMES),
        "step_result": rng.choice(["OK", "NOK", "NOK", "ok", "OK ", None]),
        "step_description_error": pick_value_or_missing("timeout", "x" * 5000),
        "document_type": rng.choice(["DNI", "DNI", "NIE", "UNKNOWN", None]),
        "document_identification": pick_value_or_missing("A1", "B2", "C3"),
        "customer_phone": pick_value_or_missing("600", "699"),
        "billing_account_id": (
            pick_value_or_missing("acc", "～", "😀") if rng.random() < 0.4 else None
        ),
    }


def _set_routes_from_modules(calls: list[dict], modules: list[dict]) -> None:
    visits = {(m["ivr_id"], m["module_sequece"], m["module_name"]) for m in modules}
    sorted_visits = sorted(visit for visit in visits if None not in visit)
    for call in calls:
        names = [name for ivr_id, _, name in sorted_visits if ivr_id == call["ivr_id"]]
        call.update(steps_module=len(names), module_aggregation=",".join(names))


def _make_fix(
    rng: random.Random, fix_id: int, ivr_id: float, calls: list[dict]
) -> dict:
    original_calls = [call for call in calls if call["ivr_id"] == ivr_id]
    return {
        **rng.choice([*original_calls, _make_call(rng, ivr_id)]),
        "fix_id": fix_id,
        "fixed_at": at(days=rng.randrange(30, 33)),
        "is_deletion": rng.choice([True, False, False, None]),
    }


def _make_file_lines(rng: random.Random, tables: dict[str, list[dict]]) -> list[dict]:
    fuzz_values = [
        '"',
        'a"b',
        '"a"b',
        '""',
        '"7"',
        " 7",
        "+7",
        "7.",
        "1e3",
        "٧",
        "9" * 19,
        "a,b",
        "",
    ]
    fuzz_values += [
        "2024-02-30 10:00:00",
        "2024-03-10 02:30:00",
        "2024-03-04 24:00:00",
        "7\n",
    ]
    fuzz_values += [
        "2024-03-04 10:00:00.1234567",
        "2024-03-04T10:00:00",
        '"' + 'a""' * 9000 + '"',
    ]

    def format_csv_field(value) -> str:
        text = "" if value is None else str(value).removesuffix("+00:00")
        needs_quotes = '"' in text or "," in text or rng.random() < 0.05
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [("ivr_other", 1, "x"), ("ivr_other", 2, "1,2"), ("IVR_CALLS", 2, '"')]
    for table, schema in SOURCE_SCHEMAS.items():
        header = ",".join(schema.names)
        csv_lines = [header, "", header]
        for row in tables[table][:300] * 2:
            fields = [format_csv_field(row[name]) for name in schema.names]
            if rng.random() < 0.5:
                fields[rng.randrange(len(fields))] = rng.choice(fuzz_values)
            csv_lines.append(",".join(fields))
        lines += [
            (table, line_no, text) for line_no, text in enumerate(csv_lines, start=1)
        ]
    return [
        {
            "line_id": n,
            "source_table": t,
            "file_name": f"{t}.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for n, (t, line_no, text) in enumerate(lines)
    ]


def _make_staged_rows(rng: random.Random, spec: TableSpec) -> list[dict]:
    row_count = 240 if spec.name == "pagos" else 60
    rows = []
    for row_number, stage_id in enumerate(
        rng.sample(range(-50, 10**6), row_count), start=1
    ):
        key = rng.choices([row_number, rng.randrange(1, 20), None], [80, 8, 12])[0]
        row = {
            spec.key: key,
            **{
                field.name: _make_field_value(rng, field, row_number)
                for field in spec.fields
            },
        }
        omitted = [
            name for name in row if rng.random() < (0.6 if row[name] is None else 0.05)
        ]
        rows.append(
            {
                **row,
                "stage_id": stage_id,
                "omitted": omitted + [None] * (row_number % 7 == 0),
            }
        )
    return rows


def _make_field_value(rng: random.Random, field: Field, row_number: int):
    is_edge_case = rng.random() < 0.05
    if field.parent:
        return rng.choices([None, rng.randrange(1, 25), 61, -999999], [55, 41, 3, 1])[0]
    if field.name in ("tipo_pago", "estado") and not is_edge_case:
        return rng.choice(
            ["nomina", "emitido", "nomina", "emitido", "Nomina", "emitido "]
        )
    if field.max_length:
        max_text = "😀" * field.max_length
        edge_values = [
            None,
            None,
            "",
            max_text,
            max_text + "  ",
            max_text + "\t",
            " " + max_text,
        ]
        typical_values = (
            [f"{row_number}@example.test"]
            if field.unique
            else ["Ana", "ANA ", "Aná", "Ana Ana"]
        )
        return rng.choice(
            edge_values
            if is_edge_case or field.unique and rng.random() < 0.1
            else typical_values
        )
    if field.name == "monto":
        return rng.choice(INVALID_AMOUNTS + [None] if rng.random() < 0.15 else AMOUNTS)
    if field.name.startswith("fecha"):
        return (
            None
            if is_edge_case
            else date(2023, 12, 28) + timedelta(rng.choice([0, 0, 3, 4, 8, 95]))
        )
    if field.name == "salario_base":
        return rng.choice([10.0, 10.004, 10.01, 1200.5, 1200.49, NAN, INFINITY, None])
    if field.name == "requiere_entrega":
        return rng.choice([True, False, None])
    return rng.choice([-1, 0, None] if is_edge_case else [1, 40])
