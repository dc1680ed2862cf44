"""Reference DuckDB queries that tests compare with the academy jobs. Not designed to scale."""

from collections.abc import Callable

from dialmart.academy.tables import ACADEMY, STUDENTS
from dialmart.constraints.declarations import Field, TableSpec

_KEYS = {spec.name: spec.key for spec in ACADEMY}
_ALL = " UNION ALL ".join

AMOUNT = """
    if(trim(monto, ' ') SIMILAR TO '[+-]?[0-9]+([.][0-9]+)?',
       try_cast(round(try_cast(regexp_extract(monto, '-?[0-9]+([.][0-9]{1,3})?') AS DECIMAL(38, 3)),
                      2) AS DECIMAL(10, 2)),
       NULL)
"""

_FAILED_CHECKS = {
    "duracion": "duracion <= 0",
    "numero_sesiones": "numero_sesiones < 0",
    "monto": f"{AMOUNT} <= 0",
}


def _is_omitted(column: str) -> str:
    return f"({column} IS NULL AND list_contains(omitted, '{column}'))"


def _as_stored(field: Field) -> str:
    name, max_length = field.name, field.max_length
    return f"if(length(rtrim({name}, ' ')) > {max_length}, {name}, left({name}, {max_length}))"


def _violation_condition(
    spec: TableSpec, rule: str, column: str, resolve_table: Callable[[str], str]
) -> str:
    """Build the predicate for rows violating `rule`. `resolve_table` returns a table's SQL name."""

    def is_duplicate(expr: str) -> str:
        duplicates_sql = f"SELECT {expr} FROM {resolve_table(spec.name)} GROUP BY 1 HAVING count(*) > 1"
        return f"{expr} IN ({duplicates_sql})"

    if rule == "primary_key":
        return f"({column} IS NULL AND NOT {_is_omitted(column)} OR {is_duplicate(column)})"
    field = spec.field(column)
    if rule == "foreign_key":
        key = _KEYS[field.parent]
        parent_keys_sql = (
            f"SELECT {key} FROM {resolve_table(field.parent)} WHERE {key} IS NOT NULL"
        )
        return f"({column} IS NOT NULL AND {column} NOT IN ({parent_keys_sql}))"
    return {
        "not_null": f"{column} IS NULL",
        "unique": is_duplicate(_as_stored(field)),
        "check": _FAILED_CHECKS.get(column),
        "length": f"length(rtrim({column}, ' ')) > {field.max_length}",
        "decimal": f"(monto IS NOT NULL AND {AMOUNT} IS NULL)",
    }[rule]


def _violations(rule_type: str) -> str:
    return _ALL(f"""
        SELECT '{spec.name}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, stage_id,
               {spec.key}::VARCHAR AS row_key,
               {_as_stored(spec.field(column)) if rule == "unique" else column}::VARCHAR AS value
        FROM {spec.name} staged WHERE {_violation_condition(spec, rule, column, str)}
        """ for spec in ACADEMY for rule, column in spec.rules if rule == rule_type)


CHECK_PRIMARY_KEY = _violations("primary_key")
CHECK_NOT_NULL = _violations("not_null")
CHECK_UNIQUE = _violations("unique")
CHECK_FOREIGN_KEYS = _violations("foreign_key")
CHECK_PREDICATES = _violations("check")
CHECK_VARCHAR_LENGTH = _violations("length")

_numbered = "numbered_{}".format
_NUMBERED_TABLES = ", ".join(f"""
    {_numbered(spec.name)} AS (
        SELECT * REPLACE (
            if(assigned, greatest(max({spec.key}) OVER (), 0)
                         + row_number() OVER (PARTITION BY assigned ORDER BY stage_id),
               {spec.key}) AS {spec.key})
        FROM (SELECT *, {_is_omitted(spec.key)} AS assigned FROM {spec.name}))
    """ for spec in ACADEMY)

ASSIGN_SERIAL_IDS = f"WITH {_NUMBERED_TABLES}" + _ALL(f"""
    SELECT '{spec.name}' AS table_name, stage_id, {spec.key} AS row_id, assigned
    FROM {_numbered(spec.name)}
    """ for spec in ACADEMY)

_COUNTS_PER_RULE = _ALL(f"""
    SELECT '{spec.name}' AS table_name, '{rule}' AS rule, '{column}' AS column_name,
           count(*) AS violations
    FROM {_numbered(spec.name)} WHERE {_violation_condition(spec, rule, column, _numbered)}
    """ for spec in ACADEMY for rule, column in spec.rules)

ACADEMY_VALIDATED_LOAD = f"""
    WITH {_NUMBERED_TABLES}
    SELECT *, sum(violations) OVER () = 0 AS loaded FROM ({_COUNTS_PER_RULE})
"""


def _graph_nodes(spec: TableSpec, table: str, *extra_cols: str) -> str:
    """Build a query mapping each row to a 'table:key' graph node and the nodes it references."""
    targets = ", ".join(f"'{f.parent}:' || {f.name}" for f in spec.fields if f.parent)
    return f"""
        SELECT '{spec.name}' AS table_name, '{spec.name}:' || {spec.key} AS node,
               [{targets}] AS targets, {", ".join(extra_cols)}
        FROM {table}
    """


def _is_invalid(spec: TableSpec) -> str:
    non_fk_rules = [
        (rule, column) for rule, column in spec.rules if rule != "foreign_key"
    ]
    return f"({' OR '.join(_violation_condition(spec, *rule, _numbered) for rule in non_fk_rules)}) IS TRUE AS unsound"


_VALIDATED_ROWS = _ALL(
    _graph_nodes(s, _numbered(s.name), "stage_id", _is_invalid(s)) for s in ACADEMY
)

ACADEMY_CASCADE_LOAD = f"""
    WITH RECURSIVE {_NUMBERED_TABLES},
    judged AS MATERIALIZED (SELECT * FROM ({_VALIDATED_ROWS})),
    edges AS MATERIALIZED (SELECT node, unnest(targets) AS target FROM judged WHERE NOT unsound),
    fallen(node, step) USING KEY (node) AS (
        SELECT DISTINCT node, 1 FROM edges
        WHERE target IS NOT NULL AND target NOT IN (SELECT node FROM judged WHERE NOT unsound)
        UNION ALL
        SELECT DISTINCT edges.node, step + 1 FROM edges JOIN fallen ON target = fallen.node
        WHERE edges.node NOT IN (SELECT node FROM recurring.fallen))
    SELECT table_name, stage_id, if(unsound, 0, step) AS dropped_round,
           dropped_round IS NULL AS loaded
    FROM judged LEFT JOIN fallen USING (node)
"""

_KEYED_ROWS = _ALL(
    _graph_nodes(spec, spec.name, f"{spec.key} AS row_id") for spec in ACADEMY
)

ACADEMY_INSERT_ORDER = f"""
    WITH RECURSIVE staged AS MATERIALIZED (SELECT * FROM ({_KEYED_ROWS}) WHERE row_id IS NOT NULL),
    edges AS MATERIALIZED (
        SELECT * FROM (SELECT node, unnest(targets) AS target FROM staged)
        WHERE target IN (SELECT node FROM staged)),
    placed(node, wave) USING KEY (node) AS (
        SELECT DISTINCT node, 0 FROM staged ANTI JOIN edges USING (node)
        UNION ALL
        SELECT edges.node, max(done.wave) + 1
        FROM edges LEFT JOIN recurring.placed done ON target = done.node
        WHERE edges.node IN (SELECT e.node FROM edges e JOIN placed ON e.target = placed.node)
        GROUP BY edges.node HAVING count(done.node) = count(*))
    SELECT DISTINCT table_name, row_id, wave, wave IS NULL AS blocked
    FROM staged LEFT JOIN placed USING (node)
"""

APPLY_DEFAULTS = f"""
    SELECT * EXCLUDE (omitted) REPLACE (if(defaulted, false, requiere_entrega) AS requiere_entrega)
    FROM (SELECT *, {_is_omitted("requiere_entrega")} AS defaulted FROM cursos)
"""

COERCE_DECIMAL = f"""
    SELECT stage_id, id_pago, monto, {AMOUNT} AS amount,
           CASE WHEN monto IS NULL THEN 'missing'
                WHEN trim(monto, ' ') NOT SIMILAR TO '[+-]?[0-9]+([.][0-9]+)?' THEN 'unreadable'
                WHEN amount IS NULL THEN 'overflow' ELSE 'ok' END AS status
    FROM pagos
"""

_LATEST_VALUES = ", ".join(
    f"last({f.name} ORDER BY stage_id) FILTER (NOT {_is_omitted(f.name)}) AS {f.name}"
    for f in STUDENTS.fields
)

STUDENT_UPSERT = f"""
    SELECT id_estudiante, {_LATEST_VALUES}, count(*) AS submissions, max(stage_id) AS last_stage_id
    FROM estudiantes WHERE id_estudiante IS NOT NULL GROUP BY id_estudiante
"""


def _latest_rows(table: str) -> str:
    return f"""(
        SELECT * FROM {table} WHERE {_KEYS[table]} IS NOT NULL
        QUALIFY stage_id = max(stage_id) OVER (PARTITION BY {_KEYS[table]}))"""


_PAYMENTS = f"""(
    SELECT *, {AMOUNT} AS amount, date_trunc('month', fecha_pago)::DATE AS pay_month
    FROM ({_latest_rows("pagos")} UNION ALL SELECT * FROM pagos WHERE id_pago IS NULL)
    WHERE amount > 0 AND fecha_pago IS NOT NULL)"""

STUDENT_PAYMENT_LEDGER = f"""
    SELECT stage_id, id_estudiante, fecha_pago, row_number() OVER in_order AS payment_no, amount,
           (sum(amount) OVER in_order)::DECIMAL(28, 2) AS paid_to_date,
           (fecha_pago - lag(fecha_pago) OVER in_order)::INTEGER AS days_since_previous
    FROM {_PAYMENTS} WHERE id_estudiante IS NOT NULL
    WINDOW in_order AS (PARTITION BY id_estudiante ORDER BY fecha_pago, stage_id)
"""

DOUBLE_CHARGES = f"""
    SELECT stage_id, id_estudiante, fecha_pago, amount,
           lag(stage_id) OVER in_order AS previous_stage_id,
           (fecha_pago - lag(fecha_pago) OVER in_order)::INTEGER AS days_apart
    FROM {_PAYMENTS} WHERE id_estudiante IS NOT NULL
    WINDOW in_order AS (PARTITION BY id_estudiante, amount ORDER BY fecha_pago, stage_id)
    QUALIFY days_apart <= 3
"""

BOOTCAMP_MONTHLY_REVENUE = f"""
    SELECT coalesce(s.id_bootcamp, -999999) AS id_bootcamp, pay_month, b.nombre,
           count(*) AS payments, count(DISTINCT p.id_estudiante) AS students,
           sum(amount)::DECIMAL(28, 2) AS revenue
    FROM {_PAYMENTS} p
    LEFT JOIN {_latest_rows("estudiantes")} s USING (id_estudiante)
    LEFT JOIN {_latest_rows("bootcamps")} b ON b.id_bootcamp = coalesce(s.id_bootcamp, -999999)
    WHERE p.id_estudiante IS NOT NULL GROUP BY 1, 2, 3
"""

PAYROLL_RECONCILIATION = f"""
    WITH salaries AS (SELECT * FROM {_PAYMENTS} WHERE tipo_pago = 'nomina'),
    months AS (
        SELECT id_empleado,
               unnest(generate_series(min(pay_month), max(pay_month), INTERVAL 1 MONTH))::DATE
                   AS pay_month
        FROM salaries GROUP BY id_empleado)
    SELECT id_empleado, pay_month, count(amount) AS payments,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid, salario_base,
           CASE WHEN payments = 0 THEN 'missed'
                WHEN isfinite(salario_base) IS NOT TRUE THEN 'no_salary'
                WHEN salario_base - paid > 0.005 THEN 'under'
                WHEN paid - salario_base > 0.005 THEN 'over' ELSE 'ok' END AS status
    FROM months JOIN {_latest_rows("empleados")} USING (id_empleado)
    LEFT JOIN salaries USING (id_empleado, pay_month)
    GROUP BY id_empleado, pay_month, salario_base
"""

BOOTCAMP_CERTIFICATION_RATES = f"""
    SELECT b.id_bootcamp, b.nombre, c.nombre AS course_name, t.email AS teacher_email,
           count(DISTINCT s.id_estudiante) AS enrolled,
           count(DISTINCT d.id_estudiante) AS certified,
           certified / nullif(enrolled, 0) AS certified_share
    FROM {_latest_rows("bootcamps")} b
    LEFT JOIN {_latest_rows("cursos")} c ON c.id_curso = b.id_curso
    LEFT JOIN {_latest_rows("profesores")} t ON t.id_profesor = b.id_profesor
    LEFT JOIN {_latest_rows("estudiantes")} s ON s.id_bootcamp = b.id_bootcamp
    LEFT JOIN {_latest_rows("certificados")} d
        ON d.id_estudiante = s.id_estudiante AND d.id_bootcamp = s.id_bootcamp
           AND d.estado = 'emitido'
    GROUP BY 1, 2, 3, 4
"""

CERTIFICATE_VERIFICATION = f"""
    SELECT c.stage_id, codigo_validacion,
           CASE WHEN codigo_validacion IS NULL THEN 'no_code'
                WHEN count(*) OVER (PARTITION BY codigo_validacion) > 1 THEN 'shared_code'
                WHEN s.stage_id IS NULL THEN 'unknown_student'
                WHEN b.stage_id IS NULL THEN 'unknown_bootcamp'
                WHEN s.id_bootcamp IS DISTINCT FROM c.id_bootcamp THEN 'not_enrolled'
                ELSE 'valid' END AS verdict
    FROM certificados c
    LEFT JOIN {_latest_rows("estudiantes")} s ON s.id_estudiante = c.id_estudiante
    LEFT JOIN {_latest_rows("bootcamps")} b ON b.id_bootcamp = c.id_bootcamp
"""

PAYMENT_BACKLINK_AUDIT = _ALL(f"""
    SELECT '{table}' AS table_name, t.stage_id, t.{_KEYS[table]} AS person_id, id_pago,
           p.{_KEYS[table]} AS named_id,
           CASE WHEN p.stage_id IS NULL THEN 'no_payment'
                WHEN named_id IS NULL THEN 'names_nobody' ELSE 'names_other' END AS issue
    FROM {table} t LEFT JOIN {_latest_rows("pagos")} p USING (id_pago)
    WHERE person_id IS NOT NULL AND id_pago IS NOT NULL AND named_id IS DISTINCT FROM person_id
    """ for table in ("estudiantes", "empleados"))

COPIED_NAME_AUDIT = _ALL(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, t.stage_id,
           t.{column} AS copied_name, {name_expr} AS source_name,
           CASE WHEN copied_name IS NULL THEN 'missing'
                WHEN lower(trim(copied_name, ' ')) = lower(trim(source_name, ' ')) THEN 'spelling'
                ELSE 'different' END AS issue
    FROM {table} t JOIN {_latest_rows(source_table)} s USING ({_KEYS[source_table]})
    WHERE source_name IS NOT NULL AND copied_name IS DISTINCT FROM source_name
    """
    for table, column, source_table, name_expr in (
        ("estudiantes", "bootcamp_inscrito", "bootcamps", "s.nombre"),
        ("profesores", "cursos", "cursos", "s.nombre"),
        ("bootcamps", "cursos", "cursos", "s.nombre"),
        ("bootcamps", "profesor", "profesores", "s.nombres || ' ' || s.apellidos"),
    )
)
