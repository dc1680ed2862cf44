"""Payment amount parsing, student ledgers, revenue reporting and payroll reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialmart.academy.tables import (
    EMPLOYEES,
    PAYMENTS,
    PROGRAMMES,
    STUDENTS,
    get_latest_rows,
)
from dialmart.constraints.declarations import Tables, plain_number_sql
from dialmart.functions.conditions import all_not_null
from dialmart.functions.numbers import clean_integer, is_finite
from dialmart.operators.joins import lookup_join
from dialmart.operators.ordered import with_neighbours, with_running_aggregates
from dialmart.operators.picks import latest_per_key

SALARY_PAYMENT = "nomina"
SALARY_TOLERANCE = 0.005

_TOTAL = "decimal(28,2)"
_PAYMENT_ORDER = ("fecha_pago", "stage_id")


def amount() -> Column:
    """Parse `monto` to two decimal places; null if it is missing, unparseable or overflows."""
    return F.expr(PAYMENTS.field("monto").stored_sql).alias("amount")


def coerce_amounts(payments_df: DataFrame) -> DataFrame:
    """Return each staged payment with its parsed amount and a `status` explaining any null."""
    status = (
        F.when(F.col("monto").isNull(), "missing")
        .when(~F.expr(plain_number_sql("monto")), "unreadable")
        .when(F.col("amount").isNull(), "overflow")
        .otherwise("ok")
    )
    return payments_df.select("stage_id", "id_pago", "monto", amount()).withColumn(
        "status", status
    )


def filter_valid_payments(
    payments_df: DataFrame, person_id_col: str, *extra_cols: str
) -> DataFrame:
    """Return payments with a date, a positive amount and a non-null `person_id_col`.

    Rows are deduplicated by payment id before filtering, so the latest row supersedes earlier ones
    even if it is invalid. Rows with a null id are treated as separate payments.
    """
    parsed_df = payments_df.select(
        "id_pago", "stage_id", person_id_col, "fecha_pago", amount(), *extra_cols
    )
    has_id = F.col("id_pago").isNotNull()
    latest_df = latest_per_key(parsed_df.filter(has_id), ["id_pago"], ["stage_id"])
    deduplicated_df = latest_df.unionByName(parsed_df.filter(~has_id)).drop("id_pago")
    return deduplicated_df.filter(
        (F.col("amount") > 0) & all_not_null(person_id_col, "fecha_pago")
    )


def build_student_ledger(payments_df: DataFrame) -> DataFrame:
    """Number each student's payments in date order and add a running total."""
    ledger_df = with_running_aggregates(
        filter_valid_payments(payments_df, "id_estudiante"),
        ["id_estudiante"],
        _PAYMENT_ORDER,
        sums={"earlier": F.lit(1), "paid_before": F.col("amount")},
        maxima={"previous_date": F.col("fecha_pago")},
    )
    return ledger_df.select(
        "stage_id",
        "id_estudiante",
        "fecha_pago",
        (F.col("earlier") + 1).alias("payment_no"),
        "amount",
        (F.col("paid_before") + F.col("amount")).cast(_TOTAL).alias("paid_to_date"),
        F.datediff("fecha_pago", "previous_date").alias("days_since_previous"),
    )


def find_double_charges(payments_df: DataFrame, within_days: int = 3) -> DataFrame:
    """Return payments made at most `within_days` after one with the same student and amount."""
    lagged_df = with_neighbours(
        filter_valid_payments(payments_df, "id_estudiante"),
        ["id_estudiante", "amount"],
        _PAYMENT_ORDER,
        previous={"previous_stage_id": "stage_id", "previous_date": "fecha_pago"},
    )
    return (
        lagged_df.withColumn("days_apart", F.datediff("fecha_pago", "previous_date"))
        .filter(F.col("days_apart") <= within_days)
        .drop("previous_date")
    )


def compute_monthly_revenue(staged: Tables) -> DataFrame:
    """Sum student payments by programme and month; -999999 is the sentinel for no programme."""
    student_totals_df = _aggregate_monthly(
        filter_valid_payments(staged[PAYMENTS], "id_estudiante"), "id_estudiante"
    )
    programme_totals_df = (
        lookup_join(
            student_totals_df,
            get_latest_rows(staged, STUDENTS, "id_bootcamp"),
            ["id_estudiante"],
        )
        .groupBy(clean_integer(F.col("id_bootcamp")).alias("id_bootcamp"), "pay_month")
        .agg(
            F.sum("payments").alias("payments"),
            F.count("*").alias("students"),
            F.sum("paid").cast(_TOTAL).alias("revenue"),
        )
    )
    enriched_df = lookup_join(
        programme_totals_df,
        get_latest_rows(staged, PROGRAMMES, "nombre"),
        ["id_bootcamp"],
    )
    return enriched_df.select(
        "id_bootcamp", "pay_month", "nombre", "payments", "students", "revenue"
    )


def reconcile_payroll(staged: Tables) -> DataFrame:
    """Compare paid and base salary for each month from an employee's first to last paid month."""
    salary_payments_df = filter_valid_payments(
        staged[PAYMENTS], "id_empleado", "tipo_pago"
    ).filter(F.col("tipo_pago") == SALARY_PAYMENT)
    employees_df = get_latest_rows(staged, EMPLOYEES, "salario_base")
    paid_months_df = _aggregate_monthly(salary_payments_df, "id_empleado").join(
        employees_df, "id_empleado"
    )

    # Fill gaps by exploding each paid month to cover the unpaid ones before the next paid month.
    next_paid_month = F.lead("pay_month").over(
        Window.partitionBy("id_empleado").orderBy("pay_month")
    )
    months_covered = F.coalesce(
        F.months_between(next_paid_month, "pay_month").cast("int"), F.lit(1)
    )
    is_paid = F.col("offset") == 0
    all_months_df = (
        paid_months_df.withColumn("covered", months_covered)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("covered") - 1)))
        .select(
            "id_empleado",
            F.add_months("pay_month", "offset").alias("pay_month"),
            F.when(is_paid, F.col("payments")).otherwise(0).alias("payments"),
            F.when(is_paid, F.col("paid")).otherwise(0).cast(_TOTAL).alias("paid"),
            "salario_base",
        )
    )
    salary_diff = F.col("paid") - F.col("salario_base")
    status = (
        F.when(F.col("payments") == 0, "missed")
        .when(~is_finite(F.col("salario_base")).eqNullSafe(True), "no_salary")
        .when(salary_diff < -SALARY_TOLERANCE, "under")
        .when(salary_diff > SALARY_TOLERANCE, "over")
        .otherwise("ok")
    )
    return all_months_df.withColumn("status", status)


def _aggregate_monthly(payments_df: DataFrame, person_id_col: str) -> DataFrame:
    return payments_df.groupBy(
        person_id_col, F.trunc("fecha_pago", "month").alias("pay_month")
    ).agg(F.count("*").alias("payments"), F.sum("amount").alias("paid"))
