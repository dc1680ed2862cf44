"""Academy jobs that read from `data_dir`. Tables are written to `warehouse` or a scratch one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.academy import audits, certificates, linkage, payments
from dialmart.academy.students import StudentStore
from dialmart.academy.tables import (
    ACADEMY,
    CERTIFICATES,
    COURSES,
    EMPLOYEES,
    MIXED_BATCH_SCHEMA,
    PAYMENTS,
    PROGRAMMES,
    STUDENTS,
    TEACHERS,
    read_academy,
    read_staged,
    split_batch_by_table,
)
from dialmart.constraints.checks import digest, find_violations
from dialmart.constraints.declarations import (
    CHECK,
    FOREIGN_KEY,
    LENGTH,
    NOT_NULL,
    PRIMARY_KEY,
    UNIQUE,
    omitted_sql,
)
from dialmart.constraints.loads import ConstrainedTables
from dialmart.constraints.ordering import compute_insert_waves
from dialmart.constraints.serials import with_serial_ids
from dialmart.sources.datasets import get_table_path
from dialmart.sources.warehouse import Warehouse


def assign_serial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's primary key, assigning a serial id where it was omitted."""
    return with_serial_ids(digest(read_academy(spark, data_dir), rules=())).select(
        "table_name",
        "stage_id",
        F.col("key").alias("row_id"),
        F.col("key_omitted").alias("assigned"),
    )


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return courses with an omitted `requiere_entrega` set to false, preserving explicit nulls."""
    field = COURSES.field("requiere_entrega")
    default_exprs = {
        field.name: F.expr(field.stored_sql),
        "defaulted": F.expr(omitted_sql(field.name)),
    }
    return (
        read_staged(spark, data_dir, COURSES).withColumns(default_exprs).drop("omitted")
    )


def coerce_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast payment amounts to DECIMAL(10,2) and flag those that cannot be stored."""
    return payments.coerce_amounts(read_staged(spark, data_dir, PAYMENTS))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose primary key is explicitly null or duplicated."""
    return find_violations(read_academy(spark, data_dir), {PRIMARY_KEY})


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns."""
    return find_violations(read_academy(spark, data_dir), {NOT_NULL})


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a duplicate email within their table or a duplicate certificate code."""
    staged = read_academy(spark, data_dir, STUDENTS, TEACHERS, EMPLOYEES, CERTIFICATES)
    return find_violations(staged, {UNIQUE})


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching staged parent row."""
    return find_violations(read_academy(spark, data_dir), {FOREIGN_KEY})


def check_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find course durations, session counts and amounts that violate their CHECK constraints."""
    return find_violations(read_academy(spark, data_dir, COURSES, PAYMENTS), {CHECK})


def check_varchar_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed their column's maximum length, ignoring trailing spaces."""
    return find_violations(read_academy(spark, data_dir), {LENGTH})


def academy_validated_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all seven tables or none, and return the violation count for each constraint."""
    tables = ConstrainedTables(
        warehouse or Warehouse.scratch(spark), "academy", ACADEMY
    )
    return tables.load_all_or_nothing(read_academy(spark, data_dir))


def academy_cascade_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load valid rows, dropping invalid rows and then iteratively dropping any orphaned rows."""
    tables = ConstrainedTables(
        warehouse or Warehouse.scratch(spark), "academy", ACADEMY
    )
    return tables.load_what_is_sound(read_academy(spark, data_dir))


def academy_incremental_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the seven staged tables, then `academy_next` incrementally; return a verdict per row."""
    tables = ConstrainedTables(
        warehouse or Warehouse.scratch(spark), "academy", ACADEMY
    )
    mixed_batch_df = spark.read.schema(MIXED_BATCH_SCHEMA).parquet(
        get_table_path(data_dir, "academy_next")
    )
    staged, unmatched_df = split_batch_by_table(mixed_batch_df)
    initial_results_df = tables.load_delivery(read_academy(spark, data_dir), 1)
    incremental_results_df = tables.load_delivery(staged, 2, unmatched_df)
    return initial_results_df.union(incremental_results_df).select(
        "delivery", "table_name", "stage_id", "row_id", "verdict"
    )


def academy_insert_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's topological insert level (`wave`), or flag it as blocked by a cycle."""
    return compute_insert_waves(read_academy(spark, data_dir))


def student_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert all staged student rows and return one merged row per student."""
    store = StudentStore(warehouse or Warehouse.scratch(spark))
    store.upsert(read_staged(spark, data_dir, STUDENTS))
    return store.students.read()


def student_payment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's payment ledger with a running total."""
    return payments.build_student_ledger(read_staged(spark, data_dir, PAYMENTS))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that repeat an amount charged to the same student within three days."""
    return payments.find_double_charges(read_staged(spark, data_dir, PAYMENTS))


def bootcamp_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count, paying student count and revenue per programme and month."""
    return payments.compute_monthly_revenue(
        read_academy(spark, data_dir, PAYMENTS, STUDENTS, PROGRAMMES)
    )


def payroll_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each employee's monthly pay as missed, underpaid, overpaid or correct."""
    return payments.reconcile_payroll(
        read_academy(spark, data_dir, PAYMENTS, EMPLOYEES)
    )


def bootcamp_certification_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each programme's students who hold its certificate."""
    staged = read_academy(
        spark, data_dir, PROGRAMMES, STUDENTS, CERTIFICATES, COURSES, TEACHERS
    )
    return certificates.compute_certification_rates(staged)


def certificate_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each certificate has a unique code and an enrolled student."""
    staged = read_academy(spark, data_dir, CERTIFICATES, STUDENTS, PROGRAMMES)
    return certificates.verify_certificates(staged)


def payment_backlink_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people who reference a payment that does not reference them back."""
    return audits.audit_payment_backlinks(
        read_academy(spark, data_dir, STUDENTS, EMPLOYEES, PAYMENTS)
    )


def copied_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find denormalized names that no longer match the row referenced by their foreign key."""
    staged = read_academy(spark, data_dir, STUDENTS, TEACHERS, PROGRAMMES, COURSES)
    return audits.find_stale_name_copies(staged)


def student_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link student, teacher and employee records that refer to the same person."""
    return linkage.link_people(read_academy(spark, data_dir, *linkage.PERSON_TABLES))
