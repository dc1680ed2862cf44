"""Cross-table consistency checks that the declared academy constraints cannot express."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.academy.tables import (
    COURSES,
    EMPLOYEES,
    PAYMENTS,
    PROGRAMMES,
    STUDENTS,
    TEACHERS,
    get_latest_rows,
)
from dialmart.constraints.declarations import Tables
from dialmart.functions.conditions import all_not_null
from dialmart.operators.joins import lookup_join, union_all

# Names denormalized alongside a foreign key: (table, column, source table, source columns).
DENORMALIZED_NAMES = (
    (STUDENTS, "bootcamp_inscrito", PROGRAMMES, ("nombre",)),
    (TEACHERS, "cursos", COURSES, ("nombre",)),
    (PROGRAMMES, "cursos", COURSES, ("nombre",)),
    (PROGRAMMES, "profesor", TEACHERS, ("nombres", "apellidos")),
)


def audit_payment_backlinks(staged: Tables) -> DataFrame:
    """Return students and employees whose `id_pago` matches no payment that references them."""
    people_df = union_all(
        staged[spec]
        .filter(all_not_null(spec.key, "id_pago"))
        .select(
            F.lit(spec.name).alias("table_name"),
            "stage_id",
            F.col(spec.key).alias("person_id"),
            "id_pago",
        )
        for spec in (STUDENTS, EMPLOYEES)
    )
    payments_df = get_latest_rows(staged, PAYMENTS, STUDENTS.key, EMPLOYEES.key)
    is_student = F.col("table_name") == STUDENTS.name
    referenced_id = F.when(is_student, F.col(STUDENTS.key)).otherwise(
        F.col(EMPLOYEES.key)
    )
    issue = (
        F.when(F.col("exists").isNull(), "no_payment")
        .when(referenced_id.isNull(), "names_nobody")
        .otherwise("names_other")
    )
    return (
        lookup_join(
            people_df, payments_df.withColumn("exists", F.lit(True)), ["id_pago"]
        )
        .filter(~referenced_id.eqNullSafe(F.col("person_id")))
        .select(
            *people_df.columns, referenced_id.alias("named_id"), issue.alias("issue")
        )
    )


def find_stale_name_copies(staged: Tables) -> DataFrame:
    """Return denormalized names that are null or differ from the source in formatting or value."""
    name_pairs_df = union_all(
        lookup_join(
            staged[spec].select(
                "stage_id", source_spec.key, F.col(column).alias("copied_name")
            ),
            get_latest_rows(staged, source_spec, *source_cols).filter(
                all_not_null(*source_cols)
            ),
            [source_spec.key],
            "inner",
        ).select(
            F.lit(spec.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            "stage_id",
            "copied_name",
            F.concat_ws(" ", *source_cols).alias("source_name"),
        )
        for spec, column, source_spec, source_cols in DENORMALIZED_NAMES
    )
    copied_name = F.col("copied_name")
    source_name = F.col("source_name")
    issue = (
        F.when(copied_name.isNull(), "missing")
        .when(_normalize_name(copied_name) == _normalize_name(source_name), "spelling")
        .otherwise("different")
    )
    return name_pairs_df.filter(~copied_name.eqNullSafe(source_name)).withColumn(
        "issue", issue
    )


def _normalize_name(name: Column) -> Column:
    return F.lower(F.trim(name))
