"""Certificate validation and certification rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.academy.tables import (
    CERTIFICATES,
    COURSES,
    PROGRAMMES,
    STUDENTS,
    TEACHERS,
    get_latest_rows,
)
from dialmart.constraints.declarations import Tables
from dialmart.operators.joins import lookup_join

ISSUED = "emitido"


def verify_certificates(staged: Tables) -> DataFrame:
    """Return each staged certificate with its first failed check, or `valid` if all pass."""
    code_col = "codigo_validacion"
    certificates_df = staged[CERTIFICATES].select(
        "stage_id", code_col, "id_estudiante", "id_bootcamp"
    )
    duplicate_codes_df = (
        certificates_df.groupBy(code_col)
        .agg(F.count("*").alias("uses"))
        .filter("uses > 1")
    )
    students_df = get_latest_rows(staged, STUDENTS, "id_bootcamp").select(
        "id_estudiante", F.struct("id_bootcamp").alias("student")
    )
    programmes_df = (
        staged[PROGRAMMES]
        .select("id_bootcamp", F.lit(True).alias("offered"))
        .distinct()
    )

    joined_df = lookup_join(certificates_df, duplicate_codes_df, [code_col])
    joined_df = lookup_join(joined_df, students_df, ["id_estudiante"])
    joined_df = lookup_join(joined_df, programmes_df, ["id_bootcamp"])
    verdict = (
        F.when(F.col(code_col).isNull(), "no_code")
        .when(F.col("uses").isNotNull(), "shared_code")
        .when(F.col("student").isNull(), "unknown_student")
        .when(F.col("offered").isNull(), "unknown_bootcamp")
        .when(F.col("student.id_bootcamp") == F.col("id_bootcamp"), "valid")
        .otherwise("not_enrolled")
    )
    return joined_df.select("stage_id", code_col, verdict.alias("verdict"))


def compute_certification_rates(staged: Tables) -> DataFrame:
    """Return each programme's course, teacher and share of its students with its certificate."""
    enrolment_keys = ["id_estudiante", "id_bootcamp"]
    certified_df = (
        get_latest_rows(staged, CERTIFICATES, *enrolment_keys, "estado")
        .filter(F.col("estado") == ISSUED)
        .select(*enrolment_keys, F.lit(True).alias("holds"))
        .distinct()
    )
    counts_df = (
        get_latest_rows(staged, STUDENTS, "id_bootcamp")
        .join(certified_df, enrolment_keys, "left")
        .groupBy("id_bootcamp")
        .agg(F.count("*").alias("enrolled"), F.count("holds").alias("certified"))
    )
    courses_df = get_latest_rows(staged, COURSES, "nombre").toDF(
        "id_curso", "course_name"
    )
    teachers_df = get_latest_rows(staged, TEACHERS, "email").toDF(
        "id_profesor", "teacher_email"
    )

    programmes_df = get_latest_rows(
        staged, PROGRAMMES, "nombre", "id_curso", "id_profesor"
    )
    enriched_df = lookup_join(
        lookup_join(programmes_df, courses_df, ["id_curso"]),
        teachers_df,
        ["id_profesor"],
    )
    return enriched_df.join(counts_df, "id_bootcamp", "left").select(
        "id_bootcamp",
        "nombre",
        "course_name",
        "teacher_email",
        F.zeroifnull("enrolled").alias("enrolled"),
        F.zeroifnull("certified").alias("certified"),
        (F.col("certified") / F.col("enrolled")).alias("certified_share"),
    )
