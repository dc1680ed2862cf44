"""Schemas of the academy tables and their 85 declared constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType

from dialmart.constraints.declarations import Field, Tables, TableSpec
from dialmart.operators.picks import latest_per_key
from dialmart.sources.datasets import get_table_path
from dialmart.sources.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, build_schema

# Table definitions: columns in schema order, with types and constraints. The default type is string.
STUDENTS = TableSpec(
    "estudiantes",
    key="id_estudiante",
    fields=(
        Field("nombres", max_length=100, required=True),
        Field("apellidos", max_length=100, required=True),
        Field("bootcamp_inscrito", max_length=100),
        Field("id_bootcamp", BIGINT, parent="bootcamps"),
        Field("pais", max_length=100, required=True),
        Field("email", max_length=150, required=True, unique=True),
        Field("telefono", max_length=20),
        Field("direccion", max_length=200),
        Field("ciudad", max_length=100),
        Field("id_pago", BIGINT, parent="pagos"),
        Field("estado", max_length=100),
    ),
)

TEACHERS = TableSpec(
    "profesores",
    key="id_profesor",
    fields=(
        Field("nombres", max_length=100, required=True),
        Field("apellidos", max_length=100, required=True),
        Field("pais", max_length=100, required=True),
        Field("cursos", max_length=100),
        Field("id_curso", BIGINT, parent="cursos"),
        Field("email", max_length=150, required=True, unique=True),
        Field("telefono", max_length=20),
        Field("direccion", max_length=200),
        Field("ciudad", max_length=100),
        Field("id_pago", BIGINT, parent="pagos"),
        Field("estado", max_length=100),
    ),
)

COURSES = TableSpec(
    "cursos",
    key="id_curso",
    fields=(
        Field("nombre", max_length=100, required=True),
        Field("duracion", IntegerType(), check="> 0"),
        Field("requiere_entrega", BOOLEAN, default="false"),
        Field("numero_sesiones", IntegerType(), check=">= 0"),
        Field("id_profesor", BIGINT, parent="profesores"),
    ),
)

PROGRAMMES = TableSpec(
    "bootcamps",
    key="id_bootcamp",
    fields=(
        Field("nombre", max_length=150, required=True),
        Field("profesor", max_length=200),
        Field("id_profesor", BIGINT, parent="profesores"),
        Field("cursos", max_length=200),
        Field("id_curso", BIGINT, parent="cursos"),
        Field("id_estudiante", BIGINT, parent="estudiantes"),
    ),
)

CERTIFICATES = TableSpec(
    "certificados",
    key="id_certificado",
    fields=(
        Field("nombre", max_length=150, required=True),
        Field("id_estudiante", BIGINT, parent="estudiantes"),
        Field("id_bootcamp", BIGINT, parent="bootcamps"),
        Field("fecha_emision", DateType(), required=True),
        Field("estado", max_length=100),
        Field("codigo_validacion", max_length=50, required=True, unique=True),
    ),
)

EMPLOYEES = TableSpec(
    "empleados",
    key="id_empleado",
    fields=(
        Field("nombres", max_length=100, required=True),
        Field("apellidos", max_length=100, required=True),
        Field("cargo", max_length=100, required=True),
        Field("email", max_length=150, required=True, unique=True),
        Field("telefono", max_length=20),
        Field("direccion", max_length=200),
        Field("fecha_contrat", DateType(), required=True),
        Field("salario_base", DOUBLE, required=True),
        Field("estado", max_length=100),
        Field("profesion", max_length=100),
        Field("id_pago", BIGINT, parent="pagos"),
    ),
)

PAYMENTS = TableSpec(
    "pagos",
    key="id_pago",
    fields=(
        Field("id_empleado", BIGINT, parent="empleados"),
        Field("id_estudiante", BIGINT, parent="estudiantes"),
        Field("monto", DecimalType(10, 2), check="> 0"),
        Field("fecha_pago", DateType(), required=True),
        Field("tipo_pago", max_length=150, required=True),
        Field("metodo_pago", max_length=150, required=True),
    ),
)

ACADEMY = (STUDENTS, TEACHERS, COURSES, PROGRAMMES, CERTIFICATES, EMPLOYEES, PAYMENTS)

# A multi-table batch: each row names its target table and has the columns of all seven tables.
MIXED_BATCH_SCHEMA = build_schema(
    table_name=STRING,
    **{f.name: f.dataType for spec in ACADEMY for f in spec.staged_schema}
)


def read_staged(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read one table's staged rows from a data directory."""
    return spark.read.schema(spec.staged_schema).parquet(
        get_table_path(data_dir, spec.name)
    )


def read_academy(spark: SparkSession, data_dir: str, *specs: TableSpec) -> Tables:
    """Read the staged rows of the given tables, defaulting to all seven."""
    return {spec: read_staged(spark, data_dir, spec) for spec in specs or ACADEMY}


def split_batch_by_table(batch: DataFrame) -> tuple[Tables, DataFrame]:
    """Split a mixed batch into staged rows per table and rows with a null or unknown table name."""
    target = F.col("table_name")
    staged = {
        s: batch.filter(target == s.name).select(*s.staged_schema.names)
        for s in ACADEMY
    }
    return staged, batch.filter(
        ~target.isin([spec.name for spec in ACADEMY]).eqNullSafe(True)
    )


def get_latest_rows(staged: Tables, spec: TableSpec, *columns: str) -> DataFrame:
    """Return each non-null key of a table with the given columns from its latest staged row."""
    rows_with_key = (
        staged[spec]
        .filter(F.col(spec.key).isNotNull())
        .select(spec.key, "stage_id", *columns)
    )
    return latest_per_key(rows_with_key, [spec.key], ["stage_id"]).drop("stage_id")
