"""Reference DuckDB SQL that tests compare the warehouse jobs against. Not designed to scale."""

from dialmart.calls.sql import (
    DAY_ID,
    DETAIL_ROWS,
    DISTINCT_CALLS,
    FIRST_KNOWN_IDENTITY,
    ID_TEXT,
    INFO_BY_DNI_FLAG,
    INFO_BY_PHONE_FLAG,
    MASIVA_FLAG,
    MERGED_CALLS,
    REPEAT_CALL_FLAGS_24H,
    ROUTING_GROUP,
    WHOLE_SECONDS,
)
from dialmart.sources.schemas import (
    BIGINT,
    DELIVERED_SCHEMAS,
    DOUBLE,
    SOURCE_SCHEMAS,
    STRING,
    TIMESTAMP,
)

IVR_DETAIL = DETAIL_ROWS
MERGE_CALL_FIXES = MERGED_CALLS

LOAD_SOURCE_TABLES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name,
           '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
           count(*) - count({field.name}) AS null_count,
           count(DISTINCT {field.name}) AS distinct_count
    FROM {table}
    """ for table in SOURCE_SCHEMAS for field in DELIVERED_SCHEMAS[table])

IVR_SUMMARY = f"""
    SELECT {ID_TEXT} AS ivr_id, phone_number, ivr_result, {ROUTING_GROUP} AS vdn_aggregation,
           start_date, end_date, {WHOLE_SECONDS} AS total_duration, customer_segment, ivr_language,
           steps_module, module_aggregation,
           customer.* EXCLUDE (ivr_id), flags.* EXCLUDE (calls_ivr_id)
    FROM ({DISTINCT_CALLS})
    JOIN ({FIRST_KNOWN_IDENTITY}) customer USING (ivr_id)
    JOIN (SELECT * FROM ({MASIVA_FLAG}) NATURAL RIGHT JOIN ({INFO_BY_PHONE_FLAG})
          NATURAL JOIN ({INFO_BY_DNI_FLAG}) NATURAL JOIN ({REPEAT_CALL_FLAGS_24H})
    ) flags ON calls_ivr_id = ivr_id
"""

WAREHOUSE_SCRIPT_REPLAY = f"""
    SELECT summary.* REPLACE (cause_recall_phone_24H AS repeated_phone_24H)
    FROM ({IVR_SUMMARY}) summary JOIN (SELECT {ID_TEXT} AS id FROM ivr_calls) ON id = ivr_id
"""


def _dimension_members_sql(*columns: str) -> str:
    column_list = ", ".join(columns)
    all_null = f"coalesce({', '.join(columns)}) IS NULL"
    order_by = ", ".join(f"{column} NULLS FIRST" for column in columns)
    return f"""
        SELECT [{column_list}] AS member, if({all_null}, -999999,
            row_number() OVER (PARTITION BY {all_null} ORDER BY min(exported_at), {order_by})) AS key
        FROM ivr_calls GROUP BY {column_list}
    """


CALL_STAR_SCHEMA = f"""
    SELECT ivr_id, {DAY_ID} AS start_date_id,
           {DAY_ID.replace("start_date", "end_date")} AS end_date_id, caller.key AS caller_key,
           service.key AS service_key, profile.key AS profile_key, ivr_result, total_duration
    FROM ({DISTINCT_CALLS})
    JOIN ({_dimension_members_sql("phone_number")}) caller ON caller.member IS NOT DISTINCT FROM [phone_number]
    JOIN ({_dimension_members_sql("vdn_label")}) service ON service.member IS NOT DISTINCT FROM [vdn_label]
    JOIN ({_dimension_members_sql("customer_segment", "ivr_language")}) profile
      ON profile.member IS NOT DISTINCT FROM [customer_segment, ivr_language]
"""

SUMMARY_DUPLICATE_CHECK = """
    SELECT stage, loads * calls AS total_registros, calls AS llamadas_unicas,
           loads * calls <> calls AS has_duplicates
    FROM (SELECT *, (SELECT count(DISTINCT ivr_id) FROM ivr_calls) AS calls
          FROM (VALUES ('first_load', 1), ('second_load', 2), ('reload', 1)) stages(stage, loads))
"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_CONVERSIONS = {
    STRING: "{text}",
    BIGINT: "if({text} SIMILAR TO '-?[0-9]+', try_cast({text} AS BIGINT), NULL)",
    DOUBLE: "if({text} SIMILAR TO '-?[0-9]+([.][0-9]+)?', try_cast({text} AS DOUBLE), NULL)",
    TIMESTAMP: r"""
        if({text} SIMILAR TO '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d([.]\d{{1,6}})?'
           AND {text} NOT LIKE '0000%', try_cast({text} || '+00' AS TIMESTAMPTZ), NULL)""",
}


def _typed_fields(table: str) -> list[tuple[str, str, str]]:
    """Return (name, raw text SQL, typed value SQL) for each column of a source table."""
    raw_exprs = {
        column: f"fields[{i}]"
        for i, column in enumerate(SOURCE_SCHEMAS[table], start=1)
    }
    return [
        (c.name, raw, _CONVERSIONS[c.dataType].format(text=raw))
        for c, raw in raw_exprs.items()
    ]


def _validated_lines_sql(table: str) -> str:
    fields = _typed_fields(table)
    cast_checks = " ".join(
        f"WHEN {raw} IS NOT NULL AND {name} IS NULL THEN '{name}'"
        for name, raw, _ in fields
    )
    return f"""
        SELECT *, CASE {cast_checks} END AS unfit,
               CASE WHEN line_text NOT SIMILAR TO '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*' THEN 'bad_quoting'
                    WHEN len(fields) <> {len(fields)} THEN 'field_count'
                    WHEN fields[1] IS NULL THEN 'missing_id'
                    WHEN unfit IS NOT NULL THEN 'bad_value' END AS reason
        FROM (SELECT *, {", ".join(f"{value} AS {name}" for name, _, value in fields)}
              FROM (SELECT *, [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
                               FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)]
                               AS fields
                    FROM ivr_file_lines WHERE line_no <> 1 AND source_table = '{table}'))
    """


def _loaded_lines_sql(table: str) -> str:
    columns = ", ".join(SOURCE_SCHEMAS[table].names)
    return f"SELECT line_id, {columns} FROM ({_validated_lines_sql(table)}) WHERE reason IS NULL"


LOAD_CALL_FILES = _loaded_lines_sql("ivr_calls")

FILE_LINE_REJECTS = f"""
    SELECT line_id, source_table, file_name, line_no, reason,
           if(reason = 'bad_value', unfit, NULL) AS column_name
    FROM ({" UNION ALL BY NAME ".join(map(_validated_lines_sql, SOURCE_SCHEMAS))}
          UNION ALL BY NAME
          SELECT *, 'unknown_table' AS reason FROM ivr_file_lines
          WHERE line_no <> 1 AND source_table NOT IN ('ivr_calls', 'ivr_modules', 'ivr_steps'))
    WHERE reason IS NOT NULL
"""

WAREHOUSE_FULL_RUN = f"""
    WITH calls AS ({_loaded_lines_sql("ivr_calls")}),
         modules AS ({_loaded_lines_sql("ivr_modules")}),
         steps AS ({_loaded_lines_sql("ivr_steps")})
    SELECT 'ivr_calls' AS table_name, count(*) AS row_count, count(DISTINCT ivr_id) AS call_count
    FROM calls
    UNION ALL SELECT 'ivr_modules', count(*), count(DISTINCT ivr_id) FROM modules
    UNION ALL SELECT 'ivr_steps', count(*), count(DISTINCT ivr_id) FROM steps
    UNION ALL SELECT 'ivr_detail', count(*), count(DISTINCT ivr_id)
    FROM calls LEFT JOIN modules USING (ivr_id) LEFT JOIN steps USING (ivr_id, module_sequece)
    UNION ALL SELECT 'ivr_summary', count(DISTINCT ivr_id), count(DISTINCT ivr_id) FROM calls
    UNION ALL SELECT 'quarantine', count(*), NULL FROM ({FILE_LINE_REJECTS})
"""

_LAST_BUILD = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"

CALLS_AS_OF = f"""
    WITH ivr_calls AS (SELECT * FROM ivr_calls WHERE exported_at <= {_LAST_BUILD}),
         ivr_call_fixes AS (SELECT * FROM ivr_call_fixes WHERE fixed_at <= {_LAST_BUILD})
    {MERGED_CALLS}
"""

_BEFORE_LAST_BUILD = f"exported_at < {_LAST_BUILD}"
_LAST_BUILD_CTES = "WITH " + ", ".join(
    f"{table} AS (SELECT * FROM {table} WHERE {_BEFORE_LAST_BUILD})"
    for table in SOURCE_SCHEMAS
)
_NEWLY_EXPORTED_IDS = " UNION ".join(
    f"SELECT ivr_id FROM {table} WHERE NOT {_BEFORE_LAST_BUILD}"
    for table in SOURCE_SCHEMAS
)
_ROWS_PER_DAY = f"""
    SELECT coalesce(calls_start_date_id, -999999) AS day_id, count(*) AS n
    FROM ({DETAIL_ROWS}) GROUP BY ALL
"""

DETAIL_DAILY_BACKFILL = f"""
    SELECT day_id, coalesce(a.n, 0) AS rows_before, b.n AS rows_after,
           day_id IN (SELECT {DAY_ID} FROM ivr_calls WHERE ivr_id IN ({_NEWLY_EXPORTED_IDS})) AS rewritten
    FROM ({_LAST_BUILD_CTES} {_ROWS_PER_DAY}) a RIGHT JOIN ({_ROWS_PER_DAY}) b USING (day_id)
"""

_SUMMARY_FLAGS = f"SELECT ivr_id, COLUMNS('_lg$|_24H$') FROM ({IVR_SUMMARY})"

SUMMARY_INCREMENTAL_REFRESH = f"""
    SELECT b.*, CASE WHEN a.ivr_id IS NULL THEN 'new'
                     WHEN a IS DISTINCT FROM b THEN 'revised' ELSE 'same' END AS change_kind
    FROM ({_LAST_BUILD_CTES} {_SUMMARY_FLAGS}) a
    RIGHT JOIN ({_SUMMARY_FLAGS}) b ON a.ivr_id = b.ivr_id
"""

CALL_FIX_HISTORY = f"""
    WITH states AS (
        SELECT ivr_id, fix_id, fixed_at,
               if(is_deletion, NULL, struct_pack(
                   phone_number, ivr_result, vdn_label, start_date, end_date, total_duration,
                   customer_segment, ivr_language, steps_module, module_aggregation)) AS state
        FROM (SELECT * FROM ivr_call_fixes UNION BY NAME {DISTINCT_CALLS})),
    changes AS (
        SELECT * FROM states
        QUALIFY state IS DISTINCT FROM
                lag(state) OVER (PARTITION BY ivr_id ORDER BY fixed_at NULLS FIRST, fix_id))
    SELECT ivr_id, row_number() OVER in_order AS version, fix_id, fixed_at AS valid_from,
           lead(fixed_at) OVER in_order AS valid_to, state IS NULL AS is_deleted, state.*
    FROM changes WINDOW in_order AS (PARTITION BY ivr_id ORDER BY fixed_at NULLS FIRST, fix_id)
"""
