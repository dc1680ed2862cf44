"""What the call queries return, in plain DuckDB SQL that ignores scale. Tests compare the two."""

ROUTING_GROUP = """
    CASE WHEN vdn_label LIKE 'ATC%' THEN 'FRONT' WHEN vdn_label LIKE 'TECH%' THEN 'TECH'
         WHEN vdn_label = 'ABSORPTION' THEN vdn_label ELSE 'RESTO' END
"""
KNOWN = "NOT IN ('UNKNOWN', 'DESCONOCIDO')"
START_DATE_ID = "strftime(start_date AT TIME ZONE 'UTC', '%Y%m%d')::BIGINT"
END_DATE_ID = "strftime(end_date AT TIME ZONE 'UTC', '%Y%m%d')::BIGINT"
DAY_ID = f"coalesce({START_DATE_ID}, -999999)"
ID_TEXT = r"regexp_replace(ivr_id::VARCHAR, '\.0$', '')"
WHOLE_SECONDS = "try_cast(round(total_duration) AS BIGINT)"

DISTINCT_CALLS = "SELECT DISTINCT * EXCLUDE (exported_at) FROM ivr_calls"

TRACEABLE_CALLS = (
    f"{DISTINCT_CALLS} WHERE phone_number {KNOWN} AND start_date IS NOT NULL"
)

VISITS = """
    SELECT DISTINCT ivr_id, module_sequece, module_name FROM ivr_modules
    WHERE ivr_id IS NOT NULL AND module_sequece IS NOT NULL AND module_name IS NOT NULL
"""

LINKED_STEPS = """
    SELECT * FROM ivr_steps
    SEMI JOIN ivr_calls USING (ivr_id) SEMI JOIN ivr_modules USING (ivr_id, module_sequece)
"""

DETAIL_ROWS = f"""
    SELECT ivr_id AS calls_ivr_id, phone_number AS calls_phone_number,
           ivr_result AS calls_ivr_result, vdn_label AS calls_vdn_label,
           start_date AS calls_start_date, {START_DATE_ID} AS calls_start_date_id,
           end_date AS calls_end_date, {END_DATE_ID} AS calls_end_date_id,
           total_duration AS calls_total_duration, customer_segment AS calls_customer_segment,
           ivr_language AS calls_ivr_language, steps_module AS calls_steps_module,
           module_aggregation AS calls_module_aggregation, children.* EXCLUDE (ivr_id)
    FROM ivr_calls LEFT JOIN (
        SELECT m.* EXCLUDE (exported_at), s.* EXCLUDE (ivr_id, module_sequece, exported_at)
        FROM ivr_modules m LEFT JOIN ivr_steps s USING (ivr_id, module_sequece)
    ) children USING (ivr_id)
"""

CALL_BASE = f"""
    SELECT * REPLACE ({ID_TEXT} AS ivr_id, {WHOLE_SECONDS} AS total_duration)
    FROM ({DISTINCT_CALLS})
"""

VDN_AGGREGATION = f"""
    SELECT calls_ivr_id, calls_vdn_label, {ROUTING_GROUP} AS vdn_aggregation
    FROM (SELECT *, calls_vdn_label AS vdn_label FROM ({DETAIL_ROWS}))
"""


def _first_known(*columns: str) -> str:
    listed = ", ".join(columns)
    return f"""
        SELECT ivr_id AS calls_ivr_id, {listed} FROM ({LINKED_STEPS})
        WHERE {" AND ".join(f"{column} {KNOWN}" for column in columns)}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY ivr_id ORDER BY module_sequece, step_sequence NULLS FIRST, {listed})
    """


CALL_DOCUMENT = _first_known("document_type", "document_identification")
CALL_CUSTOMER_PHONE = _first_known("customer_phone")
CALL_BILLING_ACCOUNT = _first_known("billing_account_id")

FIRST_KNOWN_IDENTITY = f"""
    SELECT * RENAME (calls_ivr_id AS ivr_id)
    FROM (SELECT DISTINCT ivr_id AS calls_ivr_id FROM ivr_calls)
    LEFT JOIN ({CALL_DOCUMENT}) USING (calls_ivr_id)
    LEFT JOIN ({CALL_CUSTOMER_PHONE}) USING (calls_ivr_id)
    LEFT JOIN ({CALL_BILLING_ACCOUNT}) USING (calls_ivr_id)
"""

MASIVA_FLAG = """
    SELECT ivr_id AS calls_ivr_id,
           bool_or(module_name IS NOT DISTINCT FROM 'AVERIA_MASIVA')::BIGINT AS masiva_lg
    FROM ivr_modules GROUP BY ivr_id
"""


def _lookup_flag(step_name: str, flag: str) -> str:
    return f"""
        SELECT ivr_id AS calls_ivr_id, (ivr_id IN (
            SELECT ivr_id FROM ({LINKED_STEPS})
            WHERE step_name = '{step_name}' AND step_result = 'OK'))::BIGINT AS {flag}
        FROM ({DISTINCT_CALLS})
    """


INFO_BY_PHONE_FLAG = _lookup_flag("CUSTOMERINFOBYPHONE.TX", "info_by_phone_lg")
INFO_BY_DNI_FLAG = _lookup_flag("CUSTOMERINFOBYDNI.TX", "info_by_dni_lg")


def count_others_in_window(
    rows: str, keys: str, first_minute: int, last_minute: int
) -> str:
    """How many other rows with the same keys start in this range of minutes from the row `c`."""
    same_keys = " AND ".join(f"o.{key} = c.{key}" for key in keys.split(", "))
    return f"""(
        SELECT count(*) FROM {rows} o
        WHERE {same_keys} AND o.ivr_id <> c.ivr_id
          AND epoch_us(o.start_date) - epoch_us(c.start_date)
              BETWEEN {first_minute * 60_000_000} AND {last_minute * 60_000_000})"""


def _repeat_flags(calls: str) -> str:
    return f"""
        WITH calls AS ({calls})
        SELECT ivr_id AS calls_ivr_id,
               least({count_others_in_window("calls", "phone_number", -1440, 0)}, 1) AS repeated_phone_24H,
               least({count_others_in_window("calls", "phone_number", 0, 1440)}, 1)
                   AS cause_recall_phone_24H
        FROM calls c
    """


REPEAT_CALL_FLAGS_24H = _repeat_flags(DISTINCT_CALLS)
REPEATED_PHONE_24H = (
    f"SELECT calls_ivr_id, repeated_phone_24H FROM ({REPEAT_CALL_FLAGS_24H})"
)
CAUSE_RECALL_PHONE_24H = (
    f"SELECT * EXCLUDE (repeated_phone_24H) FROM ({REPEAT_CALL_FLAGS_24H})"
)

REPEATED_PHONE_24H_AS_WRITTEN = f"""
    SELECT * REPLACE (cause_recall_phone_24H AS repeated_phone_24H)
    FROM ({_repeat_flags("SELECT * FROM ivr_calls")})
"""

MERGED_CALLS = f"""
    SELECT *, 'original' AS origin, NULL::BIGINT AS fix_id
    FROM ({DISTINCT_CALLS}) ANTI JOIN ivr_call_fixes USING (ivr_id)
    UNION ALL
    SELECT * EXCLUDE (fix_id, fixed_at, is_deletion),
           if(ivr_id IN (SELECT ivr_id FROM ivr_calls), 'updated', 'inserted'), fix_id
    FROM (SELECT * FROM ivr_call_fixes
          QUALIFY row_number() OVER (PARTITION BY ivr_id ORDER BY fixed_at DESC, fix_id DESC) = 1)
    WHERE is_deletion IS NOT TRUE
"""

REPEAT_FLAG_CHANGES = f"""
    SELECT * FROM (
        SELECT calls_ivr_id AS ivr_id,
               unnest(['repeated_phone_24H', 'cause_recall_phone_24H']) AS flag_name,
               unnest([a.repeated_phone_24H, a.cause_recall_phone_24H]) AS old_value,
               unnest([b.repeated_phone_24H, b.cause_recall_phone_24H]) AS new_value,
               calls_ivr_id IN (SELECT ivr_id FROM ivr_call_fixes) AS has_fix
        FROM ({REPEAT_CALL_FLAGS_24H}) a
        FULL JOIN ({_repeat_flags(MERGED_CALLS)}) b USING (calls_ivr_id))
    WHERE old_value IS DISTINCT FROM new_value
"""

PLACEHOLDER_COUNTS = f"WITH detail AS ({DETAIL_ROWS})" + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, '{value_class}' AS value_class,
           count(*) AS total_desc, count(DISTINCT calls_ivr_id) AS calls
    FROM detail WHERE {column} {test}
    """
    for column in (
        "document_type",
        "document_identification",
        "customer_phone",
        "billing_account_id",
    )
    for value_class, test in (
        ("UNKNOWN", "= 'UNKNOWN'"),
        ("DESCONOCIDO", "= 'DESCONOCIDO'"),
        ("MISSING", "IS NULL"),
        ("KNOWN", KNOWN),
    )
)

CLEAN_INTEGER = f"""
    SELECT calls_ivr_id,
           coalesce(COLUMNS(['calls_start_date_id', 'calls_end_date_id', 'calls_steps_module',
                             'module_sequece', 'module_duration', 'step_sequence']), -999999)
    FROM ({DETAIL_ROWS})
"""
