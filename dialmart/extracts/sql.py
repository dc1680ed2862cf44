"""DuckDB reference queries that tests compare the extracts against. Not optimised for scale."""

from dialmart.academy.sql import AMOUNT
from dialmart.calls.sql import (
    CALL_BILLING_ACCOUNT,
    DISTINCT_CALLS,
    END_DATE_ID,
    ID_TEXT,
    KNOWN,
    MASIVA_FLAG,
    ROUTING_GROUP,
    START_DATE_ID,
    VISITS,
    WHOLE_SECONDS,
    count_others_in_window,
)

NAMED_CALLS = "SELECT * FROM ivr_calls"
STORED_MODULES = "SELECT * EXCLUDE (exported_at) FROM ivr_modules"
RELOADED_CALLS = DISTINCT_CALLS
CALLS_IN_DETAIL = DISTINCT_CALLS

TYPED_PAYMENTS = f"""
    SELECT id_pago, id_empleado, id_estudiante, {AMOUNT} AS monto, fecha_pago,
           if(length(rtrim(tipo_pago, ' ')) > 150, tipo_pago, tipo_pago[:150]) AS tipo_pago,
           if(length(rtrim(metodo_pago, ' ')) > 150, metodo_pago, metodo_pago[:150]) AS metodo_pago
    FROM pagos
"""

CALLS_WITHOUT_PHONES = f"""
    ({DISTINCT_CALLS} LIMIT 0) UNION ALL BY NAME
    SELECT start_date, end_date, ivr_id, vdn_label, ivr_result FROM ivr_calls
"""

DETAIL_CALL_COLUMNS = rf"""
    SELECT COLUMNS(* EXCLUDE (exported_at)) AS 'calls_\0',
           {START_DATE_ID} AS calls_start_date_id, {END_DATE_ID} AS calls_end_date_id
    FROM ivr_calls
"""

STEPS_WITH_DOCUMENTS = f"""
    SELECT ivr_id, module_sequece, step_sequence, COLUMNS('^document_')
    FROM ivr_steps WHERE COLUMNS('^document_') {KNOWN}
"""

SLOW_FAILED_MODULES = """
    SELECT * FROM ivr_modules
    WHERE module_result <> 'OK' AND module_sequece > 1 AND module_duration >= 30
"""

PROMPTLY_EXPORTED_CALLS = """
    SELECT ivr_id, end_date, exported_at FROM ivr_calls
    WHERE exported_at BETWEEN end_date AND end_date + INTERVAL 1 HOUR
"""

ROUTING_GROUP_SHARES = f"""
    SELECT {ROUTING_GROUP} AS vdn_aggregation, count(*) AS calls,
           count(*) / sum(count(*)) OVER () AS share
    FROM ({DISTINCT_CALLS}) GROUP BY 1
"""

CALLS_WITH_MODULES = """
    SELECT ivr_id, phone_number, start_date, m.* EXCLUDE (ivr_id, exported_at)
    FROM ivr_calls LEFT JOIN ivr_modules m USING (ivr_id)
"""

MODULES_WITH_STEPS = """
    SELECT ivr_id, module_sequece, module_name, s.* EXCLUDE (ivr_id, module_sequece, exported_at)
    FROM ivr_modules LEFT JOIN ivr_steps s USING (ivr_id, module_sequece)
"""

QUICK_REDIALS = f"""
    WITH calls AS ({DISTINCT_CALLS})
    SELECT ivr_id, phone_number, start_date,
           least({count_others_in_window("calls", "phone_number", -30, 0)}, 1) AS is_redial,
           least({count_others_in_window("calls", "phone_number", 0, 30)}, 1) AS was_redialled
    FROM calls c
"""

CALL_OUTCOMES = f"""
    SELECT ivr_id, ivr_result, exit_module, masiva_lg, billing_account_id
    FROM (SELECT *, ivr_id AS calls_ivr_id FROM ({DISTINCT_CALLS}))
    LEFT JOIN (SELECT ivr_id, last(module_name ORDER BY module_sequece, module_name) AS exit_module
               FROM ({VISITS}) GROUP BY ivr_id) USING (ivr_id)
    LEFT JOIN ({MASIVA_FLAG}) USING (calls_ivr_id)
    LEFT JOIN ({CALL_BILLING_ACCOUNT}) USING (calls_ivr_id)
"""

FIRST_ERRORS = f"""
    SELECT DISTINCT ON (ivr_id)
           ivr_id, module_sequece, step_sequence, step_name, step_description_error
    FROM ivr_steps WHERE step_name {KNOWN} AND step_description_error {KNOWN}
    ORDER BY ivr_id, module_sequece NULLS FIRST, step_sequence NULLS FIRST, step_name,
             step_description_error
"""

LOOKUP_SUCCESSES = """
    SELECT ivr_id, count(*) FILTER (passed = 'CUSTOMERINFOBYPHONE.TX') AS by_phone,
           count(*) FILTER (passed = 'CUSTOMERINFOBYDNI.TX') AS by_document
    FROM (SELECT *, if(step_result = 'OK', step_name, NULL) AS passed FROM ivr_steps) GROUP BY ALL
"""

FAILURE_FLAGS = """
    SELECT ivr_id, least(count(*) FILTER (step_result = 'NOK'), 1) AS has_failure
    FROM ivr_steps GROUP BY ivr_id
"""

SOURCE_SIZES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT ivr_id) AS call_count
    FROM {table}
    """ for table in ("ivr_calls", "ivr_modules", "ivr_steps"))

CALL_ROUTING_GROUPS = f"""
    SELECT DISTINCT ivr_id, vdn_label, {ROUTING_GROUP} AS vdn_aggregation FROM ivr_calls
"""

LABEL_PREFIXES = """
    SELECT vdn_label, count(*) AS row_count,
           vdn_label LIKE 'ATC%' AS starts_atc, vdn_label LIKE 'TECH%' AS starts_tech
    FROM ivr_calls GROUP BY vdn_label
"""

CALL_DATE_KEYS = f"""
    SELECT ivr_id, {START_DATE_ID} AS start_date_id, {END_DATE_ID} AS end_date_id FROM ivr_calls
"""

LOOK_BACK_STARTS = """
    SELECT ivr_id, start_date, start_date - INTERVAL 24 HOURS AS look_back_from FROM ivr_calls
"""

LOOK_AHEAD_ENDS = """
    SELECT ivr_id, start_date, start_date + INTERVAL 24 HOURS AS look_ahead_to FROM ivr_calls
"""

CALL_ID_TEXTS = f"SELECT DISTINCT ivr_id, {ID_TEXT} AS id_text FROM ivr_calls"

WHOLE_DURATIONS = (
    f"SELECT ivr_id, total_duration, {WHOLE_SECONDS} AS whole_seconds FROM ivr_calls"
)

FIX_LOG = """
    SELECT fix_id::VARCHAR AS fix_id, fixed_at, is_deletion::BIGINT AS is_deletion, phone_number
    FROM ivr_call_fixes
"""

FILLED_MODULE_NUMBERS = """
    SELECT ivr_id, coalesce(COLUMNS(['module_sequece', 'module_duration']), -999999)
    FROM ivr_modules
"""
