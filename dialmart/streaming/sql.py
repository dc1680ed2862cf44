"""Batch DuckDB reference SQL used to test each stream's final output. Not designed to scale."""

from dialmart.academy.sql import AMOUNT
from dialmart.calls.sql import (
    DAY_ID,
    DETAIL_ROWS,
    DISTINCT_CALLS,
    KNOWN,
    MERGED_CALLS,
    REPEAT_CALL_FLAGS_24H,
    ROUTING_GROUP,
    START_DATE_ID,
)
from dialmart.reports.sql import CALLS_WITH_OUTAGE, START_HOUR, sessionized_calls_sql

STREAM_DETAIL_JOIN = DETAIL_ROWS
STREAM_REPEAT_FLAGS = REPEAT_CALL_FLAGS_24H

STREAM_CALL_INGEST = f"""
    SELECT *, {START_DATE_ID} AS start_date_id, {ROUTING_GROUP} AS vdn_aggregation
    FROM ({DISTINCT_CALLS})
"""

STREAM_CALL_INDICATORS = f"""
    SELECT ivr_id,
           bool_or(passed IS NOT DISTINCT FROM 'CUSTOMERINFOBYPHONE.TX')::BIGINT
               AS info_by_phone_lg,
           bool_or(passed IS NOT DISTINCT FROM 'CUSTOMERINFOBYDNI.TX')::BIGINT AS info_by_dni_lg,
           first(billing_account_id
                 ORDER BY module_sequece NULLS FIRST, step_sequence NULLS FIRST, billing_account_id)
               FILTER (billing_account_id {KNOWN}) AS billing_account_id
    FROM (SELECT *, if(step_result = 'OK', step_name, NULL) AS passed FROM ivr_steps)
    WHERE ivr_id IS NOT NULL GROUP BY ivr_id
"""

STREAM_HOURLY_VOLUME = f"""
    SELECT {START_HOUR} AS hour_start, {ROUTING_GROUP} AS vdn_aggregation, count(*) AS calls,
           count(*) FILTER (ivr_result = 'HANGUP') AS hangups,
           count(*) FILTER (ivr_result = 'TRANSFER') AS transfers
    FROM ({DISTINCT_CALLS}) WHERE start_date IS NOT NULL GROUP BY ALL
"""

STREAM_OUTAGE_ALERTS = f"""
    SELECT to_timestamp(quarter * 900) AS window_start,
           to_timestamp(quarter * 900 + 3600) AS window_end,
           count(*) AS calls, count(*) FILTER (is_outage) AS outage_calls
    FROM (SELECT is_outage, floor(epoch(start_date) / 900) - unnest([0, 1, 2, 3]) AS quarter
          FROM ({CALLS_WITH_OUTAGE}) WHERE start_date IS NOT NULL)
    GROUP BY quarter HAVING outage_calls >= 2 AND outage_calls * 4 >= calls
"""

STREAM_CALLER_SESSIONS = f"""
    SELECT phone_number, min(start_date) AS first_start, max(start_date) AS last_start,
           count(*) AS calls
    FROM ({sessionized_calls_sql(1_800_000_000 - 1)}) GROUP BY phone_number, chain
"""

STREAM_CALL_FIXES = f"""
    SELECT {DAY_ID} AS day_id, ivr_result, count(*) AS calls FROM ({MERGED_CALLS}) GROUP BY ALL
"""

STREAM_PAYMENT_VALIDATION = f"""
    SELECT stage_id, amount,
           CASE WHEN monto IS NOT NULL AND amount IS NULL THEN 'decimal'
                WHEN amount <= 0 THEN 'check'
                WHEN fecha_pago IS NULL OR tipo_pago IS NULL OR metodo_pago IS NULL THEN 'not_null'
                WHEN length(rtrim(tipo_pago, ' ')) > 150 OR length(rtrim(metodo_pago, ' ')) > 150
                    THEN 'length'
                WHEN id_estudiante IS NOT NULL AND NOT EXISTS (
                         FROM estudiantes s WHERE s.id_estudiante = p.id_estudiante)
                  OR id_empleado IS NOT NULL AND NOT EXISTS (
                         FROM empleados e WHERE e.id_empleado = p.id_empleado) THEN 'foreign_key'
                ELSE 'accepted' END AS verdict
    FROM (SELECT *, {AMOUNT} AS amount FROM pagos) p
"""
