"""Reference DuckDB queries that tests compare with the exact reports. Not designed to scale."""

from dialmart.calls.sql import (
    LINKED_STEPS,
    DAY_ID,
    DISTINCT_CALLS,
    KNOWN,
    ROUTING_GROUP,
    TRACEABLE_CALLS,
    VISITS,
    count_others_in_window,
)
from dialmart.plans.sql import IVR_SUMMARY

START_HOUR = "date_trunc('hour', start_date AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'"

CALLS_WITH_OUTAGE = f"""
    SELECT *, (ivr_id IN (SELECT ivr_id FROM ivr_modules WHERE module_name = 'AVERIA_MASIVA'))
              IS TRUE AS is_outage
    FROM ({DISTINCT_CALLS})
"""

DAILY_CALL_INDICATORS = f"""
    SELECT {DAY_ID} AS day_id, vdn_aggregation, count(*) AS calls,
           count(*) FILTER (masiva_lg = 1) AS masiva_calls,
           count(*) FILTER (info_by_phone_lg = 1) AS by_phone_calls,
           count(*) FILTER (info_by_dni_lg = 1) AS by_dni_calls,
           count(*) FILTER (repeated_phone_24H = 1) AS repeated_calls,
           count(*) FILTER (cause_recall_phone_24H = 1) AS recalled_calls
    FROM ({IVR_SUMMARY}) GROUP BY ALL
"""

CALL_VOLUME_CUBE = f"""
    SELECT grouping(vdn_aggregation, customer_segment, ivr_language, ivr_result)::INTEGER
               AS rolled_up,
           vdn_aggregation, customer_segment, ivr_language, ivr_result, count(*) AS calls,
           count(DISTINCT phone_number) FILTER (phone_number {KNOWN}) AS callers,
           avg(total_duration) FILTER (total_duration BETWEEN 0 AND 86400) AS mean_duration
    FROM (SELECT *, {ROUTING_GROUP} AS vdn_aggregation FROM ({DISTINCT_CALLS}))
    GROUP BY CUBE (vdn_aggregation, customer_segment, ivr_language, ivr_result) HAVING calls > 0
"""

OUTAGE_PERIODS = f"""
    WITH started AS (
        SELECT *, {START_HOUR} AS hour FROM ({CALLS_WITH_OUTAGE}) WHERE start_date IS NOT NULL),
    affected AS (
        SELECT hour, epoch(hour) / 3600 - row_number() OVER (ORDER BY hour) AS run
        FROM started GROUP BY hour
        HAVING count_if(is_outage) >= 2 AND count_if(is_outage) * 4 >= count(*))
    SELECT min(hour) AS period_start, max(hour) + INTERVAL 1 HOUR AS period_end,
           count(*) AS calls, count(*) FILTER (is_outage) AS outage_calls,
           count(DISTINCT phone_number) FILTER (is_outage AND phone_number {KNOWN}) AS callers
    FROM started JOIN affected USING (hour) GROUP BY run
"""

PEAK_CONCURRENT_CALLS = f"""
    WITH spans AS (
        SELECT start_date AT TIME ZONE 'UTC' AS opens, end_date AT TIME ZONE 'UTC' AS closes
        FROM ({DISTINCT_CALLS}) WHERE end_date > start_date),
    moments AS (
        SELECT opens AS moment FROM spans
        UNION SELECT unnest(generate_series(opens::DATE, closes::DATE, INTERVAL 1 DAY)) FROM spans)
    SELECT moment::DATE AS call_day, count(*) AS peak_calls, moment AT TIME ZONE 'UTC' AS peak_at
    FROM moments JOIN spans ON opens <= moment AND moment < closes
    GROUP BY moment
    QUALIFY row_number() OVER (PARTITION BY call_day ORDER BY peak_calls DESC, moment) = 1
"""

MODULE_PERFORMANCE = """
    SELECT * EXCLUDE (sorted), list_avg(sorted) AS mean_seconds,
           sorted[(len(sorted) + 1) // 2] AS median_seconds,
           sorted[(95 * len(sorted) + 99) // 100] AS p95_seconds
    FROM (SELECT module_name, count(*) AS visits, count(DISTINCT ivr_id) AS calls,
                 count(*) FILTER (module_result = 'HANGUP') AS hangups,
                 list_sort(list(module_duration) FILTER (module_duration >= 0)) AS sorted
          FROM (SELECT DISTINCT * EXCLUDE (exported_at) FROM ivr_modules) GROUP BY module_name)
"""

MODULE_TRANSITIONS = f"""
    WITH routes AS (
        SELECT ivr_id, list(module_name ORDER BY module_sequece, module_name) AS route
        FROM ({VISITS}) GROUP BY ivr_id)
    SELECT from_module, to_module, count(*) AS moves, count(DISTINCT ivr_id) AS calls,
           count(*) / sum(count(*)) OVER (PARTITION BY from_module) AS share
    FROM (SELECT ivr_id, unnest([NULL] || route) AS from_module, unnest(route) AS to_module
          FROM routes)
    GROUP BY from_module, to_module
"""

TOP_MODULE_ROUTES = f"""
    WITH routes AS (
        SELECT {ROUTING_GROUP} AS vdn_aggregation,
               string_agg(module_name, '>' ORDER BY module_sequece, module_name) AS route
        FROM ({DISTINCT_CALLS}) JOIN ({VISITS}) USING (ivr_id) GROUP BY ivr_id, vdn_label)
    SELECT vdn_aggregation,
           (row_number() OVER (PARTITION BY vdn_aggregation ORDER BY count(*) DESC, route))::INTEGER
               AS route_rank,
           route, count(*) AS calls,
           count(*) / sum(count(*)) OVER (PARTITION BY vdn_aggregation) AS share
    FROM routes GROUP BY vdn_aggregation, route QUALIFY route_rank <= 20
"""

RECALL_BY_EXIT_MODULE = f"""
    WITH calls AS ({TRACEABLE_CALLS}),
    exits AS (
        SELECT ivr_id, last(module_name ORDER BY module_sequece, module_name) AS exit_module
        FROM ({VISITS}) GROUP BY ivr_id)
    SELECT exit_module, ivr_result, count(*) AS calls,
           count(*) FILTER (later > 0) AS recalled_calls, recalled_calls / count(*) AS recall_rate
    FROM (SELECT *, {count_others_in_window("calls", "phone_number", 0, 1440)} AS later FROM calls c)
    LEFT JOIN exits USING (ivr_id) GROUP BY exit_module, ivr_result
"""

STEP_ERROR_RANKING = f"""
    SELECT module_name,
           (row_number() OVER (
               PARTITION BY module_name
               ORDER BY count(*) DESC, step_name NULLS FIRST, step_description_error NULLS FIRST
           ))::INTEGER AS error_rank,
           step_name, step_description_error, count(*) AS failures, count(DISTINCT ivr_id) AS calls
    FROM (SELECT DISTINCT * EXCLUDE (exported_at) FROM ivr_steps WHERE step_result = 'NOK')
    JOIN ({VISITS}) USING (ivr_id, module_sequece)
    GROUP BY module_name, step_name, step_description_error QUALIFY error_rank <= 5
"""

STEP_RETRY_RUNS = """
    WITH attempts AS (
        SELECT ivr_id, module_sequece, step_sequence, step_name,
               bool_or(step_result = 'OK') AS succeeded,
               row_number() OVER (
                   PARTITION BY ivr_id, module_sequece ORDER BY step_sequence, step_name)
               - row_number() OVER (
                   PARTITION BY ivr_id, module_sequece, step_name ORDER BY step_sequence) AS run
        FROM ivr_steps
        WHERE COLUMNS(['ivr_id', 'module_sequece', 'step_sequence', 'step_name']) IS NOT NULL
        GROUP BY 1, 2, 3, 4)
    SELECT step_name, run_length, count(*) AS runs, count(*) FILTER (ends_well) AS succeeded_runs
    FROM (SELECT step_name, count(*) AS run_length,
                 last(succeeded ORDER BY step_sequence) AS ends_well
          FROM attempts GROUP BY ivr_id, module_sequece, step_name, run)
    GROUP BY ALL
"""

IDENTIFICATION_FUNNEL = f"""
    WITH per_call AS (
        SELECT customer_segment,
               bool_or(ok) FILTER (step_name = 'CUSTOMERINFOBYPHONE.TX') AS phone,
               bool_or(ok) FILTER (step_name = 'CUSTOMERINFOBYDNI.TX') AS dni
        FROM ivr_calls LEFT JOIN (
            SELECT *, step_result IS NOT DISTINCT FROM 'OK' AS ok FROM ({LINKED_STEPS})
        ) USING (ivr_id) GROUP BY ivr_id, customer_segment)
    SELECT customer_segment, count(*) AS calls,
           count(phone) AS phone_tried, count(*) FILTER (phone) AS phone_ok,
           count(dni) FILTER (phone IS NOT TRUE) AS dni_tried,
           count(*) FILTER (phone IS NOT TRUE AND dni) AS dni_ok,
           count(*) FILTER (phone IS NOT TRUE AND dni IS NOT TRUE) AS unidentified
    FROM per_call GROUP BY customer_segment
"""


def sessionized_calls_sql(max_gap_micros: int) -> str:
    """Build SQL that assigns each traceable call a per-phone session number, `chain`."""
    window_spec = "PARTITION BY phone_number ORDER BY start_date, ivr_id"
    return f"""
        SELECT *, count(*) FILTER (gap IS NULL OR gap > {max_gap_micros}) OVER ({window_spec})
                  AS chain
        FROM (SELECT *, epoch_us(start_date) - lag(epoch_us(start_date)) OVER ({window_spec}) AS gap
              FROM ({TRACEABLE_CALLS}))
    """


CALLER_EPISODES = f"""
    SELECT phone_number, chain AS episode_no, count(*) AS calls,
           min(start_date) AS first_start, max(start_date) AS last_start,
           first(ivr_result ORDER BY start_date, ivr_id) AS first_result,
           last(ivr_result ORDER BY start_date, ivr_id) AS last_result
    FROM ({sessionized_calls_sql(86_400_000_000)}) GROUP BY phone_number, chain
"""

ROLLING_CALL_COUNTS = f"""
    WITH calls AS ({DISTINCT_CALLS})
    SELECT ivr_id, {count_others_in_window("calls", "phone_number", -60, 0)} AS calls_1h,
           {count_others_in_window("calls", "phone_number", -24 * 60, 0)} AS calls_24h,
           {count_others_in_window("calls", "phone_number", -168 * 60, 0)} AS calls_168h
    FROM calls c
"""

CALLER_WEEKLY_COHORTS = f"""
    WITH weeks AS (
        SELECT phone_number, date_trunc('week', start_date AT TIME ZONE 'UTC')::DATE AS week,
               min(week) OVER (PARTITION BY phone_number) AS cohort_week
        FROM ({TRACEABLE_CALLS})),
    cohorts AS (SELECT cohort_week, count(DISTINCT phone_number) AS phones FROM weeks GROUP BY ALL)
    SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later,
           count(DISTINCT phone_number) AS callers, count(*) AS calls, callers / phones AS share
    FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week, phones
"""

_DOCUMENT_COLUMNS = "document_type, document_identification"
_HAS_KNOWN_DOCUMENT = f"document_type {KNOWN} AND document_identification {KNOWN}"

IDENTITY_CONFLICTS = f"""
    SELECT ivr_id, count(DISTINCT ({_DOCUMENT_COLUMNS})) FILTER ({_HAS_KNOWN_DOCUMENT}) AS documents,
           count(DISTINCT customer_phone) FILTER (customer_phone {KNOWN}) AS phones,
           count(DISTINCT billing_account_id) FILTER (billing_account_id {KNOWN}) AS accounts
    FROM ({LINKED_STEPS}) GROUP BY ivr_id HAVING greatest(documents, phones, accounts) > 1
"""

IDENTITY_BACKFILL = f"""
    WITH calls AS (
        SELECT * FROM ({TRACEABLE_CALLS}) LEFT JOIN (
            SELECT ivr_id, min(billing_account_id) AS account
            FROM ivr_steps WHERE billing_account_id {KNOWN} GROUP BY ivr_id) USING (ivr_id))
    SELECT c.ivr_id, c.phone_number, s.ivr_id AS source_ivr_id, s.start_date AS source_start_date,
           s.account AS billing_account_id
    FROM calls c LEFT JOIN (SELECT * FROM calls WHERE account IS NOT NULL) s
        ON s.phone_number = c.phone_number AND s.start_date <= c.start_date
    WHERE c.account IS NULL
    QUALIFY row_number() OVER (PARTITION BY c.ivr_id ORDER BY s.start_date DESC, s.ivr_id DESC) = 1
"""

CUSTOMER_REPEAT_FLAGS = f"""
    WITH contacts AS (
        SELECT DISTINCT ivr_id, {_DOCUMENT_COLUMNS}, start_date
        FROM ({LINKED_STEPS}) JOIN ivr_calls USING (ivr_id) WHERE {_HAS_KNOWN_DOCUMENT})
    SELECT ivr_id, {_DOCUMENT_COLUMNS},
           least({count_others_in_window("contacts", _DOCUMENT_COLUMNS, -168 * 60, 0)}, 1) AS called_before,
           least({count_others_in_window("contacts", _DOCUMENT_COLUMNS, 0, 168 * 60)}, 1) AS called_after
    FROM contacts c
"""

ACCOUNT_CONTACT_PROFILE = f"""
    SELECT billing_account_id, count(DISTINCT ivr_id) AS calls,
           count(DISTINCT phone_number) FILTER (phone_number {KNOWN}) AS phones,
           count(DISTINCT ivr_id) FILTER (is_outage) AS outage_calls,
           min(start_date) AS first_start, max(start_date) AS last_start,
           last(ivr_result ORDER BY start_date NULLS FIRST, ivr_id) AS last_result
    FROM ({LINKED_STEPS}) JOIN ({CALLS_WITH_OUTAGE}) USING (ivr_id)
    WHERE billing_account_id {KNOWN} GROUP BY billing_account_id
"""
