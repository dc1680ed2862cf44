"""Reference DuckDB SQL that tests compare the audits against. Not designed to scale."""

from dialmart.calls.sql import DISTINCT_CALLS, VISITS
from dialmart.sources.schemas import SOURCE_KEYS

HIERARCHY_ORPHAN_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{issue}' AS issue, ivr_id, count(*) AS row_count
    FROM {table} ANTI JOIN {other_table} USING ({join_key}) GROUP BY ivr_id
    """
    for issue, table, other_table, join_key in (
        ("call_without_modules", "ivr_calls", "ivr_modules", "ivr_id"),
        ("module_without_call", "ivr_modules", "ivr_calls", "ivr_id"),
        ("module_without_steps", "ivr_modules", "ivr_steps", "ivr_id, module_sequece"),
        ("step_without_module", "ivr_steps", "ivr_modules", "ivr_id, module_sequece"),
        ("step_without_call", "ivr_steps", "ivr_calls", "ivr_id"),
    )
)

_DUPLICATE_KEYS = " UNION ALL BY NAME ".join(f"""
    SELECT '{table}' AS table_name, {", ".join(key)},
           count(*) AS row_count, count(DISTINCT content) AS versions
    FROM (SELECT * EXCLUDE (exported_at) FROM {table}) content
    WHERE COLUMNS({list(key)}) IS NOT NULL GROUP BY ALL HAVING row_count > 1
    """ for table, key in SOURCE_KEYS.items())

LOGICAL_KEY_AUDIT = f"""
    SELECT table_name, ivr_id, module_sequece, step_sequence, row_count, versions
    FROM ({_DUPLICATE_KEYS})
"""

CALL_HEADER_RECONCILIATION = f"""
    SELECT ivr_id, steps_module, count(module_name) AS visits,
           steps_module IS NOT DISTINCT FROM visits AS count_agrees,
           coalesce(string_agg(module_name, ',' ORDER BY module_sequece, module_name), '')
               = coalesce(module_aggregation, '') AS list_agrees
    FROM ({DISTINCT_CALLS}) LEFT JOIN ({VISITS}) USING (ivr_id)
    GROUP BY ivr_id, steps_module, module_aggregation
    HAVING NOT (count_agrees AND list_agrees)
"""

SEQUENCE_GAPS = """
    WITH numbers AS (
        SELECT 'ivr_modules' AS table_name, ivr_id, NULL AS series, module_sequece AS n
        FROM ivr_modules
        UNION
        SELECT 'ivr_steps', ivr_id, module_sequece, step_sequence
        FROM ivr_steps WHERE module_sequece IS NOT NULL)
    SELECT table_name, ivr_id, series AS module_sequece,
           lag(n, 1, 0) OVER (PARTITION BY table_name, ivr_id, series ORDER BY n) + 1
               AS first_missing,
           n - 1 AS last_missing
    FROM numbers WHERE ivr_id IS NOT NULL AND n >= 1
    QUALIFY first_missing <= last_missing
"""

_EXPORTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, ivr_id, exported_at FROM {table}"
    for table in SOURCE_KEYS
)

LATE_ARRIVAL_PROFILE = f"""
    SELECT *, sum(row_count) OVER (PARTITION BY table_name ORDER BY delay_hours)
              / sum(row_count) OVER (PARTITION BY table_name) AS cumulative_share
    FROM (SELECT table_name,
                 greatest(epoch_us(exported_at) - epoch_us(end_date), 0) // 3600000000
                     AS delay_hours,
                 count(*) AS row_count
          FROM ({_EXPORTS}) JOIN ({DISTINCT_CALLS}) USING (ivr_id)
          WHERE end_date IS NOT NULL GROUP BY ALL)
"""
