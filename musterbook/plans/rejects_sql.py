"""DuckDB reference queries for the ``rejects`` jobs."""

from musterbook.plans.common_sql import (
    AS_OF,
    CLEANING_EXPRS,
    VALIDATION_EXPRS,
    as_id,
    each,
)
from musterbook.schemas import RAW_COLUMNS

REJECT_REPLAY = f"""
WITH records AS (
        SELECT rejected_at, raw_data, {each("nullif(record ->> '@', '') AS @", RAW_COLUMNS)}
        FROM (SELECT *, try_cast(raw_data AS JSON) AS record FROM reject_log)),
    kept AS (
        SELECT * FROM (SELECT *, {VALIDATION_EXPRS} FROM records) WHERE reason IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY employee_id ORDER BY rejected_at DESC NULLS LAST, raw_data DESC) = 1)
SELECT r.employee_id AS raw_employee_id, {CLEANING_EXPRS} FROM kept r
"""

REJECT_LOG_COMPACTION = """
SELECT raw_employee_id, rejection_reason, raw_data, count(*) AS entries,
       min(rejected_at) AS first_rejected_at, max(rejected_at) AS last_rejected_at,
       count(DISTINCT rejected_at::DATE) AS load_days
FROM reject_log GROUP BY 1, 2, 3
"""

REJECT_TREND = """
SELECT load_day, rejection_reason, count(*) AS entries, count(DISTINCT record) AS record_count,
       count(DISTINCT record) FILTER (WHERE load_day = first_day) AS new_records
FROM (SELECT rejection_reason, rejected_at::DATE AS load_day,
             [raw_employee_id, raw_data] AS record,
             min(rejected_at::DATE) OVER (PARTITION BY raw_employee_id, raw_data) AS first_day
      FROM reject_log WHERE rejected_at IS NOT NULL)
GROUP BY 1, 2
"""

REJECT_BACKLOG = f"""
WITH rejected AS (
    SELECT {as_id("raw_employee_id")}::BIGINT AS employee_id,
           min(rejected_at) AS first_rejected_at, max(rejected_at) AS last_rejected_at,
           first(rejection_reason ORDER BY rejected_at DESC, rejection_reason NULLS LAST)
               AS last_reason
    FROM reject_log WHERE rejected_at IS NOT NULL GROUP BY 1)
SELECT r.*, ({AS_OF} - first_rejected_at::DATE)::INTEGER AS days_open,
       s.employee_id IS NOT NULL AS is_stored
FROM rejected r LEFT JOIN roster_stored s ON r.employee_id = s.employee_id
WHERE r.employee_id IS NOT NULL AND (s.updated_at > last_rejected_at) IS NOT TRUE
"""
