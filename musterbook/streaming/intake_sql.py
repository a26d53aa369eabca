"""DuckDB reference queries for the results of the ``intake`` jobs after all rows have arrived."""

from musterbook.plans.common_sql import FAILURE_COUNTS, WITH_EXPORT, WITH_FILES

STREAM_CLEAN_LOAD = f"{WITH_EXPORT} SELECT * FROM clean"

STREAM_FILE_INTAKE = f"""{WITH_FILES}
SELECT file_id, is_readable, count(record_no) AS record_count,
       count(record_no) - count(reason) AS passed_records, count(reason) AS rejected_records
FROM headers LEFT JOIN judged USING (file_id) GROUP BY 1, 2
"""

STREAM_REJECT_RATES = f"""{WITH_EXPORT}
SELECT date_trunc('hour', exported_at) AS hour_start, count(*) AS raw_rows, {FAILURE_COUNTS},
       count(reason) / count(*) AS reject_rate
FROM judged WHERE exported_at IS NOT NULL GROUP BY 1
"""
