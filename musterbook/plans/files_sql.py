"""DuckDB reference queries for the expected results of the ``files`` jobs."""

from musterbook.plans.common_sql import (
    CLEAN_LIST,
    RAW_LIST,
    RUN_AT,
    WITH_BANDED,
    WITH_DEFAULTED_FILES,
    WITH_EXPORT,
    WITH_FILES,
    each,
)
from musterbook.schemas import RAW_COLUMNS

READ_CSV_FILES = f"{WITH_FILES} SELECT * FROM records"

FILE_HEADER_AUDIT = f"""{WITH_FILES}
SELECT file_id,
    coalesce(array_to_string(list_filter({list(RAW_COLUMNS)},
        lambda name: NOT list_contains(header, name)), ','), '') AS missing_columns,
    coalesce(array_to_string(list_filter(header,
        lambda name: name NOT IN {RAW_COLUMNS}), ','), '') AS extra_columns,
    (SELECT count(*) FROM lines l WHERE l.file_id = f.file_id AND record_no > 0) AS record_count,
    (SELECT count(*) FROM lines l
     WHERE l.file_id = f.file_id AND len(fields) != len(header)) AS ragged_records,
    (SELECT min(o.file_id) FROM roster_files o
     WHERE o.csv_text = f.csv_text AND o.file_id < f.file_id) AS copy_of
FROM roster_files f JOIN headers USING (file_id)
"""

INSERT_WITH_DEFAULTS = f"""{WITH_DEFAULTED_FILES}
SELECT file_id, record_no, employee_id, status, {RUN_AT} AS created_at, {RUN_AT} AS updated_at
FROM records
"""

EXPORT_CSV = f"{WITH_EXPORT} SELECT row_seq, {RAW_LIST} FROM records"

EXPORT_CLEAN_CSV = f"""{WITH_EXPORT}
SELECT * REPLACE ({each("nullif(@, '') AS @", ("first_name", "last_name", "status"))})
FROM (SELECT {CLEAN_LIST} FROM clean)
"""

LOOKUP_LAYOUT = f"""{WITH_BANDED},
    shown AS (SELECT employee_id, department, status, salary_band, hire_date FROM banded)
SELECT 'department' AS lookup_name, * FROM shown WHERE department = 'Treasury'
UNION ALL SELECT 'status', * FROM shown WHERE status = 'Inactive'
UNION ALL SELECT 'salary_band', * FROM shown WHERE salary_band = 'Junior'
UNION ALL SELECT 'hire_date', * FROM shown WHERE hire_date BETWEEN '2024-01-01' AND '2024-03-31'
"""
