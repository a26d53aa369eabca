"""Shared DuckDB SQL fragments that implement the load rules for the reference queries.

The queries favour simplicity over scalability and share no logic with the Spark code. They assume
the default as-of date and run timestamp, and that each table is registered as a view of the same name.
"""

from musterbook.run import DEFAULT_AS_OF, DEFAULT_RUN_AT
from musterbook.schemas import CLEAN_COLUMNS, RAW_COLUMNS

AS_OF = f"DATE '{DEFAULT_AS_OF}'"
RUN_AT = f"TIMESTAMP '{DEFAULT_RUN_AT}'"
RAW_LIST = ", ".join(RAW_COLUMNS)
CLEAN_LIST = ", ".join(CLEAN_COLUMNS)


def each(template: str, columns: tuple[str, ...], separator: str = ", ") -> str:
    """Render ``template`` for each column, replacing ``@`` with its name, and join the results."""
    return separator.join(template.replace("@", name) for name in columns)


def as_id(expr: str) -> str:
    digits = rf"regexp_extract({expr}, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1)"
    return f"try_cast({digits} AS INTEGER)"


def as_money(expr: str) -> str:
    digits = f"regexp_replace({expr}, '[^0-9.]', '', 'g')"
    truncated = rf"regexp_replace({digits}, '^([0-9]*\.[0-9]{{3}})[0-9]+$', '\1')"
    return (
        f"try_cast(round(try_cast({truncated} AS DECIMAL(38, 3)), 2) AS DECIMAL(10, 2))"
    )


def as_date(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'
        THEN try_cast({expr} AS DATE) END"""


def proper(expr: str) -> str:
    """Return SQL that trims and title-cases ``expr``.

    DuckDB has only upper case, which differs from title case for digraphs, ß and Georgian.
    """
    initial = r"""CASE WHEN regexp_matches(w[1], '[ßǆǉǌǳ\x{10D0}-\x{10FF}]')
        THEN translate(w[1], 'ǆǉǌǳ', 'ǅǈǋǲ') ELSE upper(w[1]) END"""
    words = f"string_split({_trim_lower(expr)}, ' ')"
    return (
        f"array_to_string(list_transform({words}, lambda w: {initial} || w[2:]), ' ')"
    )


def _trim_lower(expr: str) -> str:
    return f"lower(replace(trim({expr}, ' '), 'İ', 'i\N{COMBINING DOT ABOVE}'))"


def normalize_text(expr: str) -> str:
    return f"nullif({_trim_lower(expr)}, '')"


def band(amount: str, junior_threshold: int = 50000) -> str:
    return f"""CASE WHEN {amount} < {junior_threshold} THEN 'Junior'
        WHEN {amount} <= 80000 THEN 'Mid' ELSE 'Senior' END"""


def years_since(date_expr: str) -> str:
    return f"(({AS_OF} - {date_expr}) / 365.25::DOUBLE)"


def mean(column: str, precision: int = 10, scale: int = 2) -> str:
    scaled_sum = f"(sum({column}) * {10**scale})::HUGEINT"
    count = f"nullif(count({column}), 0)"
    rounded = (
        f"sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {count}) // (2 * {count}))"
    )
    return (
        f"(({rounded})::DECIMAL(18, 0) * {10**-scale})::DECIMAL({precision}, {scale})"
    )


FAILURE_COUNTS = """
    count(*) FILTER (WHERE reason = 'Missing required field') AS missing_required,
    count(*) FILTER (WHERE reason = 'Invalid email') AS invalid_email,
    count(*) FILTER (WHERE reason = 'Future hire_date') AS future_hire"""

VALIDATION_EXPRS = rf"""
    regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}') AS _email_valid,
    {as_date("hire_date")} > {AS_OF} AS _hire_future,
    (employee_id || first_name || last_name || email || hire_date) IS NULL AS _missing_required,
    CASE WHEN _missing_required THEN 'Missing required field'
         WHEN NOT _email_valid THEN 'Invalid email'
         WHEN _hire_future THEN 'Future hire_date' END AS _reject_reason,
    _reject_reason AS reason"""

_RECORD_JSON_FIELDS = (
    *RAW_COLUMNS,
    "_email_valid",
    "_hire_future",
    "_missing_required",
    "_reject_reason",
)
RECORD_JSON = (
    "'{' || concat_ws(',', "
    + each("'\"@\":' || to_json(@)", _RECORD_JSON_FIELDS)
    + ") || '}'"
)

# Expressions that derive the 20 clean columns from the raw record aliased as ``r``.
CLEANING_EXPRS = f"""
    {as_id("r.employee_id")} AS employee_id,
    {proper("r.first_name")} AS first_name,
    {proper("r.last_name")} AS last_name,
    concat_ws(' ', {proper("r.first_name")}, {proper("r.last_name")}) AS full_name,
    lower(trim(r.email, ' ')) AS email,
    regexp_extract(lower(trim(r.email, ' ')), '(?s)@(.*)', 1) AS email_domain,
    {as_date("r.hire_date")} AS hire_date,
    r.job_title, r.department,
    {as_money("r.salary")} AS salary,
    {band(as_money("r.salary"))} AS salary_band,
    {as_id("r.manager_id")} AS manager_id,
    r.address, r.city, r.state, r.zip_code,
    {as_date("r.birth_date")} AS birth_date,
    floor({years_since(as_date("r.birth_date"))})::INTEGER AS age,
    try_cast(round({years_since(as_date("r.hire_date"))}, 1) AS DECIMAL(3, 1)) AS tenure_years,
    {proper("r.status")} AS status"""


def build_load_ctes(origin_columns: str) -> str:
    """Build the ``judged``, ``screened`` and ``clean`` CTEs to validate, deduplicate and clean ``records``."""
    return f"""
    judged AS (SELECT *, {VALIDATION_EXPRS} FROM records),
    screened AS (
        SELECT * FROM judged
        QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY {origin_columns}) = 1),
    clean AS (SELECT {origin_columns}, {CLEANING_EXPRS} FROM screened r WHERE reason IS NULL)"""


WITH_EXPORT = f"""
WITH RECURSIVE
    records AS (
        SELECT row_seq, exported_at, {each("nullif(@, '') AS @", RAW_COLUMNS)} FROM roster_raw),
    {build_load_ctes("row_seq")}"""

WITH_BANDED = (
    f"WITH banded AS (SELECT *, {band('salary')} AS salary_band FROM roster_stored)"
)

WITH_FEED = f"""
WITH messages AS (
        SELECT DISTINCT * REPLACE ({as_money("salary")} AS salary, {proper("status")} AS status)
        FROM roster_changes),
    latest AS (
        SELECT * FROM messages QUALIFY row_number() OVER (
            PARTITION BY employee_id ORDER BY changed_at DESC, change_id DESC) = 1)"""

# The ``lines`` CTE holds the parsed fields of every record in every file; record 0 is the header.
_WITH_PARSED_RECORDS = rf"""
WITH texts AS (
        SELECT file_id, list_filter(
            list_transform(
                regexp_extract_all(
                    regexp_replace(csv_text, '^\x{{FEFF}}', ''), '(?:"[^"]*"|[^"\n])+\n?'),
                lambda line: regexp_replace(line, '\r?\n$', '')),
            lambda line: line != '') AS all_lines
        FROM roster_files),
    lines AS (
        SELECT file_id, record_no, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
        FROM (SELECT file_id, unnest(all_lines) AS line,
                     generate_subscripts(all_lines, 1) - 1 AS record_no FROM texts)),
    headers AS (
        SELECT file_id, coalesce(fields, []) AS header,
               list_sort(list_filter(header, lambda name: name IN {RAW_COLUMNS})) AS known,
               known = {sorted(RAW_COLUMNS)} AS is_readable
        FROM roster_files LEFT JOIN (FROM lines WHERE record_no = 0) USING (file_id)),
    bound AS (
        SELECT file_id, record_no, known, is_readable,
               {each("nullif(fields[list_position(header, '@')], '') AS @", RAW_COLUMNS)}
        FROM lines JOIN headers USING (file_id) WHERE record_no > 0)"""

WITH_FILES = f"""{_WITH_PARSED_RECORDS},
    records AS (SELECT file_id, record_no, {RAW_LIST} FROM bound WHERE is_readable),
    {build_load_ctes("file_id, record_no")}"""

# Like ``WITH_FILES``, but a file may omit the status column, which then defaults to 'Active'.
WITH_DEFAULTED_FILES = f"""{_WITH_PARSED_RECORDS},
    records AS (
        SELECT * REPLACE (if(is_readable, status, 'Active') AS status)
        FROM bound WHERE is_readable OR known = {sorted(set(RAW_COLUMNS) - {"status"})}),
    {build_load_ctes("file_id, record_no")}"""

DEPARTMENT_AGGREGATES = f"""
    department, count(*) AS headcount, {mean("salary")} AS avg_salary, min(salary) AS min_salary,
    max(salary) AS max_salary"""
