"""DuckDB reference queries for the ``identities`` jobs."""

from musterbook.plans.common_sql import WITH_EXPORT, each, normalize_text
from musterbook.schemas import DETAIL_COLUMNS

DUPLICATE_CONFLICTS = f"""{WITH_EXPORT}
SELECT employee_id, count(*) AS row_count, min(row_seq) AS kept_seq,
       count(DISTINCT [{each("@", DETAIL_COLUMNS)}]) AS version_count,
       concat_ws(',', {each("CASE WHEN count(DISTINCT [@]) > 1 THEN '@' END", DETAIL_COLUMNS)})
           AS differing_columns
FROM records GROUP BY employee_id HAVING count(*) > 1
"""

GOLDEN_RECORD = f"""
SELECT employee_id,
       {each("arg_max(@, row_seq) FILTER (WHERE trim(@, ' ') != '') AS @", DETAIL_COLUMNS)},
       count(*) AS source_rows
FROM roster_raw WHERE trim(employee_id, ' ') != '' GROUP BY employee_id
"""

# DuckDB computes edit distance on bytes, so first map each character in a pair to a single byte.
SIMILAR_PEOPLE = f"""{WITH_EXPORT},
    pairs AS (
        SELECT a.row_seq AS left_seq, b.row_seq AS right_seq,
               regexp_extract_all(lower(a.full_name), '(?s).') AS one,
               regexp_extract_all(lower(b.full_name), '(?s).') AS other,
               list_sort(list_distinct(one || other)) AS letters
        FROM clean a JOIN clean b USING (birth_date, zip_code) WHERE a.row_seq < b.row_seq)
SELECT left_seq, right_seq, levenshtein(
    array_to_string(list_transform(one, lambda c: chr(list_position(letters, c))), ''),
    array_to_string(list_transform(other, lambda c: chr(list_position(letters, c))), '')
    )::INTEGER AS name_distance
FROM pairs WHERE name_distance <= 2
"""

_MATCH_COLUMNS = ("employee_id", "first_name", "last_name", "email", "birth_date")

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE
    people AS (SELECT row_seq, {each(normalize_text("@") + " AS @", _MATCH_COLUMNS)} FROM roster_raw),
    links AS (
        SELECT a.row_seq AS here, b.row_seq AS there
        FROM people a JOIN people b USING (employee_id, last_name)
        UNION SELECT a.row_seq, b.row_seq FROM people a JOIN people b USING (email, birth_date)
        UNION SELECT a.row_seq, b.row_seq
        FROM people a JOIN people b USING (first_name, last_name, birth_date)),
    reach AS (
        SELECT row_seq, row_seq AS reached FROM people
        UNION SELECT row_seq, there FROM reach JOIN links ON reached = here)
SELECT row_seq, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY row_seq
"""

RECONCILE_LAYOUTS = f"""{WITH_EXPORT},
    main AS (
        SELECT email, count(*) AS main_rows, min(employee_id) AS main_id FROM clean GROUP BY 1),
    brief AS (
        SELECT {normalize_text("email")} AS email, count(*) AS brief_rows, min(employee_id) AS brief_id
        FROM roster_brief GROUP BY 1)
SELECT email, coalesce(main_rows, 0) AS main_rows, coalesce(brief_rows, 0) AS brief_rows,
       main_id, brief_id,
       CASE WHEN brief.brief_rows IS NULL THEN 'main'
            WHEN main.main_rows IS NULL THEN 'brief' ELSE 'both' END AS found_in
FROM main FULL JOIN brief USING (email) WHERE email IS NOT NULL
"""
