"""Generate a dirty raw roster of any size, deterministically from each row number and the seed."""

from __future__ import annotations

import math
import string
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions import noise
from musterbook.functions.dates import DAYS_PER_YEAR, date_literal
from musterbook.functions.draws import DEFAULT_SEED, RowRandomizer
from musterbook.operators.corruption import blank_out
from musterbook.operators.reshape import with_columns_evaluated_once
from musterbook.schemas import RAW_COLUMNS
from musterbook.sources.tables import select_as_strings

# Departments, job titles and status variants for generated employees, sampled uniformly.
DEPARTMENTS = (
    "Assembly",
    "Dispatch",
    "Estates",
    "Payroll",
    "Purchasing",
    "Research",
    "Treasury",
)
JOB_TITLES = (
    "Bookkeeper",
    "Buyer",
    "Caretaker",
    "Chemist",
    "Dispatcher",
    "Draughtsperson",
    "Fitter",
    "Payroll Clerk",
    "Shift Lead",
    "Toolmaker",
)
STATUS_VARIANTS = ("Active", "active", "ACTIVE", "Inactive", "inactive", "Terminated")

# Inclusive bounds for generated numeric values.
FIRST_ID = 1001
MANAGER_ID_RANGE = (1001, 1029)
SALARY_RANGE = (35_000, 150_000)
AGE_RANGE = (20, 60)
MAX_TENURE_YEARS = 20

# Syllables and suffixes for synthetic person and place names.
_SYLLABLES = tuple(
    consonant + vowel for consonant in "bdfghklmnprstv" for vowel in "aeiou"
)
_FIRST_NAME_SUFFIXES = ("n", "ra", "lo", "na", "s", "mi")
_LAST_NAME_SUFFIXES = ("son", "ler", "wick", "dez", "nov", "gard")
_CITY_SUFFIXES = ("ford", "haven", "ton", " Falls", " Cross")
_STREET_SUFFIXES = (" Street", " Road", " Avenue", " Lane, Unit 2")

_MAX_ID_SOURCE_ATTEMPTS = 8


def generate_roster(
    spark: SparkSession, num_rows: int, as_of: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``num_rows`` raw records with a ``row_no`` and all ``functions.noise`` defects."""
    row_no = F.col("row_no")
    rng = RowRandomizer(row_no, seed)

    def random_past_date(salt: str, min_days: int, max_days: int) -> Column:
        return F.date_sub(date_literal(as_of), rng.between(salt, min_days, max_days))

    first_name = F.col("given_name")
    last_name = F.col("family_name")
    hire_date = random_past_date(
        "hired", 0, math.floor(MAX_TENURE_YEARS * DAYS_PER_YEAR)
    )
    min_age_days, max_age_days_exclusive = (
        math.floor(age * DAYS_PER_YEAR) for age in (AGE_RANGE[0], AGE_RANGE[1] + 1)
    )
    street = _generate_name(rng, "street", _STREET_SUFFIXES)
    identity_columns = {
        "employee_id": _get_id_source_row(row_no, seed) + FIRST_ID,
        "given_name": _generate_name(rng, "first name", _FIRST_NAME_SUFFIXES),
        "family_name": _generate_name(rng, "last name", _LAST_NAME_SUFFIXES),
    }
    personal_columns = {
        "first_name": noise.randomize_case(first_name, rng, "first_name").value,
        "last_name": noise.randomize_case(last_name, rng, "last_name").value,
        "email": noise.generate_noisy_email(first_name, last_name, rng).value,
        "birth_date": random_past_date(
            "born", min_age_days, max_age_days_exclusive - 1
        ),
    }
    job_columns = {
        "hire_date": noise.inject_future_dates(hire_date, as_of, rng).value,
        "job_title": rng.choice("title", JOB_TITLES),
        "department": rng.choice("department", DEPARTMENTS),
        "salary": noise.randomize_money_format(
            rng.between("salary", *SALARY_RANGE), rng
        ).value,
        "manager_id": rng.between("manager", *MANAGER_ID_RANGE),
        "status": rng.choice("status", STATUS_VARIANTS),
    }
    address_columns = {
        "address": F.concat_ws(
            " ", rng.between("house", 1, 999).cast("string"), street
        ),
        "city": _generate_name(rng, "town", _CITY_SUFFIXES),
        "state": F.concat(
            *(rng.choice(f"state {n}", string.ascii_uppercase) for n in (1, 2))
        ),
        "zip_code": F.lpad(rng.between("zip code", 1, 99_999).cast("string"), 5, "0"),
    }
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / 1_000_000)
    )
    roster_df = spark.range(0, num_rows, numPartitions=num_partitions).toDF("row_no")
    # Add columns in groups: a single projection generates a method too large for the JVM to compile.
    for columns in (identity_columns, personal_columns, job_columns, address_columns):
        roster_df = with_columns_evaluated_once(roster_df, **columns)
    return select_as_strings(blank_out(roster_df, rng), RAW_COLUMNS, "row_no")


def _generate_name(rng: RowRandomizer, salt: str, suffixes: tuple[str, ...]) -> Column:
    return F.concat(
        rng.choice(f"{salt} start", [syllable.title() for syllable in _SYLLABLES]),
        rng.choice(f"{salt} middle", _SYLLABLES),
        rng.choice(f"{salt} end", suffixes),
    )


def _get_id_source_row(row_no: Column, seed: int) -> Column:
    """Return the row number that supplies this row's ID: its own, or an earlier one if duplicated.

    Random values can be recomputed from any row number, so no join is needed to check whether an
    earlier row keeps its own ID. Row 0 always does, and is the fallback if every attempt fails.
    """
    rng = RowRandomizer(row_no, seed)
    candidates = (
        rng.below(f"lender {n}", F.greatest(row_no, F.lit(1)))
        for n in range(_MAX_ID_SOURCE_ATTEMPTS)
    )
    source_rows = (
        F.when(~noise.should_duplicate_id(RowRandomizer(candidate, seed)), candidate)
        for candidate in candidates
    )
    return F.when(
        noise.should_duplicate_id(rng), F.coalesce(*source_rows, F.lit(0))
    ).otherwise(row_no)
