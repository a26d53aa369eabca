"""Generate dirty data for testing loads at scale. The same seed gives the same rows on any cluster."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions import noise
from musterbook.functions.draws import DEFAULT_SEED, RowRandomizer
from musterbook.operators.corruption import blank_out, inject_duplicate_keys
from musterbook.run import DEFAULT_AS_OF
from musterbook.schemas import RAW_COLUMNS
from musterbook.sources.csv_files import write_csv
from musterbook.sources.synthetic import generate_roster
from musterbook.sources.tables import read_export, read_stored
from musterbook.workspace import make_unique_path


def _employee_draws(seed: int) -> RowRandomizer:
    return RowRandomizer(F.col("employee_id"), seed)


def synth_roster(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a synthetic CSV export with the same row count as the real one, and return its rows."""
    roster_df = generate_roster(
        spark, read_export(spark, data_dir).count(), as_of, seed
    )
    write_csv(
        roster_df.select(*RAW_COLUMNS), out_dir or make_unique_path(spark, "synthetic")
    )
    return roster_df


def noise_money(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Format each stored salary as an integer amount, randomly with or without ``$`` and commas."""
    amount = F.floor(F.abs("salary")).cast("bigint")
    variant, salary_text = noise.randomize_money_format(amount, _employee_draws(seed))
    return read_stored(spark, data_dir).select(
        "employee_id",
        amount.alias("amount"),
        variant.alias("text_form"),
        salary_text.alias("salary_text"),
    )


def noise_email(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate an email from each employee's name. A third are malformed or missing."""
    variant, email = noise.generate_noisy_email(
        F.col("first_name"), F.col("last_name"), _employee_draws(seed)
    )
    return read_stored(spark, data_dir).select(
        "employee_id", variant.alias("email_form"), email.alias("noisy_email")
    )


def noise_future_date(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replace 5% of hire dates with a date between one month and two years in the future."""
    is_moved, noisy_date = noise.inject_future_dates(
        F.col("hire_date"), as_of, _employee_draws(seed)
    )
    return read_stored(spark, data_dir).select(
        "employee_id",
        "hire_date",
        is_moved.alias("is_moved"),
        noisy_date.alias("noisy_hire_date"),
    )


def noise_case(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Apply random casing to each employee's first and last name independently."""
    randomizer = _employee_draws(seed)
    noisy_first = noise.randomize_case(F.col("first_name"), randomizer, "first_name")
    noisy_last = noise.randomize_case(F.col("last_name"), randomizer, "last_name")
    return read_stored(spark, data_dir).select(
        "employee_id",
        noisy_first.form.alias("first_form"),
        noisy_first.value.alias("noisy_first_name"),
        noisy_last.form.alias("last_form"),
        noisy_last.value.alias("noisy_last_name"),
    )


def noise_duplicate_key(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return employee ids and emails with a ``noisy_id`` that duplicates an earlier id in 3% of rows."""
    employees_df = read_stored(spark, data_dir).select("employee_id", "email")
    noisy_df = inject_duplicate_keys(
        employees_df, "employee_id", "noisy_id", _employee_draws(seed)
    )
    return noisy_df.select("employee_id", "noisy_id", "email")


def noise_nulls(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each employee's manager, address and postal code, with a few percent set to null."""
    optional_fields_df = read_stored(spark, data_dir).select(
        "employee_id", *noise.NULL_RATES
    )
    return blank_out(optional_fields_df, _employee_draws(seed))
