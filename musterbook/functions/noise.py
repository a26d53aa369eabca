"""Inject realistic export defects into test data. Each function takes a ``RowRandomizer``."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from musterbook.functions.dates import date_literal
from musterbook.functions.draws import RowRandomizer

MONEY_FORMATS = ("plain", "dollar", "comma", "both")
CASE_FORMATS = ("lower", "upper", "proper", "same")
# Sampling weights: 1/3 for each of the two valid formats, 1/9 for each of the three invalid ones.
EMAIL_FORMATS = ("dotted",) * 3 + ("initial",) * 3 + ("no_at", "no_tld", "missing")
# Fictional domains under reserved top-level domains. Two differ only in case.
EMAIL_DOMAINS = (
    "larkfield.example",
    "LARKFIELD.EXAMPLE",
    "post.larkfield.example",
    "oster-vale.example",
    "brindlow.test",
)

# Defect injection rates, and the range of day offsets for future dates.
FUTURE_DATE_RATE = 0.05
FUTURE_DAYS_RANGE = (30, 730)
DUPLICATE_ID_RATE = 0.03
NULL_RATES = {"manager_id": 0.05, "address": 0.03, "zip_code": 0.02}


class NoisyValue(NamedTuple):
    """A corrupted ``value`` and its sampled ``form``, used to verify cleaning logic."""

    form: Column
    value: Column


def randomize_money_format(amount: Column, rng: RowRandomizer) -> NoisyValue:
    """Format a non-negative integer as ``75000``, ``$75000``, ``75,000`` or ``$75,000``."""
    form = F.when(amount.isNotNull(), rng.choice("money form", MONEY_FORMATS))
    plain = amount.cast("string")
    grouped = F.format_number(amount, 0)
    symbol = F.when(form.isin("dollar", "both"), "$").otherwise("")
    return NoisyValue(
        form,
        F.concat(symbol, F.when(form.isin("comma", "both"), grouped).otherwise(plain)),
    )


def generate_noisy_email(
    first_name: Column, last_name: Column, rng: RowRandomizer
) -> NoisyValue:
    """Generate an email from the names: well formed, missing its ``@`` or TLD, or null."""
    first = F.lower(first_name)
    last = F.lower(last_name)
    form = rng.choice("email form", EMAIL_FORMATS)
    at_domain = F.concat(F.lit("@"), rng.choice("email domain", EMAIL_DOMAINS))
    return NoisyValue(
        form,
        F.when(form == "dotted", F.concat(first, F.lit("."), last, at_domain))
        .when(form == "initial", F.concat(F.substring(first, 1, 1), last, at_domain))
        .when(form == "no_at", F.concat(first, last))
        .when(form == "no_tld", F.concat(first, F.lit("@"), last)),
    )


def randomize_case(text: Column, rng: RowRandomizer, salt: str) -> NoisyValue:
    """Randomly lowercase, uppercase or capitalise ``text``, or leave it unchanged."""
    form = rng.choice(f"case of {salt}", CASE_FORMATS)
    initial = F.substring(text, 1, 1)
    # Lowercase before slicing, because a letter's lowercase form can depend on what precedes it.
    rest = F.substr(F.lower(text), F.length(F.lower(initial)) + 1)
    return NoisyValue(
        form,
        F.when(form == "lower", F.lower(text))
        .when(form == "upper", F.upper(text))
        .when(form == "proper", F.concat(F.upper(initial), rest))
        .otherwise(text),
    )


def inject_future_dates(
    original: Column, as_of: date, rng: RowRandomizer, rate: float = FUTURE_DATE_RATE
) -> NoisyValue:
    """Substitute a date after ``as_of`` with probability ``rate``, flagging it in ``form``."""
    is_replaced = rng.chance("future date", rate)
    future_date = F.date_add(
        date_literal(as_of), rng.between("days ahead", *FUTURE_DAYS_RANGE)
    )
    return NoisyValue(is_replaced, F.when(is_replaced, future_date).otherwise(original))


def inject_nulls(value: Column, rng: RowRandomizer, salt: str, rate: float) -> Column:
    return F.when(~rng.chance(f"null {salt}", rate), value)


def should_duplicate_id(rng: RowRandomizer, rate: float = DUPLICATE_ID_RATE) -> Column:
    return rng.chance("reused id", rate)
