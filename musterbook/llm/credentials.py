"""Finding secrets, and the other parts of the credentials that they belong to.

Some patterns are telling enough to be reported on their own. Others, such as a user name, a host
or a random-looking string, are everywhere in harmless text. They are reported only when an
interval join finds a complementary part nearby in the same scope: a secret for an identifier or
an endpoint, and either of those for a secret. Only built-in functions are used.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.llm.corpus import documents
from musterbook.workspace import materialise

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
_BOUNDARY = "boundary"

_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_NAME_START = "(?i)(?<![a-z])"
_UNQUOTED_CHAR = r"""[^\s"',;]"""


class CredentialPattern(NamedTuple):
    """A match is reported on its own if ``strong_if`` is found in it, and is weak otherwise."""

    kind: str
    role: str
    regex: str
    strong_if: str | None = None
    weak_kind: str | None = None


CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        f"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR}+",
        strong_if=f"^[A-Za-z_]+{_ASSIGNMENT_PATTERN}{_VALUE_CHAR}{{6}}",
        weak_kind="short_assign",
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", strong_if=""),
    CredentialPattern("hex", SECRET, "[0-9a-f]{24,}", strong_if=""),
    CredentialPattern(
        "passphrase",
        SECRET,
        f"{_NAME_START}(?:pwd|pass(?:phrase)?|pin){_ASSIGNMENT_PATTERN}{_UNQUOTED_CHAR}{{4,}}",
    ),
    # Twenty or more characters that mix digits and both cases, unless they are part of a URL.
    CredentialPattern(
        "opaque",
        SECRET,
        rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{20}})(?!//)(?<!://\S{{0,300}})"
        f"(?={_TOKEN_CHAR}*[0-9])(?={_TOKEN_CHAR}*[a-z])(?={_TOKEN_CHAR}*[A-Z]){_TOKEN_CHAR}+=?=?",
    ),
    CredentialPattern("url_login", SECRET, r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)"),
    CredentialPattern(
        "account",
        IDENTIFIER,
        f"{_NAME_START}(?:user(?:_?name)?|login|uid|(?:client|account|app|key|user)[_ ]?s?id)"
        f"{_ASSIGNMENT_PATTERN}{_UNQUOTED_CHAR}+",
    ),
    CredentialPattern("url", ENDPOINT, f"{_NAME_START}[a-z]++://{_UNQUOTED_CHAR}+"),
    CredentialPattern(
        "host",
        ENDPOINT,
        f"{_NAME_START}(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}{_UNQUOTED_CHAR}+",
    ),
    # A scope ends at an empty line, a section heading, a document marker or a code fence.
    CredentialPattern(
        _BOUNDARY, _BOUNDARY, r"\n(?=[ \t\r]*+(?:\n|\[[^\]\n]++\]|---|```))"
    ),
)
STRONG_KINDS = tuple(
    each.kind for each in CREDENTIAL_PATTERNS if each.strong_if is not None
)
# Every secret and every strong match has this in it.
_PREFILTER_PATTERN = f"[:=]|{_TOKEN_CHAR}{{20}}"


def _extract_matches(pattern: CredentialPattern, found: Column) -> Column:
    """Each match in order, with its ``length`` and how far it ends after the one before."""

    def describe(match: Column, gap: Column) -> Column:
        strong = (
            F.lit(False)
            if pattern.strong_if is None
            else match.rlike(pattern.strong_if)
        )
        return F.struct(
            F.lit(pattern.kind).alias("pattern"),
            F.when(strong, pattern.kind)
            .otherwise(pattern.weak_kind or pattern.kind)
            .alias("kind"),
            F.lit(pattern.role).alias("role"),
            strong.alias("strong"),
            F.length(match).alias("length"),
            (F.length(gap) + F.length(match)).alias("advance"),
        )

    gaps = F.slice(F.split("text", pattern.regex), 1, F.size(found))
    return F.zip_with(found, F.when(F.size(found) > 0, gaps).otherwise(found), describe)


def _find_credential_parts(docs: DataFrame) -> DataFrame:
    """Every match of every pattern, with its place and the number of its ``scope``."""
    found = {
        each.kind: F.regexp_extract_all("text", F.lit(each.regex), 0)
        for each in CREDENTIAL_PATTERNS
    }
    matches = F.concat(
        *(_extract_matches(each, F.col(each.kind)) for each in CREDENTIAL_PATTERNS)
    )
    so_far = Window.partitionBy("doc_id", "pattern").orderBy("number")
    in_text = Window.partitionBy("doc_id").orderBy("start")
    return (
        docs.filter(F.col("text").rlike(_PREFILTER_PATTERN))
        .withColumns(found)
        .select("doc_id", F.posexplode(matches).alias("number", "match"))
        .select("doc_id", "number", "match.*")
        .repartition("doc_id")
        .withColumn("end", F.sum("advance").over(so_far))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("scope", F.count_if(F.col("role") == _BOUNDARY).over(in_text))
        .filter(F.col("role") != _BOUNDARY)
        .select("doc_id", "scope", "kind", "role", "strong", "start", "end")
    )


def _find_complementary_parts(parts: DataFrame, reach: int) -> DataFrame:
    """For each part with a complementary one within ``reach``: their roles and the nearest start.

    Intervals meet on the cells of a grid that they cover. Matches of one pattern do not overlap,
    so a cell holds a bounded number of them, however many a document has.
    """

    def on_cells(margin: int) -> DataFrame:
        first = F.greatest(F.col("start") - margin, F.lit(0))
        last = F.col("end") + margin
        cells = F.sequence(F.floor(first / (reach + 1)), F.floor(last / (reach + 1)))
        return parts.withColumn("cell", F.explode(cells))

    gap = F.expr("greatest(other.start - part.end, part.start - other.end, 0)")
    complementary = (F.col("part.role") == SECRET) != (F.col("other.role") == SECRET)
    return (
        on_cells(reach)
        .alias("part")
        .join(on_cells(0).hint("merge").alias("other"), ["doc_id", "scope", "cell"])
        .filter(complementary & (gap <= reach))
        .groupBy("doc_id", "part.kind", "part.start")
        .agg(
            F.sort_array(F.collect_set("other.role")).alias("linked_roles"),
            F.min(F.struct(gap, "other.start"))["start"].alias("nearest"),
        )
    )


def find_credentials(docs: DataFrame, reach: int = 200) -> DataFrame:
    """One row per reported part of a credential. The values themselves are not returned.

    The columns are ``doc_id``, ``kind``, ``role``, ``start`` and ``end`` in code points,
    ``strong``, the ``linked_roles`` at most ``reach`` characters away in the same scope, and
    ``credential``: the start of the secret that the part belongs to, or null if there is none.
    Matches of one pattern are leftmost and do not overlap; those of different ones may. Of two
    secrets at the same distance the earlier is taken. Null and empty texts give no row. Odd rows
    are treated as everywhere in this package.
    """
    parts = materialise(_find_credential_parts(documents(docs)))
    secret_start = F.when(F.col("role") == SECRET, F.col("start")).otherwise(
        F.col("nearest")
    )
    return (
        parts.join(
            _find_complementary_parts(parts, reach), ["doc_id", "kind", "start"], "left"
        )
        .filter("strong OR nearest IS NOT NULL")
        .select(
            *("doc_id", "kind", "role", "start", "end", "strong"),
            F.coalesce("linked_roles", F.array()).alias("linked_roles"),
            secret_start.alias("credential"),
        )
    )
