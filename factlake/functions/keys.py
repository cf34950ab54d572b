"""Key expressions for issuers, facts and mart rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The natural key shared by all versions of a fact, in the order it is hashed into the fact ID.
FACT_KEY_COLUMNS = (
    "cik",
    "taxonomy",
    "raw_tag",
    "unit",
    "accn",
    "start_date",
    "end_date",
    "fp",
    "frame",
)

# Digit strings that always fit in a 64-bit integer.
DIGITS_PATTERN = r"\A[0-9]{1,18}\z"

# The natural key as a delimited string. Nulls and a CIK of 0 are treated as empty strings.
_FACT_KEY_SQL = "concat_ws('|', {})".format(
    ", ".join(
        f"coalesce(string({part}), '')"
        for part in ("nullif(cik, 0)", *FACT_KEY_COLUMNS[1:])
    )
)

# Different keys can produce the same string only if a field contains the delimiter.
IS_AMBIGUOUS_KEY_SQL = " OR ".join(
    f"contains({name}, '|')"
    for name in ("taxonomy", "raw_tag", "unit", "accn", "fp", "frame")
)

FACT_ID_SQL = f"sha1({_FACT_KEY_SQL})"

# A hash shared by the facts of a filing. Rows with the same fact ID always have the same hash.
FILING_HASH_SQL = f"""xxhash64(coalesce(bigint(cik), 0L),
    if({IS_AMBIGUOUS_KEY_SQL}, {_FACT_KEY_SQL}, coalesce(accn, '')))"""

# Buckets an issuer's filings without splitting any filing. The bucket count per issuer is bounded,
# so pre-aggregating by bucket leaves few enough rows to group by issuer.
BUCKETS_PER_ISSUER = 1024
FILING_BUCKET_SQL = f"xxhash64(coalesce(bigint(cik), 0L), pmod({FILING_HASH_SQL}, {BUCKETS_PER_ISSUER}))"

# Equivalent to grouping by fact ID, but avoids a shuffle when rows are partitioned by bucket.
FACT_GROUPING_KEYS = (FILING_BUCKET_SQL, _FACT_KEY_SQL)


def fact_id() -> Column:
    """Return the SHA-1 hash of a fact's natural key."""
    return F.expr(FACT_ID_SQL)


def fact_key_hash_exprs() -> list[str]:
    """Build SQL for two 64-bit hashes that together are a much cheaper equivalent of ``fact_id``.

    Only ambiguous keys are concatenated into a string; the rest are hashed field by field.
    """
    fields = """cik, taxonomy, raw_tag, unit, accn, start_date IS NULL, start_date, end_date,
        coalesce(fp, ''), coalesce(frame, '')"""
    return [
        f"if({IS_AMBIGUOUS_KEY_SQL}, xxhash64({salt}, {_FACT_KEY_SQL}), xxhash64({salt}, {fields}))"
        for salt in (1, 2)
    ]


def surrogate_key_sql(*columns: str) -> str:
    """Build the SQL expression for ``surrogate_key``."""
    string_casts = ", ".join(f"cast({name} AS string)" for name in columns)
    return f"md5(concat_ws('-', {string_casts}))"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hash of the hyphen-joined non-null columns, stable across builds."""
    return F.expr(surrogate_key_sql(*columns))


def parse_cik(column: str) -> Column:
    """Parse a CIK string, with or without leading zeros, to bigint; null if invalid."""
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{DIGITS_PATTERN}' THEN cast({column} AS bigint) END"
    )


def pad_cik(cik: Column) -> Column:
    """Zero-pad a CIK to at least ten digits. Unlike ``lpad``, this never truncates."""
    return F.when(cik.isNotNull(), F.format_string("%010d", cik))
