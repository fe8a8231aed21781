"""Content cleaning, timestamp parsing and in-job checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that the delivery tools treat as a missing value; such content
# becomes the empty text. Compared exactly: case-sensitive and untrimmed.
MISSING_VALUE_WORDS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COMPACT_DATE = r"^([0-9]{4})([0-9]{2})([0-9]{2})\z"


def clean_content(content: Column) -> Column:
    """Null or a missing-value word becomes ''; other text is kept as is."""
    return F.when(content.isNull() | content.isin(*MISSING_VALUE_WORDS), F.lit("")).otherwise(content)


def parse_time(text: Column, compact_dates: bool = False) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD' (midnight) to timestamp_ntz.

    With ``compact_dates`` 'YYYYMMDD' is accepted too. The shape is checked
    first, then the cast rejects impossible values such as 2015-02-30, so
    anything else yields null.
    """
    parsed = F.when(
        text.rlike(_DATE_TIME) | text.rlike(_DATE), text.try_cast("timestamp_ntz")
    )
    if compact_dates:
        expanded = F.regexp_replace(text, _COMPACT_DATE, "$1-$2-$3")
        parsed = parsed.when(text.rlike(_COMPACT_DATE), expanded.try_cast("timestamp_ntz"))
    return parsed


def fail_when(condition: Column, message: str, value: Column) -> Column:
    """``value``, but the task fails with ``message`` where ``condition`` holds.

    The check runs inside the executors while the column is computed, so a
    bad row stops the job without a separate pass over the data.
    """
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(value)
