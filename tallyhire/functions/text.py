"""Free-text parsing expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A salary token: a maximal run of ASCII digits, optionally followed by a lower-case 'k'.
SALARY_TOKEN = r"[0-9]+k?"


def salary_tokens(text: Column) -> Column:
    """Numeric values of every salary token after deleting commas ('k' multiplies by 1000).

    The rule is literal: '72.5k' gives [72, 5000], '70K' gives [70].
    """
    tokens = F.regexp_extract_all(F.replace(text, F.lit(","), F.lit("")), F.lit(SALARY_TOKEN), 0)
    return F.transform(
        tokens,
        lambda t: F.when(
            t.endswith("k"), F.rtrim(t, F.lit("k")).cast("decimal(38,0)") * 1000
        ).otherwise(t.cast("decimal(38,0)")),
    )


def salary_min(text: Column) -> Column:
    return F.array_min(salary_tokens(text)).cast("decimal(18,2)")


def salary_max(text: Column) -> Column:
    return F.array_max(salary_tokens(text)).cast("decimal(18,2)")
