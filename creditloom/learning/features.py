"""Feature engineering, restricted to data known at origination to avoid leakage."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.defaulters import COUNTERS
from creditloom.cleaning.loans import PURPOSES
from creditloom.functions.dates import parse_year
from creditloom.functions.numbers import safe_divide, sanitize_counter
from creditloom.functions.text import digits_to_int, normalize_text

FIRST_HOLDOUT_YEAR = 2020
_CATEGORIES = {"purpose": PURPOSES, "home_ownership": ("own", "rent", "mortgage")}
_MAX_DEVIATION = 3.0


def split_by_issue_year(
    extract: DataFrame, cutoff_year: int
) -> tuple[DataFrame, DataFrame]:
    """Split loans into training (issued before ``cutoff_year``) and holdout sets.

    Loans with a missing or unparseable issue month are excluded from both.
    """
    year = parse_year(F.col("issue_d"))
    return extract.filter(year < cutoff_year), extract.filter(year >= cutoff_year)


def to_feature_vector(cols: Iterable[Column]) -> Column:
    """Assemble numeric columns into a Spark ML ``features`` vector."""
    return array_to_vector(F.array(*cols)).alias("features")


def risk_features() -> Column:
    """Build the risk models' feature vector from an extract row.

    Numeric features are scaled so that 0 is typical and 1 is a substantial deviation. Missing
    values and unseen categories are encoded as 0, and outliers are clipped. No transformation is
    fitted, so a saved model needs no preprocessing state.
    """
    funded = F.col("funded_amnt")
    scaled = [
        (F.col("int_rate").cast("double") - 13) / 5,
        (digits_to_int("term") - 36) / 24,
        (
            F.nullifzero(F.find_in_set(normalize_text("grade"), F.lit("a,b,c,d,e,f,g")))
            - 3
        )
        / 2,
        F.log(5 * safe_divide(funded, F.col("annual_inc"))),
        F.log(7 * safe_divide(funded, F.col("tot_hi_cred_lim"))),
        *(F.log1p(sanitize_counter(name)) for name in COUNTERS),
    ]
    lower_bound = F.lit(-_MAX_DEVIATION)
    upper_bound = F.lit(_MAX_DEVIATION)
    clipped = (
        F.least(F.greatest(F.zeroifnull(col), lower_bound), upper_bound)
        for col in scaled
    )
    one_hot = (
        F.expr(f"double(lower(trim({name})) <=> '{category}')")
        for name, categories in _CATEGORIES.items()
        for category in categories
    )
    return to_feature_vector([*clipped, *one_hot])
