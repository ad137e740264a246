"""Naive Bayes classifier that predicts a loan's purpose from its title.

The model is a table with one row per token and no minimum frequency. It is joined to the titles and
never collected to the driver, so vocabulary size is unbounded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.loans import PURPOSES
from creditloom.functions.text import restrict_to
from creditloom.operators.columns import clean_text_columns
from creditloom.operators.groups import value_counts
from creditloom.operators.skew import salted_join
from creditloom.sources.scratch import checkpoint

_SMOOTHING = 0.1
# Sentinel token added to every title, so its model row holds the class priors.
_PRIOR_TOKEN = ""


def get_titled_loans(extract: DataFrame) -> DataFrame:
    """Return cleaned loans that have a title, with ``known_purpose`` set for valid purpose codes."""
    cleaned = clean_text_columns(extract.select("id", "title", "purpose", "issue_d"))
    known_purpose = restrict_to(F.col("purpose"), PURPOSES, None)
    return cleaned.filter(F.isnotnull("title")).withColumn(
        "known_purpose", known_purpose
    )


def _explode_title_words() -> Column:
    tokens = F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.explode(F.array_union(tokens, F.lit([_PRIOR_TOKEN]))).alias("word")


def fit_purpose_model(loans: DataFrame) -> DataFrame:
    """Fit the model, returning one row per ``word`` with a log-likelihood column per purpose.

    Each purpose name is added as a synthetic title so that every class is represented.
    """
    purpose_col = F.explode(F.lit(list(PURPOSES))).alias("name")
    classes = loans.sparkSession.range(1, numPartitions=1).select(purpose_col)
    labeled = (
        loans.select("title", "known_purpose")
        .dropna()
        .union(classes.select("name", "name"))
    )
    tokens = value_counts(labeled, labeled.columns, "loans").select(
        "*", _explode_title_words()
    )
    loan_counts = {
        name: F.when(F.col("known_purpose") == name, F.col("loans"))
        for name in PURPOSES
    }
    counts = checkpoint(
        tokens.groupBy("word").agg(
            *(
                F.zeroifnull(F.sum(loan_counts[name])).alias(name)
                for name in loan_counts
            )
        )
    )
    is_prior = F.col("word") == _PRIOR_TOKEN
    smoothed = {name: F.col(name) + _SMOOTHING for name in PURPOSES}
    totals = F.struct(*(F.sum(count).alias(name) for name, count in smoothed.items()))
    log_likelihoods = (
        F.log(F.when(is_prior, count).otherwise(count / F.col("totals")[name])).alias(
            name
        )
        for name, count in smoothed.items()
    )
    with_totals = counts.withColumn(
        "totals", counts.filter(~is_prior).agg(totals).scalar()
    )
    return with_totals.select("word", *log_likelihoods)


def with_predicted_purpose(loans: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_purpose``. Titles with only unseen tokens get the majority class."""
    keyed = loans.withColumn("_title", F.unhex(F.sha2("title", 256)))
    tokens = checkpoint(
        keyed.select("_title", "title")
        .distinct()
        .select("_title", _explode_title_words())
    )
    scores = (
        F.struct(F.sum(name).alias("sum"), F.lit(name).alias("name"))
        for name in PURPOSES
    )
    predictions = (
        salted_join(tokens, model, ["word"], spread_by=["_title"])
        .groupBy("_title")
        .agg(F.greatest(*scores)["name"].alias("predicted_purpose"))
    )
    joined = salted_join(
        keyed, predictions, ["_title"], "left", spread_by=loans.columns
    )
    return joined.drop("_title")
