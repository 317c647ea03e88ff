"""Which survey answers a forest relies on when it estimates weekend drinking."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.codes import CLEANED_ANSWERS, CODED_VALUES, all_not_null
from cohortscope.operators.features import PREPARED, prepare_features
from cohortscope.operators.forests import rf_regression_predict
from cohortscope.operators.sampling import scrambled, train_test_split
from cohortscope.plans.merge import merged_survey_from_tables
from cohortscope.session import materialize

KEY = ["student_ref", "wave"]
TARGET = "Walc"
FEATURES = [name for name in CLEANED_ANSWERS if name != TARGET]
CATEGORICAL = [name for name in FEATURES if name in CODED_VALUES]
#: The features in the order of their slots in a prepared vector.
SLOTS = [name for name in FEATURES if name not in CATEGORICAL] + CATEGORICAL


def errors_when_scrambled(model, test: DataFrame, seed: int = 0) -> DataFrame:
    """(slot, n, rmse) of a fitted forest on prepared test rows; slot -1 is the error with nothing scrambled.

    Each row is scored once as it is and once for every slot, with that slot's value taken from another row.
    """
    rows = scrambled(test.select(*KEY, TARGET, vector_to_array(PREPARED).alias("values")), "values", len(SLOTS), KEY,
                     seed)
    variants = F.transform(F.sequence(F.lit(-1), F.lit(len(SLOTS) - 1)), lambda slot: F.struct(
        slot.alias("slot"), F.transform("values", lambda value, i: F.when(i == slot, F.get("scrambled", i))
                                        .otherwise(value)).alias("changed")))
    scored = model.transform(rows.select(TARGET, F.inline(variants))
                             .select(TARGET, "slot", array_to_vector("changed").alias(PREPARED)))
    error = F.col("prediction") - F.col(TARGET)
    return scored.groupBy("slot").agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"))


def weekend_alcohol_drivers(merged_forms: DataFrame, seed: int = 0) -> DataFrame:
    """Rank the survey answers by the forest's held-out error once an answer is scrambled.

    Learned from complete forms; all forms of a student are on one side of the split.  One row per answer:
    ``n`` test forms, ``rmse`` as it is, ``scrambled_rmse``, and ``position`` (1: the forest needs it most).
    """
    complete = materialize(merged_forms.where(all_not_null(CLEANED_ANSWERS)).select(*KEY, *CLEANED_ANSWERS))
    prepared, _ = prepare_features(complete.withColumn("key", F.struct(*KEY)), TARGET, FEATURES, CATEGORICAL, "key")
    train, test = train_test_split(prepared.select("key.*", TARGET, PREPARED), 0.8, 0, "student_ref")
    model, _ = rf_regression_predict(train, test, TARGET)
    errors = {r["slot"]: r for r in errors_when_scrambled(model, test, seed).collect()}  # one row for each answer
    ranked = sorted(((-errors[i]["rmse"], name) for i, name in enumerate(SLOTS) if i in errors))
    return merged_forms.sparkSession.createDataFrame(
        [(name, errors[-1]["n"], errors[-1]["rmse"], -rmse, position) for position, (rmse, name) in enumerate(ranked, 1)],
        "feature string, n long, rmse double, scrambled_rmse double, position int")


def weekend_alcohol_drivers_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The answers that tell most about weekend drinking, over forms and uploads."""
    return weekend_alcohol_drivers(merged_survey_from_tables(spark, base_dir))
