"""Predict insurance charges from the other columns to impute missing amounts and detect outliers."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, replace, trim, when

from landfall.functions.text import fully_matches
from landfall.refine.insurance import VALIDATION_RULES, normalise_column

# Out-of-range values are treated as missing.
VALID_RANGES = {"age": (0, 120), "bmi": (10, 80), "children": (0, 20)}

# Standard overweight and obesity thresholds; the slope of a smoker's charges may change at each.
BMI_LIMITS = (25, 30, 35)

# A small ridge penalty keeps the fit well-defined when features are collinear.
RIDGE_PENALTY = 1.0


def predict_charges(raw_df: DataFrame, is_holdout: Column) -> DataFrame:
    """Return ``predicted_charges`` for holdout rows and rows without valid ``actual_charges``.

    Trains a linear regression on all other rows, with interaction terms between smoking and both
    age and BMI. The normal equation solver fits it in one pass, and the size of the statistics
    collected from each task depends only on the number of features.
    """
    charges = trim("charges")
    label = when(fully_matches(charges, r"[0-9]{1,9}(\.[0-9]+)?"), charges).cast(
        "double"
    )
    features_df = (
        raw_df.select(
            "_source_row_uuid",
            label.alias("actual_charges"),
            is_holdout.alias("held_out"),
            *_clean_inputs(),
        )
        .withColumn(
            "features",
            array_to_vector(expr(f"array({', '.join(_build_feature_expressions())})")),
        )
        .withColumn("is_training", expr("actual_charges is not null and not held_out"))
    )
    training_df = features_df.filter("is_training")
    scoring_df = features_df.filter("not is_training")
    if training_df.isEmpty():
        predictions = scoring_df.withColumn("predicted_charges", lit(0.0))
    else:
        regression = LinearRegression(
            labelCol="actual_charges",
            predictionCol="predicted_charges",
            solver="normal",
            regParam=RIDGE_PENALTY,
        )
        predictions = regression.fit(training_df).transform(scoring_df)
    return predictions.select("_source_row_uuid", "actual_charges", "predicted_charges")


def _clean_inputs() -> list[Column]:
    def parse_number(name: str, min_value: int, max_value: int) -> Column:
        # Validating first is much faster than a failed cast, which throws an exception in the JVM.
        numeric_text = when(
            fully_matches(name, " *[0-9]{1,9}(?:[.,][0-9]+)? *"), col(name)
        )
        value = replace(numeric_text, lit(","), lit(".")).cast("double")
        return when(value.between(min_value, max_value), value).alias(name)

    return [
        *(parse_number(name, *bounds) for name, bounds in VALID_RANGES.items()),
        normalise_column("smoker").try_cast("boolean").cast("double").alias("smoker"),
        normalise_column("sex").alias("sex"),
        normalise_column("region").alias("region"),
    ]


def _build_feature_expressions() -> list[str]:
    """Build the SQL feature expressions. Nulls are imputed as 0, with missing-value indicators to compensate."""
    hinge_terms = [f"greatest(bmi - {threshold}, 0)" for threshold in BMI_LIMITS]
    base_terms = ["age", "bmi", "bmi is null", "bmi >= 30", *hinge_terms]
    region_indicators = [
        f"region = '{region}'" for region in VALIDATION_RULES["region"][0].split("|")
    ]
    missing_indicators = [f"{name} is null" for name in ("age", "children", "smoker")]
    smoker_terms = ["smoker", *(f"smoker * double({term})" for term in base_terms)]
    terms = [*base_terms, *smoker_terms, "age * age", "children", "sex = 'male'"]
    return [
        f"coalesce(double({term}), 0)"
        for term in (*terms, *region_indicators, *missing_indicators)
    ]
