"""Yearly temperature curves per location, used as a baseline for the forest models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.functions.dates import seasonal_terms


def fit_yearly_curves(daily: DataFrame, min_days_of_year: int = 90) -> DataFrame:
    """Fit temperature = intercept + coef_sin * doy_sin + coef_cos * doy_cos by least squares, per location.

    With two predictors there is a closed-form solution in means and covariances, so the fit is a single aggregation.
    Locations with fewer than ``min_days_of_year`` distinct days of the year are excluded.
    """
    sin = "doy_sin"
    cos = "doy_cos"
    temp = "temperature_c"
    ss = F.var_pop(sin)
    cc = F.var_pop(cos)
    sc = F.covar_pop(sin, cos)
    st = F.covar_pop(sin, temp)
    ct = F.covar_pop(cos, temp)
    coef_sin = F.try_divide(st * cc - ct * sc, ss * cc - sc * sc)
    coef_cos = F.try_divide(ct * ss - st * sc, ss * cc - sc * sc)
    residual_variance = F.var_pop(temp) - coef_sin * st - coef_cos * ct
    return (
        daily.filter(F.col(temp).isNotNull())
        .withColumns(seasonal_terms("date"))
        .repartition("location")
        .groupBy("location")
        .agg(
            F.count("*").alias("n_days"),
            (F.avg(temp) - coef_sin * F.avg(sin) - coef_cos * F.avg(cos)).alias(
                "intercept"
            ),
            coef_sin.alias("coef_sin"),
            coef_cos.alias("coef_cos"),
            F.sqrt(F.greatest(residual_variance, F.lit(0.0))).alias("rmse"),
            F.size(F.collect_set(F.dayofyear("date"))).alias("days_of_year"),
        )
        .filter(F.col("days_of_year") >= min_days_of_year)
        .drop("days_of_year")
    )
