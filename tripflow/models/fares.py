"""Estimate the fare formula of each rate code from trip totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.metrics import trip_count
from tripflow.operators.trips import has_plausible_bill, filter_plausible_rides

# Below this value of 1 - correlation**2, miles and minutes are collinear up to floating-point error.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_fare_formula(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit total_amount = base_charge + per_mile * miles + per_minute * minutes by least squares per rate code.

    A single aggregation computes the means and covariances for all rate codes, and the normal equations are solved
    in closed form. The coefficients are null when miles and minutes are collinear or either is constant.
    """
    rides = filter_plausible_rides(
        trips.filter(has_plausible_bill() & F.col("rate_code_id").isNotNull())
    )
    x = F.col("trip_distance")
    y = F.col("duration_s") / 60
    amount = F.col("total_amount")
    xx = F.var_pop(x)
    yy = F.var_pop(y)
    xy = F.covar_pop(x, y)
    cov_x_amount = F.covar_pop(x, amount)
    cov_y_amount = F.covar_pop(y, amount)

    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    determinant = F.when(
        both_vary & (xx * yy - xy * xy > _COLLINEARITY_TOLERANCE * xx * yy),
        xx * yy - xy * xy,
    )
    per_mile = (cov_x_amount * yy - cov_y_amount * xy) / determinant
    per_minute = (cov_y_amount * xx - cov_x_amount * xy) / determinant
    mse = F.var_pop(amount) - per_mile * cov_x_amount - per_minute * cov_y_amount
    fits = rides.groupBy("rate_code_id").agg(
        trip_count(),
        (F.avg(amount) - per_mile * F.avg(x) - per_minute * F.avg(y)).alias(
            "base_charge"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        F.sqrt(F.when(mse < 0, 0.0).otherwise(mse)).alias("rmse"),
    )
    return fits.filter(F.col("num_trips") >= min_trips)
