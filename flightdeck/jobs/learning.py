"""Jobs: statistical models of departure delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.jobs.delays import FLIGHT_DELAYS_CTE
from flightdeck.plans import learning
from flightdeck.session import run_folder
from flightdeck.sources.tables import FlightTables


def delay_by_hour_linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: least-squares line of departure delay on scheduled hour."""
    return learning.delay_by_hour_linear_fit(FlightTables(spark, tables_dir).flights)


DELAY_BY_HOUR_LINEAR_FIT_SQL = "WITH " + FLIGHT_DELAYS_CTE + """
, xy AS (
  SELECT carrier_code,
         CAST(regexp_extract(scheduled_departure, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})', 1) AS DOUBLE) AS x,
         CAST(dep_delay AS DOUBLE) AS y
  FROM flight_delays WHERE carrier_code IS NOT NULL AND dep_delay IS NOT NULL)
SELECT carrier_code, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0
            THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) END AS intercept
FROM xy GROUP BY carrier_code
"""


def late_departure_classifier(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model predicting 15-minute-late departures; return held-out predictions.

    Features are carrier, origin, destination, scheduled hour, month,
    weekday and aircraft type.  The fitted model is saved under
    ``<output_dir>/late_departure_model``; the returned rows are the 20%
    of timed departures held out from training, with the true label, the
    predicted probability and the predicted class.
    """
    t = FlightTables(spark, tables_dir)
    features = learning.late_departure_features(t.flights, t.aircraft)
    model, held_out = learning.train_late_departure_classifier(features)
    out = output_dir or run_folder(spark, "late_departure_classifier")
    model.write().save(f"{out}/late_departure_model")
    return held_out
