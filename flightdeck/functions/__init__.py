"""Column expressions shared by the reports.

Everything here returns a ``pyspark.sql.Column`` built from Spark's native
functions, so it runs inside whole-stage code generation on the executors.
"""

from flightdeck.functions.clock import (
    clock_hour,
    clock_seconds,
    clock_valid,
    delay_minutes,
    delay_or_sentinel,
)
from flightdeck.functions.labels import (
    canonical_manufacturer,
    cessna_family_label,
    family_label,
    render_list,
    type_label,
)
from flightdeck.functions.validity import (
    bigint_text,
    four_digit_year,
    integer_text,
    iso_date,
    small_int_text,
)

__all__ = [
    "bigint_text",
    "canonical_manufacturer",
    "cessna_family_label",
    "clock_hour",
    "clock_seconds",
    "clock_valid",
    "delay_minutes",
    "delay_or_sentinel",
    "family_label",
    "four_digit_year",
    "integer_text",
    "iso_date",
    "render_list",
    "small_int_text",
    "type_label",
]
