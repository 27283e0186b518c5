"""Display formats for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_number,
    lit,
    lpad,
    pmod,
    unix_micros,
)

from tillwatch.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_MILLISECOND,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
)
from tillwatch.functions.columns import finite_or_null, floor_div


def format_two_decimals(value: Column | str) -> Column:
    """Format a number as `1,234.50`, rounding half away from zero. Non-finite values become null."""
    # Round first, because format_number uses half-even rounding.
    return format_number(F.round(finite_or_null(value), 2), 2)


def format_currency(amount: Column | str) -> Column:
    """Format an amount as `$1,234.50`, or `$-1,234.50` if negative."""
    return concat(lit("$"), format_two_decimals(amount))


def format_time_of_day(timestamp: Column | str) -> Column:
    """Format a timestamp as UTC time of day, truncated to hundredths of a second: `09:05:07.30`."""
    micros = unix_micros(timestamp)

    def format_part(unit_micros: int, modulus: int) -> Column:
        return lpad(
            pmod(floor_div(micros, unit_micros), lit(modulus)).cast("string"), 2, "0"
        )

    hms = concat_ws(
        ":",
        format_part(MICROS_PER_HOUR, 24),
        format_part(MICROS_PER_MINUTE, 60),
        format_part(MICROS_PER_SECOND, 60),
    )
    return concat(hms, lit("."), format_part(10 * MICROS_PER_MILLISECOND, 100))
