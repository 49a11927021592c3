"""Bar validation and duplicate detection."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from quotemill.functions.sql import all_not_null, date_literal
from quotemill.operators.skew import mark_first
from quotemill.sources.inputs import BAR_COLUMNS, BAR_KEY, BAR_VALUES

# Uppercase ASCII only, since ``upper`` would also rewrite letters such as the German sharp s.
_NORMALISED_SYMBOL = f"translate(trim(stock), '{ascii_lowercase}', '{ascii_uppercase}')"
_DEDUP_ORDER = (
    "fault NULLS FIRST, volume DESC, close DESC, open DESC, high DESC, low DESC"
)


def validate_bars(bars: DataFrame, today: date) -> DataFrame:
    """Normalise each bar's symbol and add its validation result as ``verdict``.

    An invalid bar gets the error code of the first check it fails. Among valid bars with the same
    stock and date, the one with the highest volume is ``KEPT`` and the rest are ``DUPLICATE``.
    """
    error_code = f"""
        CASE
            WHEN NOT {all_not_null(BAR_COLUMNS)} OR stock = '' THEN 'MISSING_VALUE'
            WHEN date > CAST({date_literal(today)} AS TIMESTAMP_NTZ) THEN 'FUTURE_DATE'
            WHEN close <= 0 THEN 'BAD_CLOSE'
            WHEN least(open, close) < low OR greatest(open, close) > high OR volume < 0
                THEN 'BAD_RANGE'
        END"""
    normalised = bars.selectExpr(f"{_NORMALISED_SYMBOL} AS stock", *BAR_VALUES, "date")
    flagged = mark_first(
        normalised.selectExpr("*", f"{error_code} AS fault"), BAR_KEY, _DEDUP_ORDER
    )
    return flagged.selectExpr(
        *BAR_COLUMNS, "coalesce(fault, if(is_first, 'KEPT', 'DUPLICATE')) AS verdict"
    )
