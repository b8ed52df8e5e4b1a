"""Column expressions used across the jobs; all are built-in Spark functions."""

from sellscope.functions.values import (
    BUSINESS_UNITS,
    cast_columns,
    cents,
    int_or_zero,
    lenient_int,
    lenient_money,
    month_index,
    normalize_header,
    normalize_columns,
    normalize_header_col,
    number_fault,
    pad_id,
    strip_ws,
    yes_no,
)
