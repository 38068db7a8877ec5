"""Source positions packed into one number.

Aggregating ``min`` over a struct forces Spark onto a sort-based aggregate
over the grouping keys, because a struct buffer is not fixed-width.  A
(file_id, line_no) pair packed into one decimal keeps the same order and lets
the aggregate stay hash-based.  Every non-negative pair of longs fits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_RANGE = "9223372036854775808"  # 2**63, one more than the greatest long


def pack_position(file_id: Column | str = "file_id", line_no: Column | str = "line_no") -> Column:
    f = F.col(file_id) if isinstance(file_id, str) else file_id
    n = F.col(line_no) if isinstance(line_no, str) else line_no
    line_range = F.lit(LINE_RANGE).cast("decimal(19,0)")
    return (f.cast("decimal(19,0)") * line_range + n.cast("decimal(19,0)")).cast("decimal(38,0)")


def unpack_file_id(packed: Column | str) -> Column:
    p = F.col(packed) if isinstance(packed, str) else packed
    line_range = F.lit(LINE_RANGE).cast("decimal(38,0)")
    return F.call_function("div", p, line_range).cast("long")


def unpack_line_no(packed: Column | str) -> Column:
    p = F.col(packed) if isinstance(packed, str) else packed
    return (p % F.lit(LINE_RANGE).cast("decimal(38,0)")).cast("long")
