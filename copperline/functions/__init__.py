"""Column builders: native Spark expressions applied to whole tables.

Builders take column names and return a :class:`pyspark.sql.Column` holding
one SQL expression, so each runs inside whole-stage code generation and
costs one call to build.
"""

from copperline.functions.codes import code_validity, parse_code, province_of, well_formed_code
from copperline.functions.dates import day_first_date, day_first_text, is_blank
from copperline.functions.status import lifecycle_status, status_position
from copperline.functions.text import outside_latin1, strip_blanks

__all__ = [
    "code_validity",
    "day_first_date",
    "day_first_text",
    "is_blank",
    "lifecycle_status",
    "outside_latin1",
    "parse_code",
    "province_of",
    "status_position",
    "strip_blanks",
    "well_formed_code",
]
