"""Names, labels and defaults shared by every job.

The engine uses English column names throughout; the Spanish headers of the
published files appear only at the CSV boundary (see ``sources.csv_files``).
"""

from __future__ import annotations

import datetime as _dt

# Lifecycle status labels, in Spanish as reports print them, in lifecycle
# order: closed, guarantee period over, closure scheduled.
CLOSED = "CERRADA"
WARRANTY_ENDED = "FIN GARANTÍA"
SCHEDULED = "FECHA PROGRAMADA"
LIFECYCLE = (CLOSED, WARRANTY_ENDED, SCHEDULED)

# Output column for each status in wide (pivoted) results.
STATUS_COLUMNS = {CLOSED: "closed", WARRANTY_ENDED: "warranty_ended", SCHEDULED: "scheduled"}

# Default "today" for status classification, so results are reproducible.
DEFAULT_AS_OF = _dt.date(2024, 6, 30)

# An exchange code's last five digits number the exchange inside its province;
# the digits above them are the province code.
PROVINCE_DIVISOR = 100000
# Search accepts province prefixes 1 to 53 (53 passes validation, but no
# province carries it, so it is never found).
MIN_SEARCH_PREFIX = 1
MAX_SEARCH_PREFIX = 53

# Levels of geographic breakdown.
COMMUNITY = "community"
PROVINCE = "province"
LEVELS = (COMMUNITY, PROVINCE)

# Label of the total row in cross-tables.
ALL = "All"

# Search outcomes and code validity labels.
FOUND = "FOUND"
NOT_FOUND = "NOT_FOUND"
INVALID_CODE = "INVALID_CODE"
INVALID_FORMAT = "INVALID_FORMAT"
VALID = "VALID"

# Rejection reasons of register lines, in the order the checks run.
BAD_CODE = "BAD_CODE"
BAD_WARRANTY_END = "BAD_WARRANTY_END"
BAD_CLOSURE_DATE = "BAD_CLOSURE_DATE"

# Typed register columns, in output order.
REGISTER_COLUMNS = (
    "line_id", "file_id", "line_no", "miga_code", "exchange_name", "municipality",
    "province", "warranty_end", "closure_date", "remarks",
)
ENRICHED_COLUMNS = REGISTER_COLUMNS + ("province_code", "community", "status")

# Headers of the published register file (Latin-1, semicolon separated).
REGISTER_CSV_HEADERS = {
    "miga_code": "Código MIGA",
    "exchange_name": "CENTRAL",
    "municipality": "MUNICIPIO",
    "province": "PROVINCIA",
    "warranty_end": "Fin garantía",
    "closure_date": "Cierre definitivo",
    "remarks": "Observaciones",
}
# Headers of the province dimension file (UTF-8 with byte-order mark).
PROVINCE_CSV_HEADERS = {
    "province_code": "CODIGOPROV",
    "province": "PROVINCIA",
    "community": "CAUTONOMA",
}
# Column order and headers of the exchange listing export.
LISTING_COLUMNS = ("exchange_name", "municipality", "province", "miga_code", "warranty_end", "closure_date")
LISTING_CSV_HEADERS = {
    "exchange_name": "CENTRAL",
    "municipality": "MUNICIPIO",
    "province": "PROVINCIA",
    "miga_code": "Código MIGA",
    "warranty_end": "Fin garantía",
    "closure_date": "Cierre definitivo",
}

# Link discovery defaults: register links sit in ``div`` boxes of class
# ``well`` and their file name carries the word ``cierre``.
LINK_CONTAINER_TAG = "div"
LINK_CONTAINER_CLASS = "well"
LINK_KEYWORD = "cierre"
SITE_ORIGIN = "https://regulador-telecom.example"
