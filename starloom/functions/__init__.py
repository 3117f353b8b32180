"""Column expressions shared by every job: text, codes, dates and fingerprints."""

from starloom.functions.codes import (blank_to_null_code, code_equals, code_key, int_code)
from starloom.functions.dates import (calendar_columns, date_key, date_spine, in_month,
                                      in_month_key, in_rolling_years, in_year_band, since)
from starloom.functions.fingerprint import fingerprint
from starloom.functions.text import (blank_to_null, clean_string_columns, clean_text,
                                     concat_names, contains_ignoring_case, normalize_label,
                                     sanitize_text, strip_whitespace)

__all__ = [
    "blank_to_null", "blank_to_null_code", "calendar_columns", "clean_string_columns",
    "clean_text", "code_equals", "code_key", "concat_names",
    "contains_ignoring_case", "date_key", "date_spine", "fingerprint", "in_month",
    "in_month_key", "in_rolling_years", "in_year_band", "int_code", "normalize_label",
    "sanitize_text", "since", "strip_whitespace",
]
