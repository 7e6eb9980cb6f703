"""``Column -> Column`` helpers, all evaluated inside the JVM."""

from coopaudit.functions.codes import (
    LOAN_TYPE_LABELS,
    age_band,
    arrears_bucket,
    city_part,
    contact_class,
    decode,
    department_code,
    gender_code,
    id_type_code,
    loan_type_label,
)
from coopaudit.functions.dates import (
    age_in_years,
    as_date,
    elapsed_months,
    month_start,
    previous_month_end,
    recorded_day,
)
from coopaudit.functions.ids import id_outcome, id_sort_key, normalize_id
from coopaudit.functions.text import non_empty_items, render_message, split_items

__all__ = [
    "LOAN_TYPE_LABELS", "age_band", "arrears_bucket", "city_part", "contact_class", "decode",
    "department_code", "gender_code", "id_type_code", "loan_type_label", "age_in_years", "as_date",
    "elapsed_months", "month_start", "previous_month_end", "recorded_day", "id_outcome",
    "id_sort_key", "normalize_id", "non_empty_items", "render_message", "split_items",
]
