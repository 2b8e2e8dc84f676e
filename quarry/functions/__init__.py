"""Column-level functions, all built from Spark SQL expressions (no Python UDFs)."""

from quarry.functions.scalar import (
    col_of,
    parse_money,
    parse_date,
    parse_timestamp,
    format_date,
    year_text,
    month_text,
    quarter_of,
    weekday_name,
    days_between,
    substring_number,
    regex_capture,
    email_domain,
    record,
    record_field,
    record_list,
    record_list_field,
    record_list_mean,
    list_mean,
    slug_path,
    floor_to,
    safe_ratio,
    weighted_index,
    case_label,
    cut,
    recode,
)

__all__ = [
    "col_of",
    "parse_money",
    "parse_date",
    "parse_timestamp",
    "format_date",
    "year_text",
    "month_text",
    "quarter_of",
    "weekday_name",
    "days_between",
    "substring_number",
    "regex_capture",
    "email_domain",
    "record",
    "record_field",
    "record_list",
    "record_list_field",
    "record_list_mean",
    "list_mean",
    "slug_path",
    "floor_to",
    "safe_ratio",
    "weighted_index",
    "case_label",
    "cut",
    "recode",
]
