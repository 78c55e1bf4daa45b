"""Column -> Column functions for cleaning, parsing and vector arithmetic."""

from ledgerflow.functions.parse import (
    base_name,
    classify_value,
    day_from_path,
    day_from_text,
    fact_file_name,
    fold_dimensions,
    output_name,
    parse_date,
    parse_entity_id,
    parse_locale_number,
    split_dimensions,
)
from ledgerflow.functions.text import (
    HTML_ESCAPES,
    clean_label,
    decode_char_refs,
    drop_whitespace_runs,
    encode_char_refs,
    replace_many,
    safe_length,
    safe_size,
    strip_markup,
    strip_newlines,
    strip_unit_prefix,
)
from ledgerflow.functions.vectors import (
    dense_to_sparse,
    sparse_add_positive,
    vector_abs,
    vector_multiply,
)

__all__ = [
    "HTML_ESCAPES",
    "base_name",
    "classify_value",
    "clean_label",
    "day_from_path",
    "day_from_text",
    "decode_char_refs",
    "dense_to_sparse",
    "drop_whitespace_runs",
    "encode_char_refs",
    "fact_file_name",
    "fold_dimensions",
    "output_name",
    "parse_date",
    "parse_entity_id",
    "parse_locale_number",
    "replace_many",
    "safe_length",
    "safe_size",
    "sparse_add_positive",
    "split_dimensions",
    "strip_markup",
    "strip_newlines",
    "strip_unit_prefix",
    "vector_abs",
    "vector_multiply",
]
