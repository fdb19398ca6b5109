"""Column expressions shared by the operators; all are Spark built-ins, so they stay in codegen."""

from docpulse.functions.ids import node_id_from_page, strip_version_suffix
from docpulse.functions.jsonx import is_json_object, parse_json_object
from docpulse.functions.time import epoch_millis, utc_month, utc_text

__all__ = [
    "epoch_millis",
    "is_json_object",
    "node_id_from_page",
    "parse_json_object",
    "strip_version_suffix",
    "utc_month",
    "utc_text",
]
