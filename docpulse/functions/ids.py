"""Node id expressions: ids from page URLs and version suffixes."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from docpulse.vocabulary import DOCUMENT_PAGE_PREFIX, FOLDER_PAGE_PREFIX

# The whole page must be a document or folder page, then the id, then optionally '&' and anything.
PAGE_ID_PATTERN = (
    "(?s)^(?:" + re.escape(DOCUMENT_PAGE_PREFIX) + "|" + re.escape(FOLDER_PAGE_PREFIX) + ")"
    + "([^&]+)(?:&.*)?$"
)


def node_id_from_page(page: Column) -> Column:
    """The document or folder id named by a page URL, or null when the page names none."""
    return F.nullif(F.regexp_extract(page, PAGE_ID_PATTERN, 1), F.lit(""))


def strip_version_suffix(node_id: Column) -> Column:
    """The id without its last ``;version`` part: ``a;b;1.0`` becomes ``a;b``."""
    return F.regexp_replace(node_id, r"(?s);[^;]*$", "")
