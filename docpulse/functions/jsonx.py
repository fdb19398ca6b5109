"""JSON expressions: a strict check that a text is one object, and the fields of that object."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON as RFC 8259 has it, whatever the session's settings, and nested or long without limit.
STRICT = {
    "mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
    "maxNestingDepth": "2147483647", "maxNumLen": "2147483647", "maxStringLen": "2147483647",
}
# A JSON text whose first non-white-space character is '{' is an object when it parses.
_STARTS_WITH_BRACE = r"^[ \t\n\r]*\{"
# A name that no payload can hold.
_END = f"end-{uuid.uuid4().hex}"


def parse_json_object(text: Column, names: Iterable[str] = (), kind: str = "string") -> Column:
    """The top-level fields ``names`` of ``text`` if it is exactly one JSON object, else null.

    The result is a struct; an absent field is null in it, and of a repeated one the last value counts.
    Numbers, booleans, arrays and objects come as text too, or each field as a VARIANT if that is its ``kind``.

    Arrays, scalars, ``null``, empty and broken text give null, and so does text after a complete object.
    Spark's parser stops at the end of the first value, so the text is parsed in an array with a known
    last element.  Whatever follows the object breaks the array, closes it early or adds an element.
    """
    fields = ", ".join(f"`{name}`: {kind}" for name in [*names, _END])
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":true}}]')), f"array<struct<{fields}>>", STRICT)
    # Null unless the last element is the second one; one function, so that the text is parsed once.
    whole = F.get(F.transform(F.array(both), lambda x: F.when((F.size(x) == 2) & F.get(x, F.lit(1))[_END].isNotNull(), F.get(x, F.lit(0)))), F.lit(0))
    return F.when(text.rlike(_STARTS_WITH_BRACE), whole)


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object."""
    return parse_json_object(text).isNotNull()


def whole_number(text: Column) -> Column:
    """A number written as JSON as a bigint, without its fraction; null for other text."""
    return F.coalesce(text.try_cast("bigint"), text.try_cast("decimal(38,9)").try_cast("bigint"))


def text_list(text: Column) -> Column:
    """A JSON array as an array of strings; null for other text."""
    return F.from_json(text, "array<string>", STRICT)
