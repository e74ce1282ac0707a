"""JSON parsing that accepts exactly one well-formed object."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_SENTINEL = secrets.token_hex(8)
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def parse_object(text: Column, fields: str) -> Column:
    """Parse ``text`` into a struct; return null unless it is one JSON object matching ``fields``.

    ``from_json`` ignores trailing content after the first object and returns a struct of nulls for
    both malformed input and ``{}``. To detect invalid input, the text is parsed as the first
    element of an array, followed by a random sentinel that the input cannot forge. Finding the
    sentinel in the second element confirms that there is no trailing content.
    """
    parsed_envelope = F.from_json(
        F.concat(F.lit('{"items":['), text, F.lit(f',{{"seal":"{_SENTINEL}"}}]}}')),
        f"items array<struct<{fields}, seal string>>, unparsed string",
        _JSON_OPTIONS,
    )

    def extract_object(envelope: Column) -> Column:
        items = envelope["items"]
        is_valid = envelope["unparsed"].isNull() & (
            F.get(items, 1)["seal"] == _SENTINEL
        )
        return F.when(is_valid, items[0].dropFields("seal"))

    return F.transform(F.array(parsed_envelope), extract_object)[0]
