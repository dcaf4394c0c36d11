"""Strict JSON parsing that rejects partially valid input."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    from_json,
    lit,
    map_keys,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_json_strict(json_col: str, schema: str) -> Column:
    """Parse a JSON column, returning null unless it holds exactly one complete value matching the schema.

    `from_json` is permissive: it returns partial results for a malformed object, ignores trailing content
    after the first value and accepts a single object as an array. Wrapping the input in an envelope turns
    all three into errors. The input is placed between two random sentinel keys, which also catches input
    that closes the envelope early and opens another.
    """
    start_key = uuid.uuid4().hex
    end_key = uuid.uuid4().hex
    envelope = from_json(
        concat(
            lit(f'{{"found":{{"{start_key}":'), json_col, lit(f',"{end_key}":null}}}}')
        ),
        f"found map<string, {schema}>, error string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        has_expected_keys = (
            array_join(map_keys(parsed["found"]), " ") == f"{start_key} {end_key}"
        )
        return when(
            parsed["error"].isNull() & has_expected_keys, parsed["found"][start_key]
        )

    # Bind the envelope to a lambda variable so the JSON is parsed once, however often it is referenced.
    return transform(array(envelope), unwrap)[0]
