"""Parse JSON responses from the document parser and the speech model.

Strings are returned decoded and untruncated; other values are returned as compact JSON. Duplicate
keys resolve to the last value. Malformed input never raises.
"""

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F

from textmill.functions.columns import ColumnOrName, as_column

ELEMENT_SEPARATOR = "\n\n"

# Spark's JSON parsers ignore anything after the first value. To detect trailing content, wrap each
# response in a two-element array and check that the second element holds this unguessable sentinel.
_END_SENTINEL = token_hex(8)
_ENVELOPE_SCHEMA = """pair array<struct<
    document: struct<elements: array<string>>, predictions: array<string>, end: string>>"""
_JSON_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
_BRACE_AFTER_QUOTE = r'"(\{|\\u007[bB])'


def parse_reply(text: ColumnOrName) -> Column:
    """Parse a response for the functions below; null if it is null, truncated or has trailing text.

    The variant parser needs only one pass but rejects very long strings and duplicate keys.
    Rejected input falls back to a schema-based parser without those limits.
    """
    return F.coalesce(
        _parse_as_variant(as_column(text)), _parse_with_schema(as_column(text))
    )


def extract_elements(response: ColumnOrName) -> Column:
    """Return each element's ``type`` and ``content`` as strings; null if the array is missing."""
    return as_column(response)["elements"]


def concat_element_text(elements: ColumnOrName) -> Column:
    """Concatenate element contents, separated by blank lines; ``''`` if there are none."""
    return F.concat_ws(ELEMENT_SEPARATOR, as_column(elements)["content"])


def first_prediction(response: ColumnOrName) -> Column:
    """Return the transcript from a parsed speech response; ``''`` if there is none."""
    return F.coalesce(as_column(response)["prediction"], F.lit(""))


def encode_payload(content: ColumnOrName) -> Column:
    """Encode bytes as single-line standard base64, even if the session enables line wrapping."""
    return F.replace(F.base64(content), F.lit("\r\n"))


def _parse_as_variant(text: Column) -> Column:
    def parse_element(element: Column) -> Column:
        names = ("type", "content")
        return F.struct(
            *(F.try_variant_get(element, f"$.{n}", "string").alias(n) for n in names)
        )

    def extract_response(parsed: Column) -> Column:
        elements = F.try_variant_get(
            parsed, "$.pair[0].document.elements", "array<variant>"
        )
        prediction = F.try_variant_get(parsed, "$.pair[0].predictions[0]", "string")
        sentinel = F.try_variant_get(parsed, "$.pair[1].end", "string")
        return _reply_if_complete(
            sentinel, F.transform(elements, parse_element), prediction
        )

    # Pass the parsed value as a lambda argument so Spark doesn't reparse it for each reference.
    return F.transform(
        F.array(F.try_parse_json(_wrap_with_sentinel(text))), extract_response
    )[0]


def _parse_with_schema(text: Column) -> Column:
    def parse_envelope(text: Column) -> Column:
        return F.from_json(
            _wrap_with_sentinel(text), _ENVELOPE_SCHEMA, _JSON_PARSER_OPTIONS
        )["pair"]

    # Read as strings, an object and a string containing its JSON look identical. To distinguish
    # them, insert a space after each brace that follows a quote: only the string retains it.
    padded_envelope = parse_envelope(F.regexp_replace(text, _BRACE_AFTER_QUOTE, "$0 "))
    padded_elements = F.when(
        text.rlike(_BRACE_AFTER_QUOTE),
        F.get(padded_envelope, 0)["document"]["elements"],
    )

    def parse_element(element: Column, padded_element: Column) -> Column:
        is_object = F.coalesce(padded_element, element).startswith('{"')
        return F.when(
            is_object,
            F.from_json(element, "type string, content string", _JSON_PARSER_OPTIONS),
        )

    def extract_response(envelope: Column) -> Column:
        payload = F.get(envelope, 0)
        elements = F.zip_with(
            payload["document"]["elements"],
            F.coalesce(padded_elements, F.array()),
            parse_element,
        )
        return _reply_if_complete(
            F.get(envelope, 1)["end"], elements, F.get(payload["predictions"], 0)
        )

    return F.transform(F.array(parse_envelope(text)), extract_response)[0]


def _wrap_with_sentinel(text: Column) -> Column:
    return F.concat(F.lit('{"pair":['), text, F.lit(f',{{"end":"{_END_SENTINEL}"}}]}}'))


def _reply_if_complete(
    sentinel: Column, elements: Column, prediction: Column
) -> Column:
    return F.when(
        sentinel == _END_SENTINEL,
        F.struct(elements.alias("elements"), prediction.alias("prediction")),
    )
