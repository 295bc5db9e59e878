"""Parsers for JSON stored in string columns: item payloads and order baskets.

Leaves are parsed as variants rather than strings. This preserves the digits of unquoted numbers, distinguishes
`1.0` from `1`, and lets an incorrectly nested element become null without affecting its siblings.
"""

from basketry.functions.text import read_amount, read_whole_number

# Schema to extract from a document: a dict for an object's fields, a single-element list for an array, or LEAF.
type Shape = dict[str, Shape] | list[Shape] | None
LEAF = None

_NUMBER_WIDTH = 10

_LINES_SCHEMA = "ARRAY<STRUCT<item_key: STRING, quantity: BIGINT>>"
_BASKET_SHAPE = [{"item_key": LEAF, "item_count": LEAF}]

# A simple basket is an array of objects with only a simple key and a valid count, in either order.
_WHITESPACE_PATTERN = r"[ \n]*"
_ITEM_KEY_PATTERN = r'"item_key": ?"[\w-]+"'
_ITEM_COUNT_PATTERN = r'"item_count": ?(?:[1-9]\d{0,8}|"\d{1,9}")'
_ELEMENT_PATTERN = rf"{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}(?:{_ITEM_COUNT_PATTERN},{_WHITESPACE_PATTERN}{_ITEM_KEY_PATTERN}|{_ITEM_KEY_PATTERN},{_WHITESPACE_PATTERN}{_ITEM_COUNT_PATTERN}){_WHITESPACE_PATTERN}\}}"
_SIMPLE_BASKET_PATTERN = (
    rf"\A\[{_ELEMENT_PATTERN}(?:,{_ELEMENT_PATTERN})*+{_WHITESPACE_PATTERN}\]\z"
)


def parse_json(text: str, shape: Shape) -> str:
    """Parse JSON into the given shape, returning null unless the entire input is one valid JSON value.

    Spark ignores anything after the first value. To detect trailing content, the input is wrapped in a
    two-element array that ends with a sentinel: the input's own hash, which the input cannot contain.

    The parser rejects duplicate field names. Rejected input is retried with each field name prefixed
    by its position, and the last occurrence of each field is used.
    """
    sentinel = f"xxhash64({text})"
    tokens = rf"""regexp_extract_all({text}, r'(?s)"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[^"]++|".*', 0)"""
    numbered_token = f"""'"' || lpad(place, {_NUMBER_WIDTH}, '0') || substr(token, 2)"""
    is_field_name = """startswith(token, '"') AND endswith(token, ':')"""
    numbered_json = f"array_join(transform({tokens}, (token, place) -> IF({is_field_name}, {numbered_token}, token)), '')"

    def parse_strict(json: str) -> str:
        wrapped = f"try_cast(try_parse_json(concat('[', {json}, ',', {sentinel}, ']')) AS ARRAY<VARIANT>)"
        return f"get(filter(array({wrapped}), pair -> size(pair) = 2 AND try_cast(pair[1] AS BIGINT) = {sentinel}), 0)[0]"

    return f"coalesce(try_cast({parse_strict(text)} AS {_shape_to_ddl(shape)}), {_from_numbered_variant(parse_strict(numbered_json), shape)})"


def truncate_json_decimals(text: str) -> str:
    """Truncate unquoted JSON numbers to 20 decimal places, which keeps them exact to the cent.

    A longer number would be parsed as a double and mistaken for scientific notation.
    """
    string_or_fraction = r'("(?:[^"\\]++|\\.)*+")|(\.\d{20})\d++'
    return rf"IF({text} RLIKE r'\.\d{{21}}', regexp_replace({text}, r'{string_or_fraction}', '$1$2'), {text})"


def json_text(variant: str) -> str:
    """Cast a scalar variant to a string, returning null for an object or array."""
    return f"IF(endswith(schema_of_variant({variant}), '>'), NULL, CAST({variant} AS STRING))"


def json_integer(variant: str) -> str:
    """Parse a quoted or unquoted integer."""
    number = read_whole_number(f"CAST({variant} AS STRING)")
    return f"IF(schema_of_variant({variant}) IN ('BIGINT', 'STRING'), {number}, NULL)"


def json_amount(variant: str) -> str:
    """Parse a quoted or unquoted amount. Unquoted scientific notation parses as a double and yields null."""
    return f"IF(schema_of_variant({variant}) = 'DOUBLE', NULL, {read_amount(f'CAST({variant} AS STRING)')})"


def basket_lines(text: str) -> str:
    """Extract a basket's (item_key, quantity) pairs, skipping elements that lack a key or a valid count.

    Nearly all baskets match the simple pattern and use a regex fast path, which takes less than half
    the time of parsing. The rest fall back to the JSON parser.
    """
    keys = f"""regexp_extract_all({text}, r'"item_key": ?"([^"]+)')"""
    counts = rf"""regexp_extract_all({text}, r'"item_count": ?"?(\d+)')"""
    extracted = f"CAST(arrays_zip({keys}, {counts}) AS {_LINES_SCHEMA})"
    line = f"struct({json_text('e.item_key')} AS item_key, {json_integer('e.item_count')} AS quantity)"
    parsed = (
        f"filter(transform({parse_json(text, _BASKET_SHAPE)}, e -> {line}),"
        " line -> line.item_key IS NOT NULL AND line.quantity IS NOT NULL)"
    )
    return f"IF({text} RLIKE r'{_SIMPLE_BASKET_PATTERN}', {extracted}, {parsed})"


def _shape_to_ddl(shape: Shape) -> str:
    if isinstance(shape, dict):
        return f"STRUCT<{', '.join(f'{name}: {_shape_to_ddl(field_shape)}' for name, field_shape in shape.items())}>"
    return f"ARRAY<{_shape_to_ddl(shape[0])}>" if shape else "VARIANT"


def _from_numbered_variant(variant: str, shape: Shape) -> str:
    """Convert a variant with numbered field names to the given shape. Fields sort by name, and so by position."""
    if isinstance(shape, list):
        return f"transform(try_cast({variant} AS ARRAY<VARIANT>), element -> {_from_numbered_variant('element', shape[0])})"
    if shape is LEAF:
        return variant
    last_value_template = f"get(filter(fields, field -> substr(field.key, {_NUMBER_WIDTH + 1}) = '{{}}'), 0).value"
    struct_args = ", ".join(
        f"'{name}', {_from_numbered_variant(last_value_template.format(name), field_shape)}"
        for name, field_shape in shape.items()
    )
    fields = f"reverse(map_entries(try_cast({variant} AS MAP<STRING, VARIANT>)))"
    return f"transform(array({fields}), fields -> named_struct({struct_args}))[0]"
