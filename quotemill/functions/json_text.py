"""Strict JSON parsing on top of ``from_json``.

By default, ``from_json`` ignores text after the first value, keeps duplicate keys, reformats
unquoted numbers and can't distinguish ``"1"`` from ``1``. These expressions work around that.
"""

from uuid import uuid4

_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'unparsed')"
)

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_STRING_MARKER = "~"
# Feeds are untrusted input. A random sentinel prevents a payload from spoofing its envelope.
_SENTINEL = f"sealed_{uuid4().hex}"


def parse_strict(text: str, schema: str) -> str:
    """Parse with ``from_json``, rejecting single quotes and NaN."""
    return f"from_json({text}, '{schema}', {_STRICT_OPTIONS})"


def parse_with_envelope(text: str, schema: str, sentinel_field: str = "seal") -> str:
    """Parse ``text`` inside an envelope that is valid only if the text is exactly one JSON value.

    The envelope is an array of the payload and a sentinel. Both use the same schema, so for a
    struct, ``sentinel_field`` must name one of its map fields. Check the result with
    ``is_valid_envelope`` and extract the value with ``content``.
    """
    sentinel_json = f'{{"{sentinel_field}":{{"{_SENTINEL}":null}}}}'
    envelope = f"""concat('{{"{_SENTINEL}":[', {text}, ',{sentinel_json}]}}')"""
    return parse_strict(envelope, f"{_SENTINEL} ARRAY<{schema}>, unparsed STRING")


def is_valid_envelope(envelope: str) -> str:
    """True if the envelope contains one complete JSON value that fully matches the schema."""
    items = f"{envelope}.{_SENTINEL}"
    return (
        f"coalesce({envelope}.unparsed IS NULL AND array_size({items}) = 2 "
        f"AND contains(CAST(get({items}, 1) AS STRING), '{_SENTINEL}'), false)"
    )


def content(envelope: str) -> str:
    """Return the envelope's payload, or null if the envelope is invalid."""
    return f"if({is_valid_envelope(envelope)}, get({envelope}.{_SENTINEL}, 0), NULL)"


def parse_object(text: str, schema: str = "MAP<STRING, STRING>") -> str:
    """Parse a nested JSON value if it is an object; otherwise return null."""
    return parse_strict(f"if(startswith({text}, '{{'), {text}, NULL)", schema)


def get_last_value(map_expr: str, key: str) -> str:
    """Return the last value for ``key`` in a parsed map, or null if the key is missing."""
    reverse_position = (
        f"CAST(array_position(reverse(map_keys({map_expr})), '{key}') AS INT)"
    )
    return f"get(map_values({map_expr}), size({map_expr}) - {reverse_position})"


def deduplicate_members(map_expr: str) -> str:
    """Deduplicate a map into a (key, value) array, using each key's first position and last value.

    After sorting by key, the first and last occurrences are the ends of each run of equal keys. The
    outer single-element ``transform`` binds the sorted array to a name so it is only sorted once.
    """
    sorted_keys = f"sort_array(transform(map_keys({map_expr}), (key, place) -> struct(key, place)))"
    key_positions = """
        zip_with(
            filter(by_name, (member, i) -> NOT member.key <=> get(by_name, i - 1).key),
            filter(by_name, (member, i) -> NOT member.key <=> get(by_name, i + 1).key),
            (head, tail) -> struct(head.place AS place, head.key AS key, tail.place AS source))"""
    resolved_entry = (
        f"struct(run.key AS key, map_values({map_expr})[run.source] AS value)"
    )
    return f"""
        if(size(array_distinct(map_keys({map_expr}))) = size({map_expr}),
            map_entries({map_expr}),
            transform(
                array({sorted_keys}),
                by_name -> transform(sort_array({key_positions}), run -> {resolved_entry}))[0])"""


def quote_bare_numbers(text: str) -> str:
    """Quote numeric values whose key ends in a lowercase letter, preserving their digits.

    In valid JSON a quote right after a letter always closes a string, so string contents are safe.
    The rewrite only runs if a much cheaper pre-check finds a number after a colon.
    """
    quoted = (
        rf"""regexp_replace({text}, r'"(?<=[a-z]")\s*+:\s*+({_NUMBER})', '":"$1"')"""
    )
    return rf"if({text} RLIKE r':\s*+[-\d](?<!\d:\d)', {quoted}, {text})"


def mark_strings(text: str) -> str:
    """Prefix string values with a marker so JSON types can be recovered after parsing as STRING."""
    prefix_pattern = rf'\G((?:[^"]++|"{_STRING_CONTENT}"\s*+:)*+)'
    pattern = f'{prefix_pattern}"({_STRING_CONTENT})"'
    return f"""regexp_replace({text}, r'{pattern}', '$1"{_STRING_MARKER}$2"')"""


def unmark_members(text: str) -> str:
    """Undo ``mark_strings`` on the fields of a nested object that was parsed as STRING."""
    return f"""replace({text}, '":"{_STRING_MARKER}', '":"')"""


def value_type(marked_value: str) -> str:
    """Return the JSON type of a value that was parsed as STRING after ``mark_strings``."""
    return f"""
        CASE coalesce(left({marked_value}, 1), 'n')
            WHEN 'n' THEN 'null'
            WHEN '{_STRING_MARKER}' THEN 'string'
            WHEN '{{' THEN 'object'
            WHEN '[' THEN 'array'
            WHEN 't' THEN 'boolean'
            WHEN 'f' THEN 'boolean'
            ELSE 'number'
        END"""
