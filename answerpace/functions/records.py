"""Parsing and serialization of XML dump lines, each containing one ``<row ... />`` record."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from answerpace.functions import ColumnOrName, as_column

_ATTRIBUTE_PREFIX = "@"
_XML_OPTIONS = {
    "attributePrefix": _ATTRIBUTE_PREFIX,
    "ignoreSurroundingSpaces": "false",
}

_ROW_TAG_PATTERN = r"<row(?=[\s/>])"
_SELF_CLOSING_ROW_PATTERN = rf"\A[ \t]*({_ROW_TAG_PATTERN}[^<]*)/>[ \t]*\z"
_START_TAG_TAIL_PATTERN = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<!/)>"""
_ROW_WITH_END_TAG_PATTERN = (
    rf"(?s)\A[ \t]*({_ROW_TAG_PATTERN}{_START_TAG_TAIL_PATTERN})(.*)</row\s*>[ \t]*\z"
)

_PADDING_PATTERN = r"[\x{FEFF}\p{javaWhitespace}]*+"
_WRAPPER_LINE_PATTERN = rf"\A{_PADDING_PATTERN}(?:<\?xml\s[^<>]*\?>|</?posts>|</?users>)?{_PADDING_PATTERN}\z"

# Characters forbidden in XML 1.0. Java matches an enumerated class much faster than mixed ranges.
_FORBIDDEN_CONTROLS = "".join(
    rf"\x{code:02X}" for code in range(0x20) if chr(code) not in "\t\n\r"
)
_NON_CHARACTERS = (0xFFFE, 0xFFFF)
# Whitespace that a parser would normalize or treat as a line terminator.
_ESCAPED_WHITESPACE_CODES = (0x9, 0xA, 0xD, 0x85, 0x2028, 0x2029)
_XML_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    **{chr(code): f"&#x{code:X};" for code in _ESCAPED_WHITESPACE_CODES},
    **{chr(code): " " for code in _NON_CHARACTERS},
}


def parse_xml_attributes(line: ColumnOrName) -> Column:
    """Parse a dump line; null unless it is exactly one well-formed element named ``row``.

    The result is a map. Read it with :func:`attribute` or :func:`attribute_of_key`.

    The attributes are parsed into a map because ``from_xml`` matches struct fields
    case-insensitively. It only populates a map for a nested element with a child, so dummy parent
    and child elements are added first. The parent also exposes any trailing content to the parser.
    """
    unclosed_tag = F.nullif(
        F.regexp_extract(line, _SELF_CLOSING_ROW_PATTERN, 1), F.lit("")
    )
    content_then_start_tag = F.when(
        as_column(line).rlike(_ROW_WITH_END_TAG_PATTERN),
        F.regexp_replace(
            line, _ROW_WITH_END_TAG_PATTERN, "<row-content>$2</row-content>$1"
        ),
    )
    row_prefix = F.coalesce(F.concat(unclosed_tag, F.lit(">")), content_then_start_tag)
    document = F.concat(
        F.lit("<dump-line>"), row_prefix, F.lit("<end/></row></dump-line>")
    )
    return F.from_xml(document, "row map<string, string>", _XML_OPTIONS)["row"]


def attribute(attributes: ColumnOrName, name: str) -> Column:
    """Return the decoded, untrimmed value of an attribute; null if it is missing."""
    return as_column(attributes)[_ATTRIBUTE_PREFIX + name]


def attribute_of_key(key: ColumnOrName) -> Column:
    """Return the attribute name for a parsed record's map key; null for the dummy child's key."""
    key = as_column(key)
    return F.when(
        key.startswith(_ATTRIBUTE_PREFIX), F.ltrim(key, F.lit(_ATTRIBUTE_PREFIX))
    )


def is_wrapper_line(line: ColumnOrName) -> Column:
    """Check whether a line is blank, an XML declaration or a root tag."""
    return as_column(line).rlike(_WRAPPER_LINE_PATTERN)


def format_record(attributes: Mapping[str, ColumnOrName]) -> Column:
    """Serialize a one-line record. Nulls are omitted and invalid XML characters become spaces."""
    # Cleaned values never contain this character, so it can replace the quotes during escaping.
    quote_placeholder = "\x01"
    assignments = []
    for name, value in attributes.items():
        cleaned = F.regexp_replace(
            as_column(value).cast("string"), f"[{_FORBIDDEN_CONTROLS}]", " "
        )
        assignments.append(
            F.concat(
                F.lit(f" {name}={quote_placeholder}"), cleaned, F.lit(quote_placeholder)
            )
        )
    serialized = F.concat_ws("", *assignments)
    for character, replacement in [*_XML_ESCAPES.items(), (quote_placeholder, '"')]:
        serialized = F.replace(serialized, F.lit(character), F.lit(replacement))
    return F.concat(F.lit("  <row"), serialized, F.lit(" />"))
