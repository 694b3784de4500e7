"""Extract link targets from HTML with a single regular expression, so pages are processed entirely in the JVM."""

import html
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import expr

_WHITESPACE_CHARS = r"\t\n\f\r "
_VALUE_PATTERN = rf"""(?:[{_WHITESPACE_CHARS}]*+=[{_WHITESPACE_CHARS}]*+(?:"[^"]*+"?|'[^']*+'?|[^{_WHITESPACE_CHARS}>]*+))?+"""
_ATTRIBUTE_PATTERN = (
    rf"[^{_WHITESPACE_CHARS}/>][^{_WHITESPACE_CHARS}/>=]*+{_VALUE_PATTERN}"
)
_ATTRIBUTES_PATTERN = rf"(?:[{_WHITESPACE_CHARS}/]|{_ATTRIBUTE_PATTERN})*+"
_NAME_END_PATTERN = rf"(?=[{_WHITESPACE_CHARS}/>])"
_BEFORE_HREF_PATTERN = rf"(?:[{_WHITESPACE_CHARS}/]|(?!href[{_WHITESPACE_CHARS}/>=]){_ATTRIBUTE_PATTERN})*+"
# Elements whose content is parsed as text even if it looks like markup.
_TEXT_ELEMENTS = "script|style|textarea|title|xmp|iframe|noembed|noframes"

# Only the first alternative captures group 1. The others consume markup that could contain false anchor matches.
_MARKUP_PATTERN = "(?is)<(?:{})".format(
    "|".join(
        [
            rf"a{_NAME_END_PATTERN}{_BEFORE_HREF_PATTERN}(href{_VALUE_PATTERN}){_ATTRIBUTES_PATTERN}>",
            rf"({_TEXT_ELEMENTS}){_NAME_END_PATTERN}{_ATTRIBUTES_PATTERN}.*?(?:</\2{_NAME_END_PATTERN}|\z)",
            r"!--(?:-?>|.*?(?:--!?>|\z))",
            r"[!?][^>]*+",
            rf"/?[a-z][^{_WHITESPACE_CHARS}/>]*+(?!>){_ATTRIBUTES_PATTERN}",
        ]
    )
)
_HREF_VALUE_PATTERN = rf"""(?is)\Ahref(?:[{_WHITESPACE_CHARS}]*+=[{_WHITESPACE_CHARS}]*+)?+(["']?+)(.*)\1\z"""

# In an attribute, a named entity without a semicolon is not decoded before "=", as in "?a=1&copy=2".
_NAMED_ENTITY_PATTERN = r"\A&([A-Za-z0-9]++(?:;|(?!=)))"
_NUMERIC_ENTITY_PATTERN = r"\A&#(?:[xX]0*([0-9A-Fa-f]+)|0*([0-9]+));?"
# Code points that HTML remaps to other characters: zero and the Windows-1252 range.
_REMAPPED_CODE_POINTS = {
    str(code): html.unescape(f"&#{code};") for code in (0, *range(0x80, 0xA0))
}


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _map_lookup_sql(mapping: dict[str, str], key: str) -> str:
    entries = "\x01".join(f"{name}\x02{text}" for name, text in mapping.items())
    return f"try_element_at(str_to_map({_sql_literal(entries)}, '\x01', '\x02'), {key})"


def _decode_leading_entity(segment: str) -> str:
    """Build SQL that decodes the HTML entity, if any, at the start of a text segment."""
    numeric_pattern = _sql_literal(_NUMERIC_ENTITY_PATTERN)
    named_pattern = _sql_literal(_NAMED_ENTITY_PATTERN)
    hex_digits, decimal_digits = (
        f"left(regexp_extract({segment}, {numeric_pattern}, {group}), 8)"
        for group in (1, 2)
    )
    code_point = f"bigint(coalesce(conv({hex_digits}, 16, 10), {decimal_digits}))"
    decoded_numeric = f"""coalesce(
        {_map_lookup_sql(_REMAPPED_CODE_POINTS, f"string({code_point})")},
        if({code_point} > {0x10FFFF} OR {code_point} BETWEEN {0xD800} AND {0xDFFF},
           '\ufffd', decode(unhex(format_string('0000FEFF%08X', {code_point})), 'UTF-32')))"""
    decoded_named = _map_lookup_sql(
        html5, f"regexp_extract({segment}, {named_pattern})"
    )
    return f"""if({segment} RLIKE {numeric_pattern},
                  {decoded_numeric} || regexp_replace({segment}, {numeric_pattern}, ''),
                  coalesce({decoded_named} || regexp_replace({segment}, {named_pattern}, ''), {segment}))"""


def href_attributes(page: str) -> Column:
    """Extract the raw ``href`` attribute of each ``a`` element, in document order."""
    return expr(
        f"array_remove(regexp_extract_all({page}, {_sql_literal(_MARKUP_PATTERN)}), '')"
    )


def href_value(attribute: str) -> Column:
    """Extract the unquoted value of an attribute from :func:`href_attributes` and decode its HTML entities."""
    value_sql = f"regexp_extract({attribute}, {_sql_literal(_HREF_VALUE_PATTERN)}, 2)"
    decoded_sql = f"array_join(transform(split({value_sql}, '(?=&)'), piece -> {_decode_leading_entity('piece')}), '')"
    return expr(f"if(contains({attribute}, '&'), {decoded_sql}, {value_sql})")
