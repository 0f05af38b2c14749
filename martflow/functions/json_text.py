"""JSON helpers: strict validity, text maps and last-wins map overlays.

Field values are kept as text, the way the topics carry them: strings as they
are, numbers and nested values as their JSON text, JSON null as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_MAP = T.MapType(T.StringType(), T.StringType())

# Reader options that turn off the parser's lenient extensions, so only
# RFC 8259 JSON is accepted.
STRICT = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# A closing field appended after the value: the reader accepts text after the
# first complete JSON value, so a value followed by anything else hides it.
_SENTINEL = "#end-of-record#"


def parse_record(value: Column, schema: T.StructType) -> Column:
    """Parse ``value`` once: ``struct<r: schema, end: string>``.

    The value is wrapped as ``{"r": value, "end": sentinel}``. ``end`` equals
    the sentinel exactly when ``value`` is one strict JSON text; ``r`` is then
    non-null exactly when that value is an object, with each field null when
    it is absent or of the wrong kind.
    """
    wrapper = T.StructType([T.StructField("r", schema), T.StructField("end", T.StringType())])
    wrapped = F.concat(F.lit('{"r":'), value, F.lit(f'\n,"end":"{_SENTINEL}"}}'))
    # A value such as ``{},"x":2`` would add members to the wrapper.
    alone = F.json_object_keys(wrapped) == F.array(F.lit("r"), F.lit("end"))
    return F.when(alone, F.from_json(wrapped, wrapper, STRICT))


def parsed_ok(parsed: Column) -> Column:
    """The value behind :func:`parse_record` was one strict JSON text."""
    return F.coalesce(parsed["end"] == F.lit(_SENTINEL), F.lit(False))


# Up to the next number with a fraction or an exponent, and that number. Strings are passed over whole.
_FRACTION = (r'''\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![0-9.eE]))*+)'''
             r'''(-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)''')
# Texts without this have none.
_MAY_HAVE_FRACTION = r"[:,\[]\s*-?[0-9]+[.eE]"
# What the parser makes of such a number in a text map.
_PARSED_FRACTION = r"^-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?$"


def _exact(field: T.StructField, plain: Column, quoted: Column) -> Column:
    """The field with its numbers as they were written."""
    value, exact = plain[field.name], quoted[field.name]
    if field.dataType == TEXT_MAP:
        return F.transform_values(value, lambda k, v: F.when(v.rlike(_PARSED_FRACTION), exact[k]).otherwise(v))
    if isinstance(field.dataType, T.LongType):
        return value
    return F.when(value.isNotNull(), exact)


def with_parsed(df, value: str, schema: T.StructType, name: str = "_p"):
    """Add column ``name`` = :func:`parse_record` of ``value``, with numbers in text as they were written.

    The parser reads numbers with a fraction as doubles, which loses digits and
    closing zeros. Records that have any are parsed once more with these numbers
    as strings. All this sits behind a one-element ``explode``, so later filters
    on the parsed fields are not pushed into the parse and copied into it.
    """
    text = F.col(value)
    quoted = F.array(parse_record(F.regexp_replace(text, F.lit(_FRACTION), F.lit('$1"$2"')), schema))

    def exact(plain: Column) -> Column:
        mended = F.transform(quoted, lambda q: F.struct(
            F.struct(*[_exact(f, plain["r"], q["r"]).alias(f.name) for f in schema.fields]).alias("r"), plain["end"].alias("end")))
        fractions = text.rlike(_MAY_HAVE_FRACTION) & parsed_ok(plain) & plain["r"].isNotNull()
        return F.when(fractions, mended[0]).otherwise(plain)

    return df.select("*", F.explode(F.transform(F.array(parse_record(text, schema)), exact)).alias(name))


def element_maps(elements: Column) -> Column:
    """Each element of an ``array<variant>`` as a text map; null unless it is an object."""
    return F.transform(elements, lambda e: text_map(F.to_json(e)))


def text_map(value: Column) -> Column:
    """Parse a JSON object into ``map<string,string>``; null for anything else."""
    return F.from_json(value, TEXT_MAP, STRICT)


def empty_text_map() -> Column:
    return F.create_map().cast(TEXT_MAP)


def overlay(*maps: Column) -> Column:
    """Merge maps left to right; a key in a later map replaces the earlier value.

    Null maps count as empty. Each map keeps only the keys that no later map
    has, so the pieces are disjoint and ``map_concat`` never sees a duplicate.
    Pass column references: every map is read once per later-map test.
    """
    filled = [F.coalesce(m, empty_text_map()) for m in maps]
    pieces = []
    for i, m in enumerate(filled):
        later = filled[i + 1:]
        pieces.append(F.map_filter(m, _absent_from(later)) if later else m)
    return F.map_concat(*pieces)


def _absent_from(later: list[Column]):
    def keep(k: Column, v: Column) -> Column:
        cond = F.lit(True)
        for m in later:
            cond = cond & ~F.map_contains_key(m, k)
        return cond
    return keep


def restrict_keys(m: Column, keys: Column) -> Column:
    """Keep only the entries of ``m`` whose key is in the array ``keys``."""
    return F.map_filter(m, lambda k, v: F.coalesce(F.array_contains(keys, k), F.lit(False)))


def split_list(text: Column) -> Column:
    """Comma-separated list as an array of trimmed names."""
    return F.transform(F.split(text, ","), lambda s: F.trim(s))


def record_json(*cols: str | Column) -> Column:
    """JSON object text of the given columns, with null values written as null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
