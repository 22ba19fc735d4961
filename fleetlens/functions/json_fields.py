"""Reading typed fields out of JSON text through Spark's VARIANT type.

``try_variant_get(v, path, 'int')`` converts the way the event producers'
consumers expect: integers as they are, other numbers truncated toward zero,
booleans to 1/0, strings holding an optionally signed decimal integer with
surrounding white space; anything else, and values outside 32 bits, give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# All white space of Unicode, and the four separators that count as such in ASCII.
WHITE_SPACE = r"\t-\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"


def parse_json_text(text: Column) -> Column:
    """JSON text to VARIANT; null when the text is not one valid JSON value.

    Spark's parser ignores whatever follows the first value.  So the text is read as the
    first element of an array whose second is a hash of the text: anything after the value
    would move that hash away.
    """
    return F.transform(F.array(parse_marked(text)), lambda v: F.when(is_whole(v, text_mark(text)), F.try_variant_get(v, "$[0]", "variant")))[0]


# Where a value parsed with ``parse_marked`` stands.
MARKED = "$[0]"


def text_mark(text: Column) -> Column:
    return F.xxhash64(text)


def parse_marked(text: Column) -> Column:
    """The text's value and its mark as one VARIANT array: fields can be read from it without
    copying the value, once ``is_whole`` holds."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), text_mark(text).cast("string"), F.lit("]")))


def is_whole(marked: Column, mark: Column) -> Column:
    """Whether the text was one valid JSON value."""
    return F.try_variant_get(marked, "$[1]", "bigint") == mark


# Numbers of more digits than this are not read as JSON.
MAX_DIGITS = 1000


def plain_field_texts(text: Column, *fields: str) -> Column:
    """The texts of an object's fields, and last the text's mark, by one pass without a VARIANT.

    The mark is added to the object as a last field, so it is found only if the text was one
    valid JSON object.  It is null for texts that need a closer look: with an escape, single
    quotes or control characters (which this pass would let through), a null (which a repeated
    field may end with) or room for a number too long to be read.
    """
    plain = (F.octet_length(text) <= MAX_DIGITS) & text.startswith("{") & text.endswith("}") & (
        ~text.contains("null")) & ~text.rlike(r"[\x00-\x1F'\\]")
    marked = F.concat(F.substring(text, F.lit(1), F.length(text) - 1), F.lit(',"_mark":'), text_mark(text).cast("string"), F.lit("}"))
    return F.json_tuple(F.when(plain, marked), *fields, "_mark")


_NUMBER = r"(0|-?[1-9][0-9]{0,8}+)"
_TEXT = r'"[ !#-\[\]-~]*+"'
_SCALAR = rf"(?:{_TEXT}|-?(?:0|[1-9][0-9]{{0,17}}+)(?:\.[0-9]{{1,17}}+)?|true|false|null)"
_VALUE = rf"(?:{_SCALAR}|\[ *+(?:{_SCALAR} *+(?:, *+(?!\])|(?=\])))*+\])"
_TIME = r'"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z)"'
# Characters of a time that ``_TIME`` takes.
TIME_LENGTH = 24


def flat_fields(text: Column, time: str, *numbers: str) -> Column:
    """A time and whole numbers of a flat JSON object, by one match of a pattern.

    They come as the time's TIME_LENGTH characters and the numbers, parted by '|'.  A text comes
    back as it is, so with its brace, unless it is an object of printable ASCII whose values are
    numbers, strings without escapes, literals or lists of those.  A field that is missing leaves
    its place empty, and one that is repeated counts by its last value.
    """
    known = "|".join(rf'{name}" *+: *+{value}' for name, value in [(time, _TIME), *((n, _NUMBER) for n in numbers)])
    other = rf'(?!(?:{"|".join((time, *numbers))})")[ !#-\[\]-~]*+" *+: *+{_VALUE}'
    # The look behind sees to it that no comma comes last.
    flat = rf'\A\{{(?: *+"(?:{known}|{other}) *+(?:,|\}}\z))++(?<=\}})\z'
    return F.regexp_replace(F.when(text.startswith("{") & (F.octet_length(text) <= MAX_DIGITS), text), flat,
                            "$1" + "|".join(f"${i}" for i in range(2, 2 + len(numbers))))


def field_int(variant: Column, field: str, root: str = "$") -> Column:
    """A field of the object at ``root`` as a 32-bit integer, null when it does not convert."""
    number = F.try_variant_get(variant, f"{root}.{field}", "int")
    text = field_string(variant, field, root)
    # The conversion trims control characters as if they were white space, and does not trim
    # white space outside ASCII.  Only text with such characters is looked at more closely.
    bare = F.regexp_replace(text, rf"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\z", "")
    return (F.when(number.cast("string") == text, number)
            .when(text.rlike(r"[^\x20-\x7E]"), F.when(bare.rlike(r"^[+-]?[0-9]+\z"), bare.try_cast("int")))
            .otherwise(number))


def field_double(variant: Column, field: str) -> Column:
    return F.try_variant_get(variant, f"$.{field}", "double")


def field_string(variant: Column, field: str, root: str = "$") -> Column:
    return F.try_variant_get(variant, f"{root}.{field}", "string")


def field_kind(variant: Column, field: str) -> Column:
    """The JSON kind of a field: 'STRING', 'BIGINT', 'DOUBLE', 'DECIMAL(p,s)', ...; null if absent."""
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{field}", "variant"))


def is_json_string(variant: Column, field: str) -> Column:
    return field_kind(variant, field) == F.lit("STRING")


def is_json_number(variant: Column, field: str) -> Column:
    kind = field_kind(variant, field)
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def is_json_object(variant: Column) -> Column:
    return F.schema_of_variant(variant).startswith("OBJECT")


def json_type(variant: Column) -> Column:
    """'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    kind = F.schema_of_variant(variant)
    return (F.when(kind.isNull() | (kind == "VOID"), "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object").otherwise("number"))
