"""Typing of nested text exported as JSON or as Python-literal syntax.

Exports mix JSON with Python ``repr`` output: single-quoted strings and the
bare constants True, False and None.  Spark's JSON reader already accepts
single quotes, so only the three constants (outside quoted strings) and
``\\xNN`` escapes need rewriting before ``from_json``.  Text that still fails
becomes null fields and the row survives.

Builders return Spark SQL expression text so a whole projection goes to the
JVM in one call; ``*_col`` wrappers give the same as a ``Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OPTIONS = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"}
_OPTIONS_SQL = "map('allowSingleQuotes', 'true', 'allowBackslashEscapingAnyCharacter', 'true')"

# A single- or double-quoted string (quotes written as \x27 and \x22), matched
# possessively so the rewrite never looks inside string contents: a product
# called "True Blue" stays as it is.
_QUOTED = r"\x27(?:[^\x27\\]++|\\.)*+\x27|\x22(?:[^\x22\\]++|\\.)*+\x22"

# Python constants and their JSON spelling.
_PY_CONSTANTS = (("True", "true"), ("False", "false"), ("None", "null"))


def _constant_pattern(word: str) -> str:
    """Everything up to the next ``word`` outside quotes, consumed in runs.

    Runs of characters that are neither quotes nor the word's first letter are
    taken in one step, which keeps the scan linear and fast on long hit lists.
    """
    first, rest = word[0], word[1:]
    return r"\G((?:" + _QUOTED + r"|[^\x27\x22" + first + r"]++|" + first + r"(?!" + rest + r"))*+)" + word


def literal_to_json_sql(col: str) -> str:
    """SQL rewriting Python-literal text into text Spark's lenient JSON reader accepts.

    Each regex match replaces one constant, anchored (``\\G``) at the end of
    the previous match and skipping quoted strings whole.  Only text containing
    a single quote can be Python-literal; JSON passes untouched.
    """
    out = col
    for word, json_word in _PY_CONSTANTS:
        out = f"regexp_replace({out}, r'{_constant_pattern(word)}', '$1{json_word}')"
    out = f"regexp_replace({out}, r'(?<!\\\\)\\\\x([0-9a-fA-F]{{2}})', r'\\\\u00$1')"
    return f"CASE WHEN instr({col}, \"'\") > 0 THEN {out} ELSE {col} END"


def parse_nested_sql(col: str, ddl: str) -> str:
    """SQL parsing JSON or Python-literal text into the type ``ddl``; bad text gives null fields."""
    return f"from_json({literal_to_json_sql(col)}, '{ddl}', {_OPTIONS_SQL})"


def is_blank_sql(col: str) -> str:
    """Empty, white space only, or exactly ``{}`` / ``[]``."""
    return f"(trim({col}) = '' OR {col} IN ('{{}}', '[]'))"


def lenient_forms_sql(fixed: str) -> tuple[str, str]:
    """SQL parsing text rewritten by :func:`literal_to_json_sql` as an object and as a list; null where it is neither."""
    return tuple(f"from_json({fixed}, '{ddl}', {_OPTIONS_SQL})" for ddl in ("map<string,variant>", "array<variant>"))


def text_kind_sql(col: str, as_object: str, as_list: str) -> str:
    """Classify raw nested text, given its :func:`lenient_forms_sql`: null, empty, json, literal or bad."""
    return (f"CASE WHEN {col} IS NULL THEN 'null' WHEN {is_blank_sql(col)} THEN 'empty' "
            f"WHEN try_parse_json({col}) IS NOT NULL THEN 'json' "
            f"WHEN {as_object} IS NOT NULL OR {as_list} IS NOT NULL THEN 'literal' ELSE 'bad' END")


def nested_text_inside_sql(as_object: str, as_list: str) -> str:
    """True when, after parsing one level, a string field still holds ``{``/``[`` text."""
    test = (r"v -> schema_of_variant(v) = 'STRING' AND "
            r"coalesce(variant_get(v, '$', 'string') rlike r'^\s*[\[{]', false)")
    return f"(coalesce(exists(map_values({as_object}), {test}), false) OR coalesce(exists({as_list}, {test}), false))"


def numeric_text_sql(text: str) -> str:
    """Whole number from numeric text (fractions truncated); null for absent or non-numeric text."""
    # Spark's cast also takes Java suffixes such as 12d, so the text is tested first.
    number = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
    return (f"CASE WHEN trim({text}) RLIKE '{number}' THEN "
            f"coalesce(try_cast(trim({text}) AS BIGINT), try_cast(try_cast(trim({text}) AS DOUBLE) AS BIGINT)) END")
