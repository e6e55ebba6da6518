"""SQL expressions for strict parsing of a single CSV record.

Spark's CSV reader repairs stray quotes, pads short records and maps columns by position. That does not suit
extracts: malformed records must be rejected, and each file has its own column order.
"""

# Matches a quoted field (inner quotes escaped by doubling), an unquoted field or an empty field.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'
_RECORD_PATTERN = rf"^(?:(?:{_FIELD_PATTERN}),)*+\z"
_NEXT_FIELD_PATTERN = rf"\G({_FIELD_PATTERN}),"


def split_record(record: str) -> str:
    """Return SQL that splits a record into fields, preserving quotes. Malformed quoting yields null."""
    terminated = f"concat({record}, ',')"
    return f"""CASE WHEN NOT contains({record}, '"') THEN split({record}, ',', -1)
                    WHEN {terminated} RLIKE r'{_RECORD_PATTERN}' THEN regexp_extract_all({terminated}, r'{_NEXT_FIELD_PATTERN}', 1) END"""


def unquote(field: str) -> str:
    """Return SQL that strips a field's enclosing quotes and unescapes doubled inner quotes."""
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""
