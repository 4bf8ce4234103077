"""DuckDB SQL fragments shared by the reference SQL of the jobs.

The jobs' reference SQL restates each result in plain SQL over the same
tables, as an independent check of the Spark plans. These helpers spell the
byte conversions in DuckDB's dialect.
"""

from __future__ import annotations

# Well-formed UTF-8 sequences as upper-case hex (RFC 3629 table 3-7).
_VALID = (
    "[0-7][0-9A-F]"
    "|(C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9A-C][89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|E[EF][89AB][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)
# Truncated prefixes of well-formed sequences: each is one maximal subpart.
_SUBPART = (
    "E0[AB][0-9A-F]|E[1-9A-C][89AB][0-9A-F]|ED[89][0-9A-F]|E[EF][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F]([89AB][0-9A-F])?|F[1-3][89AB][0-9A-F]([89AB][0-9A-F])?"
    "|F48[0-9A-F]([89AB][0-9A-F])?"
)
_TOKEN = f"{_VALID}|{_SUBPART}|[0-9A-F][0-9A-F]"


def utf8(blob: str) -> str:
    """Decode a BLOB as UTF-8, each maximal invalid subpart becoming U+FFFD."""
    return (
        f"(CASE WHEN {blob} IS NULL THEN NULL "
        f"WHEN try(decode({blob})) IS NOT NULL THEN decode({blob}) "
        f"ELSE decode(unhex(array_to_string(list_transform("
        f"regexp_extract_all(hex({blob}), '{_TOKEN}'), "
        f"lambda t: CASE WHEN regexp_full_match(t, '{_VALID}') THEN t ELSE 'EFBFBD' END), ''))) END)"
    )


def int32(blob: str) -> str:
    """4-byte big-endian signed int; any other length gives NULL."""
    u = f"('0x' || hex({blob}))::BIGINT"
    return (
        f"(CASE WHEN octet_length({blob}) = 4 THEN "
        f"({u} - CASE WHEN {u} >= 2147483648 THEN 4294967296 ELSE 0 END)::INTEGER END)"
    )


def int32_bytes(value: str) -> str:
    """An int as 4 big-endian two's-complement bytes."""
    return f"unhex(lpad(hex(({value})::BIGINT & 4294967295), 8, '0'))"


def float32(blob: str) -> str:
    """4-byte big-endian IEEE 754 float widened to DOUBLE; other lengths give NULL."""
    u = f"('0x' || hex({blob}))::BIGINT"
    e = f"(({u} >> 23) & 255)"
    m = f"(({u} & 8388607)::DOUBLE)"
    sign = f"(CASE WHEN {u} >= 2147483648 THEN -1.0::DOUBLE ELSE 1.0::DOUBLE END)"
    mag = (
        f"(CASE WHEN {e} = 0 THEN {m} / 8388608.0::DOUBLE * pow(2.0::DOUBLE, -126) "
        f"WHEN {e} = 255 THEN (CASE WHEN {m} = 0 THEN 'inf'::DOUBLE ELSE 'nan'::DOUBLE END) "
        f"ELSE (1.0::DOUBLE + {m} / 8388608.0::DOUBLE) * pow(2.0::DOUBLE, {e} - 127) END)"
    )
    return f"(CASE WHEN octet_length({blob}) = 4 THEN {sign} * {mag} END)"
