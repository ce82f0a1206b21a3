"""Column rules for identifiers, addresses and text widths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed id: 8-4-4-4-12 lower-case hex digits.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"

# Dotted-quad IPv4: four numbers 0-255.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}(\.{_OCTET}){{3}}$"

# IPv6 in its full, compressed and IPv4-suffixed forms.
_H = r"[0-9a-fA-F]{1,4}"
_V4 = rf"{_OCTET}(\.{_OCTET}){{3}}"
IPV6_PATTERN = (
    r"^("
    rf"({_H}:){{7}}{_H}"
    rf"|({_H}:){{1,7}}:"
    rf"|({_H}:){{1,6}}:{_H}"
    rf"|({_H}:){{1,5}}(:{_H}){{1,2}}"
    rf"|({_H}:){{1,4}}(:{_H}){{1,3}}"
    rf"|({_H}:){{1,3}}(:{_H}){{1,4}}"
    rf"|({_H}:){{1,2}}(:{_H}){{1,5}}"
    rf"|{_H}:(:{_H}){{1,6}}"
    rf"|:((:{_H}){{1,7}}|:)"
    rf"|({_H}:){{6}}{_V4}"
    rf"|::({_H}:){{0,5}}{_V4}"
    + "".join(rf"|({_H}:){{{n}}}:({_H}:){{0,{5 - n}}}{_V4}" for n in range(1, 6)) +
    r")$"
)


WHITE_SPACE = " \t\n\x0b\f\r"


def trimmed(c: str | Column) -> Column:
    """Text without white space around it: spaces, tabs and line breaks."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE))


def lower_id(c: str | Column) -> Column:
    return F.lower(F.col(c) if isinstance(c, str) else c)


def is_uuid(c: str | Column) -> Column:
    """True for a well-formed id after lower-casing; NULL for NULL."""
    return lower_id(c).rlike(UUID_PATTERN)


def packed_id(c: str | Column) -> Column:
    """The 16 bytes of a well-formed lower-case id, for comparing many; NULL for any other text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(UUID_PATTERN), F.unhex(F.translate(col, "-", "")))


def id_text(packed: str | Column) -> Column:
    """The id that :func:`packed_id` made ``packed`` of."""
    digits = F.lower(F.hex(packed))
    groups = [F.substring(digits, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(groups[0], *[x for g in groups[1:] for x in (F.lit("-"), g)])


# Put before other texts, so that none is as short as a packed id.
_TEXT = "text:" + " " * 12


def short_key(c: str | Column) -> Column:
    """Any text as bytes for comparing: 16 for a well-formed lower-case id, more for other texts; equal for equal texts only."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(packed_id(col), F.encode(F.concat(F.lit(_TEXT), col), "UTF-8"))


def key_text(key: str | Column) -> Column:
    """The text that :func:`short_key` made ``key`` of."""
    col = F.col(key) if isinstance(key, str) else key
    return F.when(F.octet_length(col) == 16, id_text(col)).otherwise(F.substring(F.decode(col, "UTF-8"), len(_TEXT) + 1, 2**31 - 1))


def is_ip(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(IPV4_PATTERN) | col.rlike(IPV6_PATTERN)


def too_long(c: str | Column, width: int) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.char_length(col) > F.lit(width)


def lower_ids(df, columns):
    """Lower-case the given id columns in place."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.lower(F.col(c)) for c in present}) if present else df
