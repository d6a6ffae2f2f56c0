"""Column expressions shared by the jobs; all run inside Spark's JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log line that carries an event payload (exact case, one space).
DATA_PREFIX = "Program data: "
# Any line a program may have meant as a payload line.
LOOSE_DATA_PREFIX = "Program data:"
# Canonical padded standard base64 (length checked separately as a multiple
# of four): alphabet characters, then at most one padded group whose unused
# bits are zero. Character-class repetition keeps the Java matcher iterative
# on payloads of any length.
STRICT_BASE64 = r"^[A-Za-z0-9+/]*(?:[A-Za-z0-9+/]{2}[AEIMQUYcgkosw048]=|[A-Za-z0-9+/][AQgw]==)?\z"
# The Unicode White_Space characters: U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
# Owner of accounts that are not deployed programs (the System Program).
SYSTEM_PROGRAM = "11111111111111111111111111111111"
# Range of epoch seconds that map to a calendar time (years 1 to 9999).
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def strip_space(c: Column) -> Column:
    """``c`` without leading and trailing Unicode white space (plain ``trim`` only removes spaces)."""
    return F.trim(c, F.lit(WHITE_SPACE))


def payload_text(line: Column) -> Column:
    """The trimmed base64 text after the payload prefix, or null when the line is no payload line."""
    return F.when(line.startswith(DATA_PREFIX), strip_space(F.substr(line, F.lit(len(DATA_PREFIX) + 1))))


def is_strict_base64(text: Column) -> Column:
    return (F.length(text) % 4 == 0) & text.rlike(STRICT_BASE64)


def decoded_payload(text: Column) -> Column:
    """Bytes of trimmed payload text that is strict base64; null otherwise."""
    return F.when(is_strict_base64(text), F.unbase64(text))


def payload_bytes(line: Column) -> Column:
    """Decoded payload of a valid payload line; null for any other line."""
    return decoded_payload(payload_text(line))


def discriminator_hex(payload: Column) -> Column:
    return F.lower(F.hex(F.substr(payload, F.lit(1), F.lit(8))))


def body_of(payload: Column) -> Column:
    return F.substr(payload, F.lit(9))


def event_time(block_time: Column, received_at: Column) -> Column:
    """Block time as a timestamp when it is a representable epoch second, else arrival time."""
    valid = block_time.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.coalesce(F.when(valid, F.timestamp_seconds(block_time)), received_at)


def _as_utc_wall(ts: Column) -> Column:
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(_as_utc_wall(ts))


def rfc3339(ts: Column) -> Column:
    """RFC 3339 text in UTC with a ``+00:00`` offset and as many fraction digits as needed (0, 3 or 6)."""
    wall = _as_utc_wall(ts)
    micros = F.unix_micros(ts)
    text = (F.when(micros % 1000000 == 0, F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss"))
            .when(micros % 1000 == 0, F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSS"))
            .otherwise(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")))
    return F.concat(text, F.lit("+00:00"))


def event_id(signature: Column, event_index: Column, event_name: Column) -> Column:
    """Lower-case hex SHA-256 of ``{signature}_{index}_{event_name}``."""
    return F.sha2(F.concat_ws("_", signature, event_index.cast("string"), event_name), 256)


def discriminator_of(name: Column) -> Column:
    """First 8 bytes, as hex, of SHA-256 of ``event:{name}``."""
    return F.substr(F.sha2(F.concat(F.lit("event:"), name), 256), F.lit(1), F.lit(16))
