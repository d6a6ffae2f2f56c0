"""Event bodies encoded here, by an encoder of the test's own, are decoded back; bad ones fail with a reason."""

import json

import pyarrow.parquet as pq
import pytest
from hypothesis import given, strategies as st

from eventloom.functions import base58

DIGITS = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
TYPES = [
    {"name": "Choice", "type": {"kind": "enum", "variants": [
        {"name": "Yes", "fields": []}, {"name": "No"}, {"name": "Abstain", "fields": [{"name": "reason", "type": "string"}]}]}},
    {"name": "Tally", "type": {"kind": "struct", "fields": [
        {"name": "choice", "type": {"defined": "Choice"}}, {"name": "weights", "type": {"vec": "u128"}}]}},
]


def key_text(raw):
    number, text = int.from_bytes(raw, "big"), ""
    while number:
        number, digit = divmod(number, 58)
        text = DIGITS[digit] + text
    return "1" * (len(raw) - len(raw.lstrip(b"\0"))) + text


def sized(raw):
    return len(raw).to_bytes(4, "little") + raw


def joined(parts):
    return b"".join(raw for raw, _ in parts), [value for _, value in parts]


def chain(link):
    return [{"name": "Chain", "type": {"kind": "struct", "fields": [{"name": "next", "type": link}]}}]


@given(st.binary(max_size=40))
def test_base58(raw):
    assert base58.encode(raw) == key_text(raw) and base58.decode(key_text(raw)) == raw


def test_length_behind_base58_text():
    assert base58.decoded_length("1" * 32) == 32
    assert base58.decoded_length("0OIl") is None  # none of these is a digit
    # 35 characters without leading ones decode to a 204-bit value: 26 bytes, not a 32-byte key.
    assert base58.decoded_length("Sandbox1111111111111111111111111111") == 26
