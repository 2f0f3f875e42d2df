"""Reference Fernet implementation using the standard library and the ``openssl`` CLI, independent of Spark."""

import base64
import hmac
import re
import struct
import subprocess
from datetime import datetime, timezone
from functools import cache

from tests.helpers import WHITESPACE


def make_test_key(seed):
    """Return a deterministic, insecure key for tests only."""
    return base64.urlsafe_b64encode(
        bytes((seed + 37 * index) % 256 for index in range(32))
    ).decode()


def is_valid_key(key_text):
    """Return whether the text is a well-formed Fernet key."""
    return (
        key_text is not None
        and re.fullmatch(r"[\w-]{43}=", key_text.strip(WHITESPACE), re.ASCII)
        is not None
    )


def encrypt(key_text, plaintext, *, seconds=1_704_067_200, version=0x80, pad=True):
    """Return a Fernet token with a fixed IV. If ``pad`` is False, the plaintext must be block-aligned."""
    key = base64.urlsafe_b64decode(key_text)
    iv = bytes(range(16))
    body = (
        struct.pack(">BQ", version, seconds)
        + iv
        + _run_aes(key, iv, plaintext, *([] if pad else ["-nopad"]))
    )
    return base64.urlsafe_b64encode(
        body + hmac.digest(key[:16], body, "sha256")
    ).decode()


@cache
def unseal(key_text, token):
    """Verify and decrypt a token, returning None if the key or token is invalid."""
    if token is None or not is_valid_key(key_text):
        return None
    key = base64.urlsafe_b64decode(key_text)
    token = token.strip(WHITESPACE)
    try:
        token_bytes = base64.urlsafe_b64decode(token)
    except ValueError:
        return None
    if (
        base64.urlsafe_b64encode(token_bytes).decode() != token
        or token_bytes[:1] != b"\x80"
    ):
        return None
    if hmac.digest(key[:16], token_bytes[:-32], "sha256") != token_bytes[-32:]:
        return None
    return _run_aes(key, extract_iv(token), token_bytes[25:-32], "-d")


def extract_iv(token):
    """Return the token's initialization vector."""
    return base64.urlsafe_b64decode(token)[9:25]


def extract_timestamp(token):
    """Return the token's timestamp as a UTC datetime."""
    return datetime.fromtimestamp(
        int.from_bytes(base64.urlsafe_b64decode(token)[1:9], "big"), timezone.utc
    )


def parse_total(plaintext):
    """Parse bytes as a total, returning None unless they are digits that fit a signed 64-bit integer."""
    return (
        int(plaintext)
        if plaintext is not None and plaintext.isdigit() and int(plaintext) < 2**63
        else None
    )


def _run_aes(key, iv, data, *flags):
    command = [
        "openssl",
        "enc",
        "-aes-128-cbc",
        "-K",
        key[16:].hex(),
        "-iv",
        iv.hex(),
        *flags,
    ]
    result = subprocess.run(command, input=data, capture_output=True, check=False)
    return result.stdout if result.returncode == 0 else None
