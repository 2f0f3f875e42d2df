"""Fernet implemented with Spark expressions, so that totals are encrypted inside the JVM.

A token is the padded URL-safe base64 encoding of these bytes::

    version (1) | Unix seconds (8) | IV (16) | AES-128-CBC ciphertext (16n) | HMAC-SHA256 (32)

A key is the padded URL-safe base64 encoding of a 16-byte signing key followed by a 16-byte encryption key.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexitally.functions.text import (
    ColumnOrName,
    expand_charset_ranges,
    trim_whitespace,
)

_BASE64_CHARACTER = f"[{expand_charset_ranges('A-Za-z0-9')}_-]"
KEY_PATTERN = f"{_BASE64_CHARACTER}{{43}}="
# Canonical base64: the character before the padding must have all unused bits set to zero.
_EXACT_BASE64 = rf"\A{_BASE64_CHARACTER}*(?:[AQgw]==|[AEIMQUYcgkosw048]=)?\z"

_VERSION = b"\x80"
_TIME_BYTES = 8
_BLOCK_BYTES = 16
_MAC_BYTES = 32
_PREAMBLE_BYTES = len(_VERSION) + _TIME_BYTES
_SHORTEST_TOKEN_BYTES = _PREAMBLE_BYTES + 2 * _BLOCK_BYTES + _MAC_BYTES
_END_OF_YEAR_9999 = 253_402_300_799

# HMAC constants (RFC 2104): the SHA-256 block size and the inner and outer padding bytes.
_HASH_BLOCK_BYTES = 64
_INNER_PAD = b"\x36"
_OUTER_PAD = b"\x5c"


def is_key(key_text: ColumnOrName) -> Column:
    """Check whether the trimmed text is a well-formed Fernet key."""
    return trim_whitespace(key_text).rlike(rf"\A{KEY_PATTERN}\z")


def parse_key(key_text: ColumnOrName) -> Column:
    """Parse a well-formed key into the struct of HMAC and encryption keys used by this module."""
    key_bytes = _from_base64(trim_whitespace(key_text))
    signing_key = F.substring(key_bytes, 1, _BLOCK_BYTES)
    return F.struct(
        _padded_key(signing_key, _INNER_PAD).alias("inner"),
        _padded_key(signing_key, _OUTER_PAD).alias("outer"),
        F.substring(key_bytes, _BLOCK_BYTES + 1, _BLOCK_BYTES).alias("cipher"),
    )


def derive_iv(key: Column, nonce: Column) -> Column:
    """Derive an IV that is unpredictable without the key. The nonce only needs to be unique.

    The ``iv`` prefix provides domain separation from token signatures, whose input starts with 0x80.
    """
    return F.substring(_hmac(key, F.concat(F.lit(b"iv"), nonce)), 1, _BLOCK_BYTES)


def encrypt(plaintext: Column, key: Column, iv: Column, issued_at: Column) -> Column:
    """Encrypt the plaintext and return the unsigned token body."""
    timestamp_bytes = F.unhex(
        F.lpad(F.hex(F.unix_seconds(issued_at)), 2 * _TIME_BYTES, "0")
    )
    iv_and_ciphertext = F.aes_encrypt(
        plaintext, key["cipher"], F.lit("CBC"), F.lit("PKCS"), iv
    )
    return F.concat(F.lit(_VERSION), timestamp_bytes, iv_and_ciphertext)


def sign(body: Column, key: Column) -> Column:
    """Sign the output of ``encrypt`` and return the base64-encoded token."""
    return _to_base64(F.concat(body, _hmac(key, body)))


def decode_token(token: ColumnOrName) -> Column:
    """Decode a token, returning null unless its trimmed text is canonical base64.

    Decoders ignore the unused bits of the last character. Requiring them to be zero rejects
    alternative encodings of the same token.
    """
    text = trim_whitespace(token)
    is_canonical = (F.length(text) % 4 == 0) & text.rlike(_EXACT_BASE64)
    return F.when(is_canonical, _from_base64(text))


def verify_and_decrypt(token_bytes: Column, key: Column) -> Column:
    """Return the plaintext of a decoded token, or null if its version, signature or padding is invalid."""
    body_length = F.length(token_bytes) - _MAC_BYTES
    is_authentic = (
        (F.length(token_bytes) >= _SHORTEST_TOKEN_BYTES)
        & (F.substring(token_bytes, 1, len(_VERSION)) == F.lit(_VERSION))
        & (
            _hmac(key, F.substring(token_bytes, 1, body_length))
            == F.substring(token_bytes, -_MAC_BYTES, _MAC_BYTES)
        )
    )
    iv_and_ciphertext = F.substring(
        token_bytes, _PREAMBLE_BYTES + 1, body_length - _PREAMBLE_BYTES
    )
    return F.when(
        is_authentic,
        F.try_aes_decrypt(
            iv_and_ciphertext, key["cipher"], F.lit("CBC"), F.lit("PKCS")
        ),
    )


def issue_time(token_bytes: Column) -> Column:
    """Return the timestamp of a decoded token, or null if it is after the year 9999."""
    seconds = F.conv(
        F.hex(F.substring(token_bytes, len(_VERSION) + 1, _TIME_BYTES)), 16, 10
    ).try_cast("long")
    return F.when(seconds <= _END_OF_YEAR_9999, F.timestamp_seconds(seconds))


def _hmac(key: Column, message: Column) -> Column:
    return _sha256(F.concat(key["outer"], _sha256(F.concat(key["inner"], message))))


def _sha256(data: Column) -> Column:
    return F.unhex(F.sha2(data, 256))


def _padded_key(signing_key: Column, pad: bytes) -> Column:
    """Zero-pad the key to one hash block and XOR it with the pad, in chunks because Spark can only XOR integers."""
    chunk_size = 8
    mask = int.from_bytes(pad * chunk_size, "big")
    chunks = []
    for start in range(1, _BLOCK_BYTES, chunk_size):
        # A negative target base makes conv return a signed value, which fits in a BIGINT.
        chunk_value = F.conv(
            F.hex(F.substring(signing_key, start, chunk_size)), 16, -10
        ).try_cast("long")
        chunks.append(
            F.unhex(F.lpad(F.hex(chunk_value.bitwiseXOR(mask)), 2 * chunk_size, "0"))
        )
    return F.concat(*chunks, F.lit(pad * (_HASH_BLOCK_BYTES - _BLOCK_BYTES)))


def _to_base64(data: Column) -> Column:
    """Encode as URL-safe base64. Spark emits MIME base64, so translate the alphabet and remove line breaks."""
    return F.translate(F.base64(data), "+/\r\n", "-_")


def _from_base64(text: Column) -> Column:
    return F.try_to_binary(F.translate(text, "-_", "+/"), F.lit("base64"))
