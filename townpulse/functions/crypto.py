"""Identifier protection as Spark column expressions.

* ``sha256_hex``: unkeyed SHA-256 used by the lakehouse to deduplicate people.
* ``hmac_sha256_hex``: keyed hash (RFC 2104) built from two nested ``sha2``
  calls over the padded key, so it runs inside the JVM and equals Python's
  ``hmac.new(key, msg, 'sha256').hexdigest()``.
* ``encrypt_text`` / ``decrypt_text``: AES-256-GCM with a random IV per value.

Key material becomes a literal in the query plan; do not log plans of jobs
that protect identifiers.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from townpulse.functions.text import col_, strip

_BLOCK = 64  # SHA-256 block size in bytes

# Keys that are examples or fillers, never real secrets.
_PLACEHOLDER_WORDS = ("changeme", "change_me", "change-me", "placeholder", "example", "your-key", "your-secret", "dev-key")


class MissingSecretError(ValueError):
    """Raised when a secret is missing or is an obvious placeholder."""


def require_secret(secret: str | bytes | None, what: str = "secret") -> bytes:
    if secret is None or (isinstance(secret, (str, bytes)) and len(secret.strip()) == 0):
        raise MissingSecretError(f"A {what} is required; there is no default.")
    raw = secret.encode("utf-8") if isinstance(secret, str) else bytes(secret)
    lowered = raw.lower()
    if any(w.encode() in lowered for w in _PLACEHOLDER_WORDS) or len(set(raw)) <= 1:
        raise MissingSecretError(f"The {what} looks like a placeholder; supply a real one.")
    return raw


def normalised(c: str | Column) -> Column:
    """Stripped, lower-cased text; blank becomes null."""
    s = F.lower(strip(c))
    return F.when(s != "", s)


def sha256_hex(c: str | Column) -> Column:
    """Lower-hex SHA-256 of the stripped, lower-cased value (null stays null)."""
    return F.sha2(normalised(c), 256)


def _pads(key: bytes) -> tuple[str, str]:
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\x00")
    inner = bytes(b ^ 0x36 for b in key).hex()
    outer = bytes(b ^ 0x5C for b in key).hex()
    return inner, outer


def hmac_sha256_hex(c: str | Column, secret: str | bytes | None) -> Column:
    """Lower-hex HMAC-SHA256 of the stripped, lower-cased value; blank gives null."""
    inner, outer = _pads(require_secret(secret, "hashing secret"))
    msg = normalised(c)
    inner_digest = F.unhex(F.sha2(F.concat(F.unhex(F.lit(inner)), F.encode(msg, "UTF-8")), 256))
    out = F.sha2(F.concat(F.unhex(F.lit(outer)), inner_digest), 256)
    return F.when(msg.isNotNull(), out)


def require_aes_key(key: str | bytes | None) -> bytes:
    raw = require_secret(key, "encryption key")
    if len(raw) != 32:
        raise MissingSecretError("The encryption key must be exactly 32 bytes (AES-256).")
    return raw


def encrypt_text(c: str | Column, key: str | bytes | None) -> Column:
    """AES-256-GCM ciphertext (IV and tag included) of the stripped value; blank gives null."""
    raw = require_aes_key(key)
    s = strip(c)
    return F.when(s != "", F.aes_encrypt(F.encode(s, "UTF-8"), F.unhex(F.lit(raw.hex())), F.lit("GCM")))


def decrypt_text(c: str | Column, key: str | bytes | None) -> Column:
    raw = require_aes_key(key)
    return F.decode(F.aes_decrypt(col_(c), F.unhex(F.lit(raw.hex())), F.lit("GCM")), "UTF-8")


def national_id_valid(c: str | Column) -> Column:
    """True when the stripped value is 13 ASCII digits passing the Luhn check; never null."""
    s = strip(c)
    return F.coalesce(s.rlike(r"^[0-9]{13}$") & F.call_function("luhn_check", s), F.lit(False))
