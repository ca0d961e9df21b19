"""Pure-Python reference implementations of the Feistel networks used for pseudonymization and sharding."""

from __future__ import annotations

import hashlib
import math
import string

import xxhash


def spark_xxhash64(*parts: bytes) -> int:
    """Compute Spark's ``xxhash64``, which uses the hash of the preceding parts as the seed for each part."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return seed - 2**64 * (seed >= 2**63)


def permuted(index: int, domain_size: int, seed: int) -> int:
    height = math.isqrt(domain_size - 1) + 1
    width = math.ceil(domain_size / height)
    while True:
        for round_number in range(1, 9):
            row, column = divmod(index, width)
            round_hash = spark_xxhash64(
                seed.to_bytes(8, "little"),
                round_number.to_bytes(4, "little"),
                column.to_bytes(8, "little"),
            )
            index = column * height + (row + round_hash) % height
        if index < domain_size:
            return index


def encrypt_digits(
    digits: list[int], radices: list[int], key: str, tweak: str
) -> list[int]:
    digits = list(digits)
    for round_number in range(1, 11):
        round_hash = hashlib.sha256(
            f"{key}|{tweak}|{round_number}|{radices}|{digits[round_number % 2 :: 2]}".encode()
        ).hexdigest()
        for i in range(1 - round_number % 2, len(digits), 2):
            digits[i] = (
                digits[i] + spark_xxhash64(i.to_bytes(4, "little"), round_hash.encode())
            ) % radices[i]
    return digits


def encrypt_text(text: str, key: str, tweak: str) -> str:
    char_classes = string.digits, string.ascii_lowercase, string.ascii_uppercase
    alphabets = [
        next((alphabet for alphabet in char_classes if char in alphabet), char)
        for char in text
    ]
    digits = encrypt_digits(
        list(map(str.index, alphabets, text)), list(map(len, alphabets)), key, tweak
    )
    return "".join(map(str.__getitem__, alphabets, digits))
