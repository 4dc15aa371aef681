"""Incremental document fingerprints based on a homomorphic hash of the multiset of paragraphs.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of a text's vectors with every lane taken
modulo a power of two (Bellare and Micciancio, 1997). Fingerprints therefore ignore paragraph order but reflect
repeat counts, and a paragraph can be inserted or deleted without reading the rest of the text.

Each vector has 16 lanes of 32 bits holding the paragraph's SHA-512, which make accidental collisions negligible but
are not designed to resist attacks. Another 128 lanes of 16 bits each hold +1 or -1. These sum to a random
projection of the multiset, which :func:`fingerprint_similarity` uses to estimate cosine similarity.

A fingerprint is 640 hexadecimal digits. All operations are built from SQL expressions and need no Python UDFs.
"""

from pyspark.sql import DataFrame

from geodispatch.functions.scalars import let, literal

LINE_BREAKS = r"[\r\n]+"

_DIGEST_LANES, _SIGN_LANES = 16, 128
_NUM_LANES = _DIGEST_LANES + _SIGN_LANES
_LANE_HEX_DIGITS = f"if(lane < {_DIGEST_LANES}, 8, 4)"


def fingerprint_documents(
    documents: DataFrame, separator: str = LINE_BREAKS
) -> DataFrame:
    """Return ``doc_id, fingerprint`` for every row, including those with null or duplicate ids, without a shuffle."""
    return documents.selectExpr(
        "doc_id", f"{fingerprint('text', separator)} AS fingerprint"
    )


def fingerprint(text: str, separator: str = LINE_BREAKS) -> str:
    """Fingerprint the non-empty paragraphs of ``text``, split on the ``separator`` regex.

    Null or empty text yields all zeros, the additive identity.
    """
    paragraphs = (
        f"array_remove(split(coalesce(string({text}), ''), {literal(separator)}), '')"
    )
    digests = f"transform({paragraphs}, paragraph -> {_decode_lanes('sha2(paragraph, 512)', 0, _DIGEST_LANES)})"
    sign = f"2 * getbit(digest[shiftright(lane - {_DIGEST_LANES}, 5)], (lane - {_DIGEST_LANES}) & 31) - 1"
    updated_sums = f"transform(sums, (total, lane) -> total + if(lane < {_DIGEST_LANES}, digest[lane], {sign}))"
    return _encode_lanes(
        f"aggregate({digests}, array_repeat(0L, {_NUM_LANES}), (sums, digest) -> {updated_sums})"
    )


def add_fingerprints(base: str, delta: str) -> str:
    """Update the fingerprint ``base`` by adding the paragraphs whose fingerprint is ``delta``."""
    return _combine_fingerprints(base, "+", delta)


def delete(base: str, delta: str) -> str:
    """Update the fingerprint ``base`` by removing the paragraphs whose fingerprint is ``delta``."""
    return _combine_fingerprints(base, "-", delta)


def fingerprint_similarity(left: str, right: str) -> str:
    """Estimate the cosine similarity of two fingerprints' paragraph counts, with a standard error under 0.09.

    The result is clamped to [0, 1]. It is 1 for equal fingerprints, and 0 between an empty and a non-empty text.
    """
    projections = (
        _decode_lanes(value, _DIGEST_LANES, _NUM_LANES) for value in (left, right)
    )
    pairs = f"zip_with({', '.join(projections)}, (x, y) -> array((x ^ 32768) - 32768, (y ^ 32768) - 32768))"
    dot_products = "array(s[0] + p[0] * p[1], s[1] + p[0] * p[0], s[2] + p[1] * p[1])"
    cosine = f"aggregate({pairs}, array(0D, 0D, 0D), (s, p) -> {dot_products}, s -> try_divide(s[0], sqrt(s[1] * s[2])))"
    return f"CASE WHEN {left} = {right} THEN 1D WHEN {left} != {right} THEN least(greatest({cosine}, 0D), 1D) END"


def _combine_fingerprints(left: str, operator: str, right: str) -> str:
    lanes = ", ".join(_decode_lanes(value, 0, _NUM_LANES) for value in (left, right))
    return (
        f"nullif({_encode_lanes(f'zip_with({lanes}, (x, y) -> x {operator} y)')}, '')"
    )


def _decode_lanes(hex_digits: str, start: int, end: int) -> str:
    # Cast to binary: unlike on strings, the cost of substring does not depend on the start offset.
    value = f"bigint(conv(string(substring(digits, 4 * (lane + least(lane, {_DIGEST_LANES})) + 1, {_LANE_HEX_DIGITS})), 16, 10))"
    return let(
        "digits",
        f"binary({hex_digits})",
        f"transform(sequence({start}, {end - 1}), lane -> {value})",
    )


def _encode_lanes(lanes: str) -> str:
    # Setting bit 32 preserves leading zeros, and keeping only the trailing digits applies the modulus.
    hex_digits = f"substring(hex(total | {1 << 32}L), -{_LANE_HEX_DIGITS})"
    return f"lower(array_join(transform({lanes}, (total, lane) -> {hex_digits}), ''))"
