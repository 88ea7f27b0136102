"""Fill-in-the-middle (FIM) transformation and its inverse, implemented with in-place byte rotations.

Each text is split into prefix, middle and suffix, and a sentinel is inserted before each segment. One rotation then
gives either FIM format (Bavarian et al., "Efficient training of language models to fill in the middle", 2022)::

    <P>prefix [<M>middle] [<S>suffix]   ->  psm   <P>prefix<S>suffix<M>middle
    [<P>prefix<M>middle] [<S>suffix]    ->  spm   <S>suffix<P>prefix<M>middle

A rotation is three reversals, so memory use is one copy of the text plus a small fixed-size buffer. Sampling is
based on a hash of the document ID, so it needs no shuffle and task retries are deterministic.
"""

from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.arrays import iter_chunk_slices
from reelwright.functions.columns import literal
from reelwright.llm.corpus import text_or_empty
from reelwright.llm.kernels import as_bytes

_BUFFER_BYTES = 1 << 16


@dataclass(frozen=True)
class Sentinels:
    """Tokens that start the three segments. To keep the output unambiguous, none may overlap another or itself."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        is_nested = any(inner in outer for inner, outer in permutations(markers, 2))
        endings = [
            marker[offset:] for marker in markers for offset in range(1, len(marker))
        ]
        if is_nested or any(
            marker.startswith(ending) for marker, ending in product(markers, endings)
        ):
            raise ValueError(f"the sentinels {markers} can overlap")

    def encoded(self) -> tuple[bytes, ...]:
        return tuple(marker.encode() for marker in astuple(self))


def fill_in_middle(
    docs: DataFrame,
    percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply the FIM transformation to a deterministic sample of documents.

    Returns ``doc_id``, ``n_chars``, ``form``, ``prefix_chars``, ``middle_chars`` and the new ``text`` for every row.

    About ``percent`` of the texts are split at two random code point boundaries; ``spm_percent`` of those use the
    'spm' format and the others 'psm'. Texts that are not sampled, are empty or contain a sentinel stay 'plain', with
    null segment lengths. Change ``seed`` to get different split points, for example for each epoch.

    Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Rows with the same ID, including null,
    get the same random values. Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    if not (0 <= percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError("percentages must lie between 0 and 100")
    markers = sentinels.encoded()

    @F.arrow_udf("binary")
    def apply_fim(
        texts: pa.Array, forms: pa.Array, prefix_lens: pa.Array, middle_lens: pa.Array
    ) -> pa.Array:
        buffers = list(map(bytearray, as_bytes(texts)))
        for buffer, form, *lengths in zip(
            buffers, forms.to_pylist(), prefix_lens.to_pylist(), middle_lens.to_pylist()
        ):
            if form != "plain":
                rearrange_for_fim(buffer, form, *lengths, markers)
        return pa.array(buffers, pa.binary())

    splits_df = _sample_split_points(docs, percent, spm_percent, seed, sentinels)
    return splits_df.withColumn(
        "text", apply_fim("text", "form", "prefix_chars", "middle_chars").cast("string")
    )


def restore_text(
    text: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Invert ``fill_in_middle``. Returns null if either input is null or the text does not match ``form``."""
    markers = sentinels.encoded()

    @F.arrow_udf("binary")
    def invert_fim(texts: pa.Array, forms: pa.Array) -> pa.Array:
        rows = zip(map(bytearray, as_bytes(texts.fill_null(""))), forms.to_pylist())
        results = [
            buffer if fmt == "plain" or restore(buffer, fmt, markers) else None
            for buffer, fmt in rows
        ]
        return pa.array(results, pa.binary(), mask=np.asarray(texts.is_null()))

    return invert_fim(text, form).cast("string")


def rearrange_for_fim(
    buffer: bytearray,
    form: str,
    prefix_chars: int,
    middle_chars: int,
    markers: tuple[bytes, ...],
) -> None:
    """Convert UTF-8 text to 'psm' or 'spm' format in place, given the prefix, middle and suffix sentinels."""
    prefix_marker, middle_marker, suffix_marker = markers
    middle_start = _skip_chars(buffer, 0, prefix_chars)
    suffix_start = _skip_chars(buffer, middle_start, middle_chars)
    for offset, marker in (
        (suffix_start, suffix_marker),
        (middle_start, middle_marker),
        (0, prefix_marker),
    ):
        buffer[offset:offset] = marker
    rotation_start = middle_start + len(prefix_marker) if form == "psm" else 0
    rotate(
        buffer,
        rotation_start,
        suffix_start + len(prefix_marker) + len(middle_marker),
        len(buffer),
    )


def restore(buffer: bytearray, form: str | None, markers: tuple[bytes, ...]) -> bool:
    """Invert ``rearrange_for_fim`` in place.

    Returns False and leaves the buffer unchanged unless each sentinel occurs exactly once, where ``form`` expects it.
    """
    prefix_start, middle_start, suffix_start = map(buffer.find, markers)
    if any(buffer.count(marker) != 1 for marker in markers):
        return False
    if form == "psm" and 0 == prefix_start < suffix_start < middle_start:
        rotate(buffer, suffix_start, middle_start, len(buffer))
    elif form == "spm" and 0 == suffix_start < prefix_start < middle_start:
        rotate(buffer, suffix_start, prefix_start, len(buffer))
    else:
        return False
    for offset, marker in sorted(zip(map(buffer.find, markers), markers), reverse=True):
        del buffer[offset : offset + len(marker)]
    return True


def rotate(buffer: bytearray, start: int, pivot: int, end: int) -> None:
    """Swap the adjacent blocks ``start:pivot`` and ``pivot:end`` in place."""
    _reverse(buffer, start, pivot)
    _reverse(buffer, pivot, end)
    _reverse(buffer, start, end)


def _reverse(buffer: bytearray, start: int, end: int) -> None:
    while size := min(_BUFFER_BYTES, (end - start) // 2):
        head = slice(start, start + size)
        tail = slice(end - size, end)
        buffer[head], buffer[tail] = buffer[tail][::-1], buffer[head][::-1]
        start, end = head.stop, tail.start


def _skip_chars(buffer: bytearray, start: int, n_chars: int) -> int:
    """Return the byte offset ``n_chars`` code points after ``start``."""
    remaining = np.frombuffer(buffer, np.uint8)[start:]
    for chunk in iter_chunk_slices(len(remaining), _BUFFER_BYTES):
        # UTF-8 continuation bytes match 10xxxxxx; any other byte starts a code point.
        char_offsets = np.flatnonzero(remaining[chunk] & 0xC0 != 0x80)
        if n_chars < len(char_offsets):
            return start + chunk.start + int(char_offsets[n_chars])
        n_chars -= len(char_offsets)
    return len(buffer)


def _sample_split_points(
    docs: DataFrame, percent: int, spm_percent: int, seed: int, sentinels: Sentinels
) -> DataFrame:
    """Derive two split points, whether to apply FIM, and the format from the first four 32-bit words of a SHA-256."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), text_or_empty("doc_id")), 256)
    texts_df = docs.select(
        "doc_id",
        digest.alias("digest"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    rand_a, rand_b, rand_fim, rand_form = (
        f"bigint(conv(substring(digest, {8 * i + 1}, 8), 16, 10))" for i in range(4)
    )
    split_points = f"{rand_a} % (n_chars + 1)", f"{rand_b} % (n_chars + 1)"
    has_sentinel = " OR ".join(
        f"contains(text, {literal(marker)})" for marker in astuple(sentinels)
    )
    form_expr = f"""CASE WHEN n_chars = 0 OR {rand_fim} % 100 >= {percent} OR {has_sentinel} THEN 'plain'
        WHEN {rand_form} % 100 < {spm_percent} THEN 'spm' ELSE 'psm' END"""
    return texts_df.selectExpr(
        "doc_id",
        "bigint(length(text)) AS n_chars",
        f"{form_expr} AS form",
        f"if(form = 'plain', NULL, least({', '.join(split_points)})) AS prefix_chars",
        f"if(form = 'plain', NULL, abs({' - '.join(split_points)})) AS middle_chars",
        "text",
    )
