"""Fill-in-the-middle examples: a text cut in three, with the middle moved to the end.

A model trained on them learns to write what is missing between two given parts. The cuts
fall between lines or between characters, at places drawn from a hash of the document's
key, so every run gives the same examples.

Cuts are made in the UTF-8 bytes of a text, while lengths are told in characters. Both
are converted by an index of the characters that take several bytes; in between, positions
differ by a constant. A text of ASCII alone has an empty index.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.tables import free_name

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
EXAMPLE = "units long, form string, prefix_chars long, middle_chars long, output string"


class CharacterIndex:
    """Converts positions between characters and bytes of a UTF-8 text, both ways."""

    def __init__(self, data: bytes):
        octets = np.frombuffer(data, np.uint8)
        first = np.flatnonzero(octets >= 0xC0)
        extra = 1 + (octets[first] >= 0xE0).astype(np.int64) + (octets[first] >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(extra)])  # bytes beyond one a character, so far
        self.byte_ends = first + 1 + extra
        self.char_ends = self.byte_ends - self.excess[1:]

    def chars(self, byte: int) -> int:
        """How many characters stand before ``byte``, which must be the start of one or the end."""
        return int(byte - self.excess[np.searchsorted(self.byte_ends, byte, side="right")])

    def bytes(self, char: int) -> int:
        """Where in the bytes the character number ``char`` starts."""
        return int(char + self.excess[np.searchsorted(self.char_ends, char, side="right")])


def example(text: str | None, draws: tuple, unit: str = "line", percent: int = 100, suffix_first: int = 50) -> tuple:
    """Units in ``text``, form, characters in prefix and middle, and the example itself.

    ``draws`` are four whole numbers: two places to cut, whether to cut at all and in
    which order to write. See ``with_examples`` for the forms.
    """
    data = (text or "").encode()
    index = CharacterIndex(data)
    breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    if unit == "char":
        units = index.chars(len(data))
    else:
        units = len(breaks) + (not data.endswith(b"\n") and data != b"")
    if not data or any(mark.encode() in data for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= percent:
        return units, "plain", None, None, text or ""

    def place(k: int) -> int:
        if unit == "char":
            return index.bytes(k)
        return 0 if k == 0 else int(breaks[k - 1]) if k <= len(breaks) else len(data)

    start, end = (place(k) for k in sorted(draw % (units + 1) for draw in draws[:2]))
    prefix, middle, suffix = data[:start].decode(), data[start:end].decode(), data[end:].decode()
    sizes = index.chars(start), index.chars(end) - index.chars(start)
    if draws[3] % 100 < suffix_first:
        return units, "spm", *sizes, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return units, "psm", *sizes, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def with_examples(docs: DataFrame, text: str = "text", key: str = "doc_id", out: str = "example", seed: int = 7,
                  unit: str = "line", percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Add ``out``: the fill-in-the-middle example of every text, a struct of

    - ``units``: its lines (with their line breaks) or, by ``unit``, characters ('char');
    - ``form``: 'psm' (prefix, suffix, middle), 'spm' (suffix, prefix, middle) or 'plain';
    - ``prefix_chars`` and ``middle_chars``, null if plain;
    - ``output``: the three parts, each behind its mark, or the text itself if plain.

    ``percent`` of the texts are cut, and ``suffix_first`` percent of those start with the
    suffix. Texts that are null, empty or hold one of the marks stay plain; a null text gives
    ''. Prefix, middle and suffix may be empty. Rows with the same key are cut by the same
    draws; a null key counts as ''.
    """
    def examples(texts: pd.Series, a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.DataFrame:
        rows = [example(t, draws, unit, percent, suffix_first) for t, *draws in zip(texts, a, b, c, d)]
        made = pd.DataFrame(rows, columns=["units", "form", "prefix_chars", "middle_chars", "output"])
        return made.astype({"units": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    digest = free_name(docs, "digest")
    drawn = docs.withColumn(digest, F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256))
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    return drawn.withColumn(out, F.pandas_udf(examples, EXAMPLE)(F.col(text), *draws)).drop(digest)


def restored(form: Column, output: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
