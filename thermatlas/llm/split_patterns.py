"""Match a vocabulary's split pattern consistently with tiktoken's Unicode tables.

The ``regex`` package often supports a newer Unicode version. It would match a recently added letter as part of the
adjacent word, while tiktoken treats it as a symbol. Such characters are therefore matched as unassigned code points.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cache
from itertools import chain, groupby

import pyarrow as pa
import pyarrow.compute as pc
import regex

_NONCHARACTER = "\uffff"


def all_characters() -> str:
    """Return every code point that UTF-8 can encode, in order."""
    return "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))


@cache
def newer_characters() -> str:
    """Return a character class of the code points that are assigned in ``regex`` but not in tiktoken."""
    # Import lazily: executors only receive the result, so they don't need tiktoken installed.
    import tiktoken

    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    assigned = regex.sub(r"\p{Cn}+", "", all_characters())
    return _character_class(
        probe.decode(probe.encode_ordinary(assigned + _NONCHARACTER))
    )


@dataclass(frozen=True)
class SplitPattern:
    """A pre-tokenization regex that splits text into words."""

    pattern: str
    newer: str = field(default_factory=newer_characters)

    def words(self, texts: pa.Array | pa.ChunkedArray) -> pa.ListArray:
        """Return the matches in each text as UTF-8 bytes. Texts must be non-null."""
        word_regex = regex.compile(self.pattern)
        newer_regex = regex.compile(self.newer)

        def find_with_placeholders(text: str) -> list[str]:
            return [
                text[slice(*match.span())]
                for match in word_regex.finditer(newer_regex.sub(_NONCHARACTER, text))
            ]

        has_newer = pc.any(pc.match_substring_regex(texts, self.newer)).as_py()
        find_words = find_with_placeholders if has_newer else word_regex.findall
        return pa.array(
            map(find_words, texts.to_numpy(zero_copy_only=False)), pa.list_(pa.binary())
        )


def _character_class(characters: Iterable[str]) -> str:
    indexed = enumerate(sorted(characters))
    runs = (
        [char for _, char in run]
        for _, run in groupby(indexed, lambda item: ord(item[1]) - item[0])
    )
    return "[" + "".join(f"{run[0]}-{run[-1]}" for run in runs) + "]"
