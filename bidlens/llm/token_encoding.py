"""Encode texts as serialized token ids with the ``tokenizers`` library."""

import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from bidlens.llm.tasks import Rows, batch_by_bytes, release_memory

_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PLAIN_WORD = f"^(?P<letters>[{_LATIN_LETTERS}]+)(?P<marks>[!#$%&*,.:;?]*)$"
_PROBE_TEXT = f"The  café, isn't\nStraße. ÉCOLE?! 42nd\t{_LATIN_LETTERS}"

# Larger batches have a lower proportion of distinct words to tokenize.
_BATCH_BYTES = 16 * 2**20

# Per-word arrays take several times as much memory as the text, so they are built in chunks.
_PART_BYTES = 2**20


@dataclass(frozen=True)
class TokenEncoding:
    """Tokenization config: a ``tokenizers`` JSON file and the end-of-document token id.

    Set ``wordwise`` only for a tokenizer that drops whitespace and encodes each run of letters
    independently. Repeated words are then encoded once, which is about ten times faster.
    """

    tokenizer_file: str
    end_id: int
    wordwise: bool = False


class Encoder:
    """A per-task tokenizer built from ``tokenizer_json``, the contents of the tokenizer file."""

    def __init__(self, encoding: TokenEncoding, tokenizer_json: str, id_bytes: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._format = {2: "H", 4: "I"}[id_bytes]
        self._end = self._serialize([encoding.end_id])
        self._spelling = {ord(letter): self._spell(letter) for letter in _LATIN_LETTERS}
        self._wordwise = encoding.wordwise
        probe = pa.array([_PROBE_TEXT], pa.large_string())
        if next(self._encode([probe])) != self._whole(probe):
            raise ValueError(f"{encoding.tokenizer_file} doesn't encode word by word")

    def encode(self, documents: Rows) -> Rows:
        """Map (id, text) rows to (id, little-endian token ids followed by the end id)."""
        for batch in batch_by_bytes(documents, _BATCH_BYTES):
            yield from self._drain(batch)
            release_memory()

    def _drain(self, batch: list[tuple]) -> Rows:
        """Encode a batch, clearing it in place to avoid holding two copies of its texts."""
        doc_ids = [doc_id for doc_id, _ in batch]
        texts = [
            pa.array([text for _, text in chunk], pa.large_string())
            for chunk in batch_by_bytes(batch, _PART_BYTES)
        ]
        batch.clear()
        encoded = (
            ids.as_py() + self._end for chunk in self._encode(texts) for ids in chunk
        )
        return zip(doc_ids, encoded, strict=True)

    def _encode(self, chunks: list[pa.Array]) -> Iterator[pa.Array]:
        return self._by_words(chunks) if self._wordwise else map(self._whole, chunks)

    def _whole(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        return self._each(
            texts, lambda text: encode(text, add_special_tokens=False).ids
        )

    def _by_words(self, chunks: list[pa.Array]) -> Iterator[pa.Array]:
        """Tokenize each distinct word once, then yield token ids per chunk. Empties ``chunks``."""
        offsets, words = [], []
        while chunks:
            word_lists = pc.ascii_split_whitespace(chunks.pop(0).cast(pa.string()))
            offsets.append(word_lists.offsets)
            words.append(word_lists.values)
        dict_chunks = pa.chunked_array(words).dictionary_encode().chunks
        words.clear()
        ids = self._words(dict_chunks[-1].dictionary)
        for chunk_offsets, chunk in zip(offsets, dict_chunks, strict=True):
            ids_by_text = pa.ListArray.from_arrays(
                chunk_offsets, ids.take(chunk.indices)
            )
            yield pc.binary_join(ids_by_text, pa.scalar(b"", ids.type))

    def _words(self, words: pa.Array) -> pa.Array:
        """Encode the letters and trailing punctuation of each plain word separately.

        Words that don't match ``_PLAIN_WORD`` fall back to the full tokenizer.
        """
        matches = pc.extract_regex(words, _PLAIN_WORD)
        letter_ids = _map_distinct(
            pc.struct_field(matches, "letters").fill_null(""), self._letters
        )
        rest_ids = _map_distinct(
            pc.coalesce(pc.struct_field(matches, "marks"), words), self._whole
        )
        return pc.binary_join_element_wise(
            letter_ids, rest_ids, pa.scalar(b"", rest_ids.type)
        )

    def _letters(self, words: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        return self._each(
            words, lambda word: [t.id for t in tokenize(word.translate(char_map))]
        )

    def _each(
        self, texts: pa.Array, encode: Callable[[str], Sequence[int]]
    ) -> pa.Array:
        ids = [
            self._serialize(encode(text))
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        return pa.array(ids, pa.large_binary())

    def _serialize(self, ids: Sequence[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._format}", *ids)

    def _spell(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        if pre_tokenizer is None:
            return normalized
        return "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized))


def _map_distinct(values: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Map ``func`` over ``values``, evaluating it only on the distinct values."""
    dict_array = values.dictionary_encode()
    return func(dict_array.dictionary).take(dict_array.indices)
